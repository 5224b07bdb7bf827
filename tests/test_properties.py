"""Column functions against plain-Python versions on generated inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from adlens.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adlens.functions.javatext import with_java_double_text
from adlens.functions.numbers import jvm_double, jvm_int
from tests.test_bruteforce import java_double, java_double_text, java_int


def python_geohash(lon: float, lat: float, precision: int = 8) -> str:
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    i = min(math.floor((lon + 180) / 360 * 2 ** lon_bits), 2 ** lon_bits - 1)
    j = min(math.floor((lat + 90) / 180 * 2 ** lat_bits), 2 ** lat_bits - 1)
    bits = []
    for t in range(total):
        if t % 2 == 0:
            bits.append((i >> (lon_bits - 1 - t // 2)) & 1)
        else:
            bits.append((j >> (lat_bits - 1 - t // 2)) & 1)
    code = int("".join(map(str, bits)), 2)
    return "".join(GEOHASH_ALPHABET[(code >> (total - 5 * (c + 1))) & 31] for c in range(precision))


def test_geohash_matches_python(spark):
    rng = random.Random(1)
    points = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(400)]
    points += [(73.0, 3.0), (135.0, 54.0), (180.0, 90.0), (-180.0, -90.0), (0.0, 0.0)]
    df = spark.createDataFrame(points, "lon double, lat double")
    for precision in (5, 8, 12):
        got = [r.g for r in with_geohash(df, "lon", "lat", "g", precision).collect()]
        assert got == [python_geohash(x, y, precision) for x, y in points]


def test_java_double_text_matches_python(spark):
    rng = random.Random(2)
    cases = [(rng.randrange(-10 ** 12, 10 ** 12), rng.choice([0, 1, 3, 6, 9])) for _ in range(400)]
    cases += [(0, 0), (1, 9), (10 ** 7, 0), (9999999, 0), (10 ** 15, 3), (5, 7), (123, 5)]
    df = spark.createDataFrame(cases, "n long, p int")
    for power in sorted({p for _, p in cases}):
        part = df.filter(F.col("p") == power)
        got = {(r.n, r.p): r.t for r in with_java_double_text(part, {"t": ("n", power, None)}).collect()}
        for (n, p), text in got.items():
            assert text == java_double_text(n / 10 ** p), (n, p)


def test_long_values_print_the_nearest_double(spark):
    rng = random.Random(5)
    cases = [(rng.randrange(10 ** 15, 10 ** 18), 9) for _ in range(400)]
    df = spark.createDataFrame(cases, "n long, p int")
    for r in with_java_double_text(df, {"t": ("n", 9, None)}).collect():
        assert float(r.t) == float(f"{r.n}E-9"), r.n


# Pieces of number text; the Arabic-Indic digit checks that non-ASCII digits
# are treated as bad text, a deliberate difference from Integer.parseInt.
PIECES = ["", " ", "+", "-", "0", "7", "12", "2147483647", "2147483648", "1.5", "e3", "E-2", "d", "f",
          "NaN", "Infinity", "inf", "nan", "0x1p3", "0x", "abc", "\t", "\r", ".", "1_0", "٣"]


def test_jvm_parsers_match_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 4))) for _ in range(600)]
    texts += PIECES
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", jvm_int("t").alias("i"), jvm_double("t").alias("d")).collect()
    for r in rows:
        assert r.i == java_int(r.t), r.t
        expected = java_double(r.t)
        assert (math.isnan(r.d) and math.isnan(expected)) or r.d == expected, r.t
