"""Geohash cells computed with integer arithmetic, no UDF.

Longitude and latitude are scaled to integers of ceil(5p/2) and floor(5p/2)
bits, interleaved from the most significant bit with longitude first, and
written 5 bits per character in the geohash alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _scaled(value: Column, low: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    scaled = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(top)).cast("long")


def _check(precision: int) -> tuple[int, int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    return total, (total + 1) // 2, total // 2


def geohash_from_cells(i: Column, j: Column, precision: int = 8) -> Column:
    """Geohash text from scaled longitude ``i`` and latitude ``j`` integers.

    ``i`` and ``j`` should be plain columns (each is read once per bit).
    """
    total, lon_bits, lat_bits = _check(precision)
    # Bit t counted from the most significant end: even t takes the next
    # longitude bit, odd t the next latitude bit.
    code = None
    for t in range(total):
        src, nbits, k = (i, lon_bits, t // 2) if t % 2 == 0 else (j, lat_bits, t // 2)
        bit = F.shiftleft(F.shiftright(src, nbits - 1 - k).bitwiseAND(F.lit(1)), total - 1 - t)
        code = bit if code is None else code.bitwiseOR(bit)
    return F.concat(*[
        F.substring(F.lit(GEOHASH_ALPHABET),
                    (F.shiftright(code, total - 5 * (c + 1)).bitwiseAND(F.lit(31)) + 1).cast("int"),
                    1)
        for c in range(precision)
    ])


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "geohash",
                 precision: int = 8, keep: Column | None = None) -> DataFrame:
    """Add ``out``: the geohash of numeric columns ``lon`` and ``lat``.

    The scaled integers are computed in their own projection so the bit
    interleaving reads plain columns; rows where ``keep`` is false get NULL.
    """
    _, lon_bits, lat_bits = _check(precision)
    staged = df.withColumns({
        "_gh_i": _scaled(F.col(lon), -180.0, 360.0, lon_bits),
        "_gh_j": _scaled(F.col(lat), -90.0, 180.0, lat_bits),
    })
    cell = geohash_from_cells(F.col("_gh_i"), F.col("_gh_j"), precision)
    if keep is not None:
        cell = F.when(keep, cell)
    return staged.withColumn(out, cell).drop("_gh_i", "_gh_j")
