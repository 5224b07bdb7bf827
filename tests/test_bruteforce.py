"""Jobs checked against plain-Python versions over the real tables."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from adlens.plans import  geo, ingest
from adlens.sources.schema import AD_LOG_COLUMNS
from pyspark.sql import types as T

# ------------------------------------------------------------ JVM parsing

_INT = re.compile(r"[+-]?[0-9]+\Z")
_DEC = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
_DOUBLE = re.compile(rf"[+-]?(?:NaN|Infinity|(?:{_DEC}|{_HEX})[fFdD]?)\Z")


def java_int(text):
    if text is None or not _INT.match(text):
        return 0
    v = int(text)
    return v if -2 ** 31 <= v < 2 ** 31 else 0


def java_double(text):
    if text is None:
        return 0.0
    t = text.strip("".join(chr(c) for c in range(33)))
    if not _DOUBLE.match(t):
        return 0.0
    body = t.rstrip("fFdD") if not t.endswith("NaN") and not t.endswith("Infinity") else t
    if "x" in body.lower():
        return float.fromhex(body)
    return float(body.replace("Infinity", "inf"))


def python_typed(lines):
    out = []
    for line in lines:
        fields = line.split(",")
        if len(fields) < 85 or re.fullmatch(",{84}", line):
            continue
        row = []
        for i, (_, t) in enumerate(AD_LOG_COLUMNS):
            f = fields[i]
            row.append(java_int(f) if isinstance(t, T.IntegerType)
                       else java_double(f) if isinstance(t, T.DoubleType) else f)
        out.append(tuple(row))
    return out


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_type_ad_log_matches_java_parsing(spark, sf001, odd):
    for root in (sf001, odd):
        lines = pq.read_table(f"{root}/raw_log_lines.parquet").column("line").to_pylist()
        expected = sorted(map(key, python_typed(lines)), key=repr)
        got = sorted((key(tuple(r)) for r in ingest.type_ad_log(spark, root).collect()), key=repr)
        assert got == expected


# ------------------------------------------------------------ Java double text


def java_double_text(v: float) -> str:
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    _, digits, exp = Decimal(repr(abs(v))).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    e = len("".join(map(str, Decimal(repr(abs(v))).as_tuple()[1]))) + exp - 1
    if 1e-3 <= abs(v) < 1e7:
        if e >= 0:
            whole = digits[:e + 1].ljust(e + 1, "0")
            frac = digits[e + 1:] or "0"
            return f"{sign}{whole}.{frac}"
        return f"{sign}0.{'0' * (-e - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e}"


def test_java_double_text_reference_cases():
    cases = {3.0: "3.0", 1817.5: "1817.5", 1e7: "1.0E7", 1.5e-4: "1.5E-4", 0.001: "0.001",
             9999999.0: "9999999.0", 123456789.0: "1.23456789E8", 0.0: "0.0", -2.5: "-2.5"}
    assert {v: java_double_text(v) for v in cases} == cases


STRICT = {
    "raw_requests": lambda r: r["requestmode"] == 1 and r["processnode"] in (1, 2, 3),
    "valid_requests": lambda r: r["requestmode"] == 1 and r["processnode"] in (2, 3),
    "ad_requests": lambda r: r["requestmode"] == 1 and r["processnode"] == 3,
    "impressions": lambda r: r["requestmode"] == 2 and r["iseffective"] == 1,
    "clicks": lambda r: r["requestmode"] == 3 and r["iseffective"] == 1,
    "bids": lambda r: r["iseffective"] == 1 and r["isbilling"] == 1 and r["isbid"] == 1,
    "wins": lambda r: (r["iseffective"] == 1 and r["isbilling"] == 1 and r["isbid"] == 1
                       and r["iswin"] == 1 and r["adorderid"] != 0),
}


def python_region_lines(rows):
    groups = {}
    for r in rows:
        g = groups.setdefault((r["provincename"], r["cityname"]),
                              {**{k: 0 for k in STRICT}, "spend": Fraction(0), "cost": Fraction(0)})
        for k, rule in STRICT.items():
            g[k] += int(rule(r))
        if STRICT["wins"](r):
            g["spend"] += Fraction(r["winprice"])
            g["cost"] += Fraction(r["adpayment"])
    lines = []
    for (p, c), g in groups.items():
        values = [float(g[k]) for k in STRICT] + [float(g["spend"] / 1000), float(g["cost"] / 1000)]
        head = f"({'null' if p is None else p},{'null' if c is None else c})"
        lines.append(",".join([head] + [java_double_text(v) for v in values]))
    return sorted(lines)


# ------------------------------------------------------------ geocoder replies


def python_areas(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    status = doc.get("status")
    if isinstance(status, bool) or not isinstance(status, (int, float, str)):
        return None
    try:
        status = int(status) if not isinstance(status, float) else int(status)
    except ValueError:
        return None
    reg = doc.get("regeocode")
    if status == 0 or not isinstance(reg, dict) or not reg:
        return None
    comp = reg.get("addressComponent")
    if not isinstance(comp, dict):
        return []
    arr = comp["businessAreas"] if "businessAreas" in comp else comp.get("businessAresArray")
    if not isinstance(arr, list):
        return []
    return [e["name"] for e in arr if isinstance(e, dict) and isinstance(e.get("name"), str)]


def test_business_areas_match_python(spark, sf001, odd):
    for root in (sf001, odd):
        table = pq.read_table(f"{root}/geo_responses.parquet").to_pylist()
        expected = {r["response_id"]: python_areas(r["body"]) for r in table}
        expected = {k: v for k, v in expected.items() if v is not None}
        got = {r.response_id: r.areas for r in geo.extract_business_areas(spark, root).collect()}
        assert got == expected


# ------------------------------------------------------------ friend circles


# Character.isWhitespace: space, line and paragraph separators except the
# no-break spaces, plus tab, LF, VT, FF, CR and the four separators U+001C-F.
JAVA_SPACE = {chr(c) for c in range(0x3001)
              if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp")
              and c not in (0x00A0, 0x2007, 0x202F)} | set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")


def blank(text):
    return text is None or all(ch in JAVA_SPACE for ch in text)


def python_app_lines(rows, dict_lines):
    names = {}
    for r in sorted(dict_lines, key=lambda r: r["line_no"]):
        f = r["line"].split("\t")
        if len(f) >= 5:
            names[f[4]] = f[1]
    groups = {}
    for r in rows:
        name = r["appname"] if not blank(r["appname"]) else names.get(r["appid"], "unknow")
        g = groups.setdefault(name, {**{k: 0 for k in STRICT}, "spend": Fraction(0), "cost": Fraction(0)})
        for k, rule in STRICT.items():
            g[k] += int(rule(r))
        if STRICT["wins"](r):
            g["spend"] += Fraction(r["winprice"])
            g["cost"] += Fraction(r["adpayment"])
    out = []
    for name, g in groups.items():
        values = [float(g[k]) for k in STRICT] + [float(g["spend"] / 1000), float(g["cost"] / 1000)]
        out.append(",".join([name] + [java_double_text(v) for v in values]))
    return sorted(out)
