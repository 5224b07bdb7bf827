"""Device identifier columns and the prefixes that name their kind.

A user id is the prefix, a colon, one space and the stored value, untrimmed.
Raw identifiers and their hashes are separate kinds; nothing recomputes MD5
or SHA-1, so a raw id and its hash are linked only by appearing in one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import non_blank

# Identifier columns in priority order with their prefixes.
ID_PREFIXES = (
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OD"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MCM"), ("openudidmd5", "ODM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MCS"), ("openudidsha1", "ODS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
)

# The older prefix table of the first profile job, which names five kinds
# differently.  Offered for reading ids written with it.
LEGACY_ID_PREFIXES = (
    ("imei", "IM"), ("mac", "MC"), ("openudid", "OP"), ("androidid", "AD"), ("idfa", "ID"),
    ("imeimd5", "IMM"), ("macmd5", "MAM"), ("openudidmd5", "OPM"), ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"), ("macsha1", "MAS"), ("openudidsha1", "OPS"), ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
)

def _prefixed(column: str, prefix: str) -> Column:
    return F.when(non_blank(column), F.concat(F.lit(prefix + ": "), F.col(column)))


def has_identifier(prefixes=ID_PREFIXES) -> Column:
    """True when at least one identifier column is non-blank."""
    cond = None
    for column, _ in prefixes:
        test = non_blank(column)
        cond = test if cond is None else (cond | test)
    return cond


def primary_id(prefixes=ID_PREFIXES) -> Column:
    """The first non-blank identifier, prefixed; NULL when there is none."""
    return F.coalesce(*[_prefixed(c, p) for c, p in prefixes])


def all_ids(prefixes=ID_PREFIXES) -> Column:
    """Every non-blank identifier, prefixed, in priority order."""
    return F.array_compact(F.array(*[_prefixed(c, p) for c, p in prefixes]))
