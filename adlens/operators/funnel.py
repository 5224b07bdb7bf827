"""Per-row funnel measures under the two rule sets, and report labels.

The nine measures are declared once per rule set as SQL predicates over the
ad log, so Spark compiles them into the scan's projection.  ``standard`` is
the rule set of the SQL reports; ``strict`` is that of the text reports, which
restricts request stages to 1-3 and counts a win only after a bid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.codes import (REPORT_CARRIER, REPORT_DEVICE_TYPE, REPORT_OS,
                                    REPORT_OTHER, map_code, network_label)

_BILLED = "iseffective = 1 AND isbilling = 1"

# Count measures: name -> predicate.  A NULL predicate counts as false.
STANDARD_COUNTS = {
    "raw_requests": "requestmode = 1 AND processnode >= 1",
    "valid_requests": "requestmode = 1 AND processnode >= 2",
    "ad_requests": "requestmode = 1 AND processnode >= 3",
    "bids": f"{_BILLED} AND isbid = 1",
    "wins": f"{_BILLED} AND iswin = 1 AND adorderid <> 0",
    "impressions": "requestmode = 2 AND iseffective = 1",
    "clicks": "requestmode = 3 AND iseffective = 1",
}
STRICT_COUNTS = {
    "raw_requests": "requestmode = 1 AND processnode IN (1, 2, 3)",
    "valid_requests": "requestmode = 1 AND processnode IN (2, 3)",
    "ad_requests": "requestmode = 1 AND processnode = 3",
    "impressions": "requestmode = 2 AND iseffective = 1",
    "clicks": "requestmode = 3 AND iseffective = 1",
    "bids": f"{_BILLED} AND isbid = 1",
    "wins": f"{_BILLED} AND isbid = 1 AND iswin = 1 AND adorderid <> 0",
}
# Money measures: name -> (price column, predicate); amounts are price / 1000.
STANDARD_MONEY = {
    "spend": ("winprice", f"{_BILLED} AND iswin = 1"),
    "cost": ("adpayment", f"{_BILLED} AND iswin = 1"),
}
STRICT_MONEY = {
    "spend": ("winprice", STRICT_COUNTS["wins"]),
    "cost": ("adpayment", STRICT_COUNTS["wins"]),
}
RULES = {
    "standard": (STANDARD_COUNTS, STANDARD_MONEY),
    "strict": (STRICT_COUNTS, STRICT_MONEY),
}

# Column orders of the two report layouts.
KPI11 = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins", "win_rate",
         "impressions", "clicks", "click_rate", "cost", "spend")
KPI9 = ("raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
        "bids", "wins", "spend", "cost")

FUNNEL_DIMENSIONS = ("provincename", "cityname", "ispid", "ispname", "networkmannername",
                     "networkmannerid", "appname", "appid", "client", "device", "devicetype")

# Text reports sum money as an exact decimal, so that every digit they print is right.
MONEY_DECIMAL = "decimal(38,6)"
MONEY_SCALE = 6


def rule_set(rules: str):
    try:
        return RULES[rules]
    except KeyError:
        raise ValueError(f"unknown rule set {rules!r}; use one of {sorted(RULES)}") from None


def _holds(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def count_flag(predicate: str) -> Column:
    """1 when the predicate holds, else 0."""
    return F.when(_holds(predicate), F.lit(1)).otherwise(F.lit(0))


def money_amount(price: str, predicate: str) -> Column:
    """price / 1000 when the predicate holds, else 0.0."""
    return F.when(_holds(predicate), F.col(price) / F.lit(1000.0)).otherwise(F.lit(0.0))


def money_price(price: str, predicate: str) -> Column:
    """The qualifying price, else 0.0, for summing before the division by 1000."""
    return F.when(_holds(predicate), F.col(price)).otherwise(F.lit(0.0))


def money_exact(price: str, predicate: str) -> Column:
    """The qualifying price as an exact decimal, NULL where it has none."""
    return F.when(_holds(predicate), F.col(price).try_cast(MONEY_DECIMAL)).otherwise(
        F.lit(0).cast(MONEY_DECIMAL))


def money_inexact(price: str, predicate: str) -> Column:
    """Whether a qualifying price is not finite, too large or too fine to be an
    exact decimal."""
    exact = money_exact(price, predicate).cast("double")
    return _holds(predicate) & F.col(price).isNotNull() & ~exact.eqNullSafe(F.col(price))


def funnel_flags(log: DataFrame) -> DataFrame:
    """Standard per-row measures beside the eleven report dimensions."""
    counts, money = rule_set("standard")
    return log.select(
        *FUNNEL_DIMENSIONS,
        *[count_flag(counts[n]).alias(n) for n in
          ("raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks")],
        money_amount(*money["spend"]).alias("spend"),
        money_amount(*money["cost"]).alias("cost"),
    )


def funnel_flags_strict(log: DataFrame) -> DataFrame:
    """Strict per-row measures in the text-report order, with row identity."""
    counts, money = rule_set("strict")
    return log.select(
        "sessionid", "provincename", "cityname", "appid", "appname",
        *[count_flag(counts[n]).alias(n) for n in KPI9[:7]],
        money_amount(*money["spend"]).alias("spend"),
        money_amount(*money["cost"]).alias("cost"),
    )


def funnel_row_rates(log: DataFrame) -> DataFrame:
    """Standard measures as value-or-NULL, with per-row win and click rates."""
    counts, money = rule_set("standard")
    names = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks")
    cols = [F.when(_holds(counts[n]), F.lit(1)).alias(n) for n in names]
    cols += [F.when(_holds(p), F.col(c) / F.lit(1000.0)).alias(n)
             for n, (c, p) in money.items()]
    return (log.select("sessionid", *cols)
            .withColumn("win_rate", F.try_divide(F.col("wins"), F.col("bids")).cast("double"))
            .withColumn("click_rate",
                        F.try_divide(F.col("clicks"), F.col("impressions")).cast("double")))


def label_columns() -> dict[str, Column]:
    """Report labels for carrier, network, device type and operating system."""
    return {
        "carrier": map_code("ispid", REPORT_CARRIER, REPORT_OTHER),
        "network": network_label("networkmannername"),
        "device_type": map_code("devicetype", REPORT_DEVICE_TYPE, REPORT_OTHER),
        "os": map_code("client", REPORT_OS, REPORT_OTHER),
    }


def label_dimensions(log: DataFrame) -> DataFrame:
    """Attach the four report labels to each row."""
    labels = label_columns()
    return log.select("sessionid", "ispid", "networkmannername", "devicetype", "client",
                      *[c.alias(n) for n, c in labels.items()])
