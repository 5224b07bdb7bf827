"""Funnel reports: per-row measures summed by a dimension.

One function, :func:`funnel_report`, serves every preset.  Spark plans each
report as a partial hash aggregate in the scan stage, one shuffle of at most
(groups x tasks) rows, and a final aggregate, so a hot key (one app carries a
tenth of the log) never concentrates raw rows in one task.  Money is summed as
an exact decimal and divided by 1000 last, so results do not depend on the
order of addition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import has_identifier, primary_id
from adlens.operators.funnel import (KPI9, KPI11, count_flag, label_columns, money_amount,
                                     money_price, rule_set)

KeySpec = Sequence[str] | Mapping[str, Column]


def _keys(keys: KeySpec) -> list[Column]:
    if isinstance(keys, Mapping):
        return [c.alias(n) for n, c in keys.items()]
    return [F.col(k) for k in keys]


def _key_names(keys: KeySpec) -> list[str]:
    return list(keys.keys()) if isinstance(keys, Mapping) else list(keys)


def measure_aggregates(rules: str = "standard") -> list[Column]:
    """Sums of the per-row measures: counts as bigint, money as double."""
    counts, money = rule_set(rules)
    aggs = [F.sum(count_flag(p)).cast("bigint").alias(n) for n, p in counts.items()]
    aggs += [(F.sum(money_price(c, p)) / F.lit(1000.0)).alias(n)
             for n, (c, p) in money.items()]
    return aggs


def with_rates(report: DataFrame) -> DataFrame:
    """win_rate = wins / bids and click_rate = clicks / impressions, NULL on 0."""
    return (report
            .withColumn("win_rate", F.try_divide(F.col("wins"), F.col("bids")).cast("double"))
            .withColumn("click_rate",
                        F.try_divide(F.col("clicks"), F.col("impressions")).cast("double")))


def funnel_report(log: DataFrame, keys: KeySpec, rules: str = "standard") -> DataFrame:
    """Funnel measures summed per group of ``keys``.

    ``keys`` are column names or a mapping of output name to expression.  The
    standard rules give the eleven-column layout with rates; the strict rules
    the nine-column layout.  Group values are used as stored; NULL is a group.
    """
    names = _key_names(keys)
    report = log.groupBy(*_keys(keys)).agg(*measure_aggregates(rules))
    if rules == "standard":
        return with_rates(report).select(*names, *KPI11)
    return report.select(*names, *KPI9)


def region_counts(log: DataFrame) -> DataFrame:
    """Rows with a non-NULL session id per province and city."""
    return (log.groupBy("provincename", "cityname")
            .agg(F.count("sessionid").alias("ct"))
            .select("ct", "provincename", "cityname"))


def region_requests(log: DataFrame) -> DataFrame:
    """The three standard request stages summed per province and city."""
    counts, _ = rule_set("standard")
    return log.groupBy("provincename", "cityname").agg(*[
        F.sum(count_flag(counts[n])).cast("bigint").alias(n)
        for n in ("raw_requests", "valid_requests", "ad_requests")])


def report_region(log: DataFrame) -> DataFrame:
    return funnel_report(log, ["provincename", "cityname"])


def report_carrier(log: DataFrame) -> DataFrame:
    return funnel_report(log, {"carrier": label_columns()["carrier"]})


def report_network(log: DataFrame) -> DataFrame:
    return funnel_report(log, {"network": label_columns()["network"],
                               "networkmannerid": F.col("networkmannerid")})


def report_device_type(log: DataFrame) -> DataFrame:
    return funnel_report(log, {"device_type": label_columns()["device_type"],
                               "devicetype": F.col("devicetype")})


def report_os(log: DataFrame) -> DataFrame:
    return funnel_report(log, {"os": label_columns()["os"], "client": F.col("client")})


def report_media(log: DataFrame) -> DataFrame:
    return funnel_report(log, ["appname", "appid"])


def report_region_strict(log: DataFrame) -> DataFrame:
    return funnel_report(log, ["provincename", "cityname"], rules="strict")


def report_outcome_breakdown(log: DataFrame, keys: Sequence[str] = ("provincename", "cityname")
                             ) -> DataFrame:
    """The report grouped also by each row's own outcome flags and amounts.

    Counts are summed; rates divide the group's wins flag by its bids flag
    and its clicks flag by its impressions flag (0.0, 1.0 or NULL); cost and
    spend are the per-row amounts the group shares.
    """
    counts, money = rule_set("standard")
    outcome = {
        "_bid": count_flag(counts["bids"]), "_win": count_flag(counts["wins"]),
        "_imp": count_flag(counts["impressions"]), "_clk": count_flag(counts["clicks"]),
        "spend": money_amount(*money["spend"]), "cost": money_amount(*money["cost"]),
    }
    grouped = log.groupBy(*[F.col(k) for k in keys], *[c.alias(n) for n, c in outcome.items()])
    report = grouped.agg(*[F.sum(count_flag(p)).cast("bigint").alias(n) for n, p in counts.items()])
    return (report
            .withColumn("win_rate", F.try_divide(F.col("_win"), F.col("_bid")).cast("double"))
            .withColumn("click_rate", F.try_divide(F.col("_clk"), F.col("_imp")).cast("double"))
            .select(*keys, *KPI11))


# The six standard reports of the suite: dimension -> (key1, key2) expressions.
def _suite_dimensions() -> dict[str, tuple[str, str | None]]:
    return {
        "region": ("provincename", "cityname"),
        "carrier": ("carrier", None),
        "network": ("network", "networkmannerid"),
        "device_type": ("device_type", "devicetype"),
        "os": ("os", "client"),
        "media": ("appname", "appid"),
    }


def standard_funnel_suite(log: DataFrame) -> DataFrame:
    """All six standard reports from one scan, as one long table.

    A single GROUPING SETS aggregate expands each row once per report before
    partial aggregation, so the log is read once and shuffled once as
    partial sums.  The grouping flag of each report's first key tells the
    rows apart, so NULL keys stay groups of their own.
    """
    dims = _suite_dimensions()
    labelled = log.withColumns(label_columns())
    sets = [[F.col(k1)] + ([F.col(k2)] if k2 else []) for k1, k2 in dims.values()]
    columns = sorted({c for pair in dims.values() for c in pair if c})
    grouped = labelled.groupingSets(sets, *[F.col(c) for c in columns]).agg(
        *measure_aggregates("standard"),
        *[F.grouping(k1).alias(f"_g_{name}") for name, (k1, _) in dims.items()])
    dimension = key1 = key2 = None
    for name, (k1, k2) in dims.items():
        hit = F.col(f"_g_{name}") == 0
        v1 = F.col(k1).cast("string")
        v2 = F.col(k2).cast("string") if k2 else F.lit(None).cast("string")
        dimension = F.when(hit, F.lit(name)) if dimension is None else dimension.when(hit, F.lit(name))
        key1 = F.when(hit, v1) if key1 is None else key1.when(hit, v1)
        key2 = F.when(hit, v2) if key2 is None else key2.when(hit, v2)
    return (with_rates(grouped)
            .select(dimension.alias("dimension"), key1.alias("key1"), key2.alias("key2"), *KPI11))


def preview(report: DataFrame, order_by: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result in a fixed order (a top-n sort)."""
    return report.orderBy(*order_by).limit(n)


def report_region_preview(log: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` regions by raw requests, ties by province then city."""
    return preview(report_region(log), [F.col("raw_requests").desc(),
                                        F.col("provincename").asc_nulls_first(),
                                        F.col("cityname").asc_nulls_first()], n)


def approx_reach(log: DataFrame, keys: Sequence[str], lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct primary user ids per group.

    Each task folds its rows into an HLL sketch per group (2^lg_config_k
    registers, about 1.6% standard error at the default); only sketches are
    shuffled.  Small groups stay in the sketch's exact coupon mode.  Rows
    without an identifier are ignored; a group without any reports 0.
    """
    user = F.when(has_identifier(), primary_id())
    return (log.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k)).cast("bigint")
                 .alias("users")))
