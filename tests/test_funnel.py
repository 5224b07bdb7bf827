"""Funnel measures and reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators import funnel, reports
from tests.rows import make_log

BILLED_WIN = {"iseffective": 1, "isbilling": 1, "iswin": 1}


def test_stage_four_counts_only_under_standard_rules(spark):
    log = make_log(spark, [{"requestmode": 1, "processnode": 4}])
    std = funnel.funnel_flags(log).first()
    strict = funnel.funnel_flags_strict(log).first()
    assert (std.raw_requests, std.valid_requests, std.ad_requests) == (1, 1, 1)
    assert (strict.raw_requests, strict.valid_requests, strict.ad_requests) == (0, 0, 0)


def test_win_without_bid_or_order(spark):
    log = make_log(spark, [
        {**BILLED_WIN, "isbid": 0, "adorderid": 5, "winprice": 2000.0},
        {**BILLED_WIN, "isbid": 1, "adorderid": 0, "winprice": 2000.0},
    ])
    std = funnel.funnel_flags(log).collect()
    strict = funnel.funnel_flags_strict(log).collect()
    assert [(r.wins, r.spend) for r in std] == [(1, 2.0), (0, 2.0)]
    assert [(r.wins, r.spend) for r in strict] == [(0, 0.0), (0, 0.0)]


def test_rates_null_without_bids_or_impressions(spark):
    log = make_log(spark, [{"requestmode": 1, "processnode": 1, "provincename": "P"}])
    r = reports.report_region(log).first()
    assert r.win_rate is None and r.click_rate is None and r.raw_requests == 1


def test_money_sums_versus_outcome_breakdown(spark):
    rows = [{**BILLED_WIN, "isbid": 1, "adorderid": 1, "winprice": p, "provincename": "P"}
            for p in (1000.0, 3000.0)]
    log = make_log(spark, rows)
    region = reports.report_region(log).collect()
    assert len(region) == 1 and region[0].spend == 4.0 and region[0].win_rate == 1.0
    broken = sorted(r.spend for r in reports.report_outcome_breakdown(log).collect())
    assert broken == [1.0, 3.0]


def test_row_rates_are_one_or_null(spark):
    log = make_log(spark, [{**BILLED_WIN, "isbid": 1, "adorderid": 2, "winprice": 500.0},
                           {"requestmode": 2, "iseffective": 1}])
    rows = funnel.funnel_row_rates(log).orderBy("sessionid").collect()
    assert rows[0].win_rate == 1.0 and rows[0].spend == 0.5 and rows[0].click_rate is None
    assert rows[1].win_rate is None and rows[1].impressions == 1 and rows[1].clicks is None


def test_labels(spark):
    log = make_log(spark, [{"ispid": 1, "networkmannername": "Wifi", "devicetype": 2, "client": 1},
                           {"ispid": 9, "networkmannername": "WiFi", "devicetype": 1, "client": 3}])
    rows = funnel.label_dimensions(log).orderBy("sessionid").collect()
    assert (rows[0].carrier, rows[0].network, rows[0].device_type, rows[0].os) == (
        "电信", "其他", "平板", "Andriod")
    assert (rows[1].carrier, rows[1].network, rows[1].device_type, rows[1].os) == (
        "其他", "WiFi", "手机", "wp")


MEASURES = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions",
            "clicks", "cost", "spend"]


def totals(df):
    return [round(v, 6) for v in df.agg(*[F.sum(m) for m in MEASURES]).first()]


def test_report_totals_agree_across_dimensions(spark, sf001):
    log = spark.read.parquet(f"{sf001}/bid_log.parquet")
    base = totals(reports.report_region(log))
    for report in (reports.report_carrier, reports.report_network, reports.report_device_type,
                   reports.report_os, reports.report_media):
        assert totals(report(log)) == base


def test_strict_counts_never_exceed_standard(spark, odd):
    log = spark.read.parquet(f"{odd}/bid_log.parquet")
    std = reports.report_region(log).alias("a")
    strict = reports.report_region_strict(log).alias("b")
    keys = ["provincename", "cityname"]
    joined = std.join(strict, [std[k].eqNullSafe(strict[k]) for k in keys])
    for m in ("raw_requests", "valid_requests", "ad_requests"):
        assert joined.filter(F.col(f"b.{m}") > F.col(f"a.{m}")).count() == 0
    assert strict.filter("wins > bids").count() == 0
    assert joined.count() == std.count() == strict.count()


def test_suite_equals_individual_reports(spark, odd):
    log = spark.read.parquet(f"{odd}/bid_log.parquet")
    suite = reports.standard_funnel_suite(log)
    region = reports.report_region(log)
    got = suite.filter("dimension = 'region'").drop("dimension")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, region.collect()), key=repr)
    carrier = reports.report_carrier(log)
    got = suite.filter("dimension = 'carrier'").drop("dimension", "key2")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, carrier.collect()), key=repr)
    assert suite.select("dimension").distinct().count() == 6
