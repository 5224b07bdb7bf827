"""Estimated reach against the exact distinct count."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlens.functions.ids import has_identifier, primary_id
from adlens.operators import reports
from tests.rows import make_log


def exact(log, keys):
    user = F.when(has_identifier(), primary_id())
    return {tuple(r[:-1]): r[-1] for r in
            log.groupBy(*keys).agg(F.count_distinct(user).alias("u")).collect()}


def check(log, keys):
    truth = exact(log, keys)
    est = {tuple(r[:-1]): r[-1] for r in reports.approx_reach(log, keys).collect()}
    assert est.keys() == truth.keys()
    small = [k for k, v in truth.items() if v < 100]
    assert all(est[k] == truth[k] for k in small)
    close = [k for k, v in truth.items() if abs(est[k] - v) <= 0.05 * v]
    assert len(close) >= 0.95 * len(truth)


def test_reach_on_the_tables(spark, sf001, odd):
    for root in (sf001, odd):
        log = spark.read.parquet(f"{root}/bid_log.parquet")
        check(log, ["provincename", "cityname"])
        check(log, ["appid"])


def test_reach_of_large_groups(spark):
    rng = random.Random(11)
    rows = [{"appid": f"a{g}", "imei": f"d{rng.randrange(20000)}"} for g in range(3) for _ in range(6000)]
    rows += [{"appid": "none"}, {"appid": None, "mac": " "}]
    log = make_log(spark, rows)
    check(log, ["appid"])
    est = {r.appid: r.users for r in reports.approx_reach(log, ["appid"]).collect()}
    assert est["none"] == 0 and est[None] == 0
