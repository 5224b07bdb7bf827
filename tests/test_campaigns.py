"""Advertiser jobs and the ingest audit against plain Python (all hand-made rows are made up)."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from adlens.operators import campaigns
from adlens.plans import campaigns as jobs
from adlens.plans import ingest, profiles
from adlens.sources.ingest import audit_numbers, dropped_lines, read_ad_log
from adlens.sources.schema import AD_LOG_FIELD_COUNT
from adlens.sources.tables import read_table
from tests.rows import make_log


def _time(text):
    if re.fullmatch(r"\d{4}([-/])\d\d\1\d\d \d\d:\d\d:\d\d", text or ""):
        return datetime.strptime(text.replace("/", "-"), "%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clicks_are_credited_like_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    users = {r.sessionid: r.user_id for r in profiles.primary_user_id(spark, root).collect()}
    log = {r.sessionid: r for r in read_table(spark, root, "bid_log").filter("iseffective = 1").select(
        "sessionid", "advertisersid", "requestmode", "requestdate", "appid").collect()}
    seen = defaultdict(list)
    for s, r in log.items():
        if r.requestmode == 2 and users[s] and _time(r.requestdate):
            seen[users[s], r.advertisersid].append((_time(r.requestdate), s, r.appid))
    expected = []
    for s, r in log.items():
        if r.requestmode == 3:
            at = _time(r.requestdate)
            best = max((i for i in seen[users[s], r.advertisersid] if i[0] <= at), default=None) if at else None
            expected.append((s, r.advertisersid, *((best[1], best[2], int((at - best[0]).total_seconds()))
                                                   if best else (None, None, None))))
    got = [tuple(r) for r in jobs.click_attribution(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_click_credit_ties_and_hours(spark):
    def row(mode, at, **more):
        return {"requestmode": mode, "iseffective": 1, "imei": "1", "requestdate": at, **more}
    log = make_log(spark, [row(2, "2026-10-01 10:59:59"), row(2, "2026/10/01 10:59:59"), row(3, "2026-10-01 13:00:00"),
                           row(3, "2026-10-01 10:59:59"), row(3, "2026-10-01 10:00:00"), row(3, "soon"),
                           row(3, "2026-10-02 00:00:00", imei=" "), row(3, "2026-10-02 00:00:00", advertisersid=5)])
    got = {r.sessionid: (r.impression_sessionid, r.delay_seconds) for r in campaigns.click_attribution(log).collect()}
    nothing = (None, None)
    assert got == {"s2": ("s1", 7201), "s3": ("s1", 0), "s4": nothing, "s5": nothing, "s6": nothing, "s7": nothing}


def test_lookalikes_by_hand(spark):
    rows = [("seed", "a", 2), ("seed", "c", 1), ("x", "a", 1), ("y", "b", 3), ("z", "c", 1), ("z", "b", 1)]
    given = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    seed = spark.createDataFrame([("seed",)], "user_id string")
    got = {r.user_id: r.score for r in campaigns.lookalike_audience(given, seed).collect()}
    assert got == pytest.approx({"x": 2 / math.sqrt(5), "y": 0.0, "z": 1 / math.sqrt(10)})
    assert campaigns.lookalike_audience(given, seed.limit(0)).count() == 0


def test_audit_counts_bad_numbers_and_keeps_every_line(spark):
    fields = ["0"] * AD_LOG_FIELD_COUNT
    fields[1], fields[2], fields[9], fields[10] = "", "1.5", "1.5", "inf"
    lines = [",".join(fields)] * 2 + ["," * (AD_LOG_FIELD_COUNT - 1), "", "a,b", None]
    raw = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.column_name: (r.empty_values, r.bad_values) for r in audit_numbers(read_ad_log(raw)).collect()}
    assert len(got) == 37
    assert {k: v for k, v in got.items() if v != (0, 0)} == {
        "advertisersid": (2, 0), "adorderid": (0, 2), "adppprice": (0, 2)}
    assert Counter(r.line for r in dropped_lines(raw).collect()) == Counter(lines[2:])
    assert {tuple(r)[1:] for r in audit_numbers(read_ad_log(raw.limit(0))).collect()} == {(0, 0)}


def test_quarantine_and_typed_log_hold_all_lines(spark, odd, scratch):
    ingest.ingest_audit(spark, odd, f"{scratch}/dropped")
    kept = ingest.type_ad_log(spark, odd).count()
    assert kept + spark.read.parquet(f"{scratch}/dropped").count() == read_table(spark, odd, "raw_log_lines").count()


def test_the_days_job_repeats_without_change(spark, odd, scratch):
    store = f"{scratch}/store"
    first = sorted(map(tuple, profiles.raw_log_to_user_store(spark, odd, store=store).collect()))
    assert first and {r[2] for r in first} == {profiles.DAILY_PROFILE_DAY}
    assert sorted(map(tuple, profiles.raw_log_to_user_store(spark, odd, store=store).collect())) == first
