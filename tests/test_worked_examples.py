"""Jobs on small tables whose results are worked out by hand (all values are made up)."""

from __future__ import annotations

from datetime import date

import pytest

from adlens.operators import apps, campaigns, profiles
from adlens.plans import profiles as jobs
from adlens.sources.schema import AD_LOG_SCHEMA
from tests.rows import make_log


def test_stop_words_are_dropped_exactly(spark):
    log = make_log(spark, [{"keywords": "the|car||The|the "}, {"keywords": ""}, {"keywords": None}, {"keywords": "the|the"},
                           {"keywords": "red|red"}])
    words = spark.createDataFrame([("the",), ("the",), (None,), ("a|b",)], "word string")
    kept = apps.drop_stopwords(apps.keyword_tokens(log, ["sessionid"]), words)
    assert sorted(map(tuple, kept.select("sessionid", "pos", "word").collect())) == [
        ("s0", 1, "car"), ("s0", 2, ""), ("s0", 3, "The"), ("s0", 4, "the "), ("s1", 0, ""), ("s4", 0, "red"), ("s4", 1, "red")]


def test_bills_with_repeats_late_rows_and_unreadable_dates(spark):
    def won(at, price, session, **more):
        return {"requestdate": at, "winprice": price, "adpayment": 2 * price, "sessionid": session, "advertisersid": 1,
                "iseffective": 1, "isbilling": 1, "iswin": 1, **more}
    log = make_log(spark, [won("2026-10-02 09:00:00", 3000.0, "b"), won("2026-10-01 23:59:59", 1000.0, "late"),
                           won("2026-10-02 09:00:00", 3000.0, "b"), won("2026/10/02 10:00:00", 500.0, "c"), won("", 7000.0, "d"),
                           won("2026-10-02 10:00:00", 9000.0, "lost", iswin=0), won("2026-10-02 10:00:00", 2000.0, "e", advertisersid=2)])
    got = {(r.advertisersid, r.day): tuple(r)[2:] for r in campaigns.advertiser_statement(log).collect()}
    assert got == {(1, date(2026, 10, 1)): (1, 1.0, 2.0, 1.0), (1, date(2026, 10, 2)): (2, 3.5, 7.0, 4.5), (1, None): (1, 7.0, 14.0, None),
                   (2, date(2026, 10, 2)): (1, 2.0, 4.0, 2.0)}


def test_merged_profiles_of_the_first_users(spark):
    per_user = spark.createDataFrame([("IM: 1", "t", 2), ("MC: 1", "t", 3), ("IM: 2", "u", 1)], "user_id string, tag string, weight long")
    components = spark.createDataFrame([("IM: 1", "IM: 1"), ("MC: 1", "IM: 1"), ("IM: 2", "IM: 2")], "user_id string, component string")
    assert [r.component for r in profiles.first_components(components, 1).collect()] == ["IM: 1"]
    assert sorted(map(tuple, profiles.unified_profiles(per_user, components).collect())) == [
        ("IM: 1", "IM: 1", 0), ("IM: 1", "MC: 1", 0), ("IM: 1", "t", 5), ("IM: 2", "IM: 2", 0), ("IM: 2", "u", 1)]


@pytest.fixture()
def day_tables(spark, scratch):
    """Two log lines of one device, known by its imei and its mac, and one too short."""
    def line(**values):
        return ",".join(str(values.get(f.name, "")) for f in AD_LOG_SCHEMA.fields)
    tables = {
        "raw_log_lines": ([(line(sessionid="a", imei="7", mac="m", client=1, appid="x"),),
                           (line(sessionid="b", mac="m", client=1, keywords="football|the sport|mountain"),), ("a,b",)], "line string"),
        "app_dict_lines": ([(1, "0\tChess\t2\t3\tx")], "line_no long, line string"),
        "stop_words": ([("the sport",)], "word string"),
        "geo_cache": ([], "geohash string, areas string, cached_at timestamp_ntz"),
        "geo_responses": ([], "response_id long, long string, lat string, body string, fetched_at timestamp_ntz"),
        "stored_profiles": ([("IM: 7", "old:1", jobs.DAILY_PROFILE_DAY), ("IM: 7", "old:1", "2026-10-01")],
                            "user_id string, tags string, day string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_the_days_job_by_hand(spark, day_tables):
    store = {(r.user_id, r.day): r.tags for r in jobs.raw_log_to_user_store(spark, day_tables).collect()}
    assert set(store) == {("IM: 7", jobs.DAILY_PROFILE_DAY), ("IM: 7", "2026-10-01")}
    assert store["IM: 7", "2026-10-01"] == "old:1"
    items = dict(item.rsplit(":", 1) for item in store["IM: 7", jobs.DAILY_PROFILE_DAY].split(","))
    assert {k: items.pop(k) for k in ("IM: 7", "MC: m", "APPChess", "Kfootball", "Kmountain")} == {
        "IM: 7": "0", "MC: m": "0", "APPChess": "1", "Kfootball": "1", "Kmountain": "1"}
    # What is left are the operating system, network and carrier of both lines.
    assert sorted(items.values()) == ["2", "2", "2"]
