"""Journeys, identity updates, shared identifiers and bid prices against plain Python
(all hand-made rows are made up)."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from adlens.operators import auctions, glue, journeys
from adlens.operators.identity import identity_edges
from adlens.operators.identity_map import merge_identities, read_identity_map
from adlens.plans import campaigns, profiles
from adlens.sources.tables import read_bid_log
from tests.rows import make_log
from tests.test_campaigns import _time


def plain_journeys(rows, pause=timedelta(days=1)):
    """(user, first, last, rows, stage) from (user, time, mode, stage of request, effective)."""
    by_user = defaultdict(list)
    for user, at, *kind in rows:
        by_user[user].append((at, kind))
    for user, events in by_user.items():
        events.sort()
        starts = [0, *(i for i in range(1, len(events)) if events[i][0] - events[i - 1][0] > pause), len(events)]
        for a, b in zip(starts, starts[1:]):
            part = events[a:b]
            asks = [t for t, (mode, node, _) in part if mode == 1 and node >= 1]
            seen = [t for t, (mode, _, ok) in part if mode == 2 and ok == 1 and asks and t >= min(asks)]
            clicks = [t for t, (mode, _, ok) in part if mode == 3 and ok == 1 and seen and t >= min(seen)]
            yield user, part[0][0], part[-1][0], len(part), 3 if clicks else 2 if seen else 1 if asks else 0


def test_journeys_equal_a_plain_walk(spark, odd):
    users = {r.sessionid: r.user_id for r in profiles.primary_user_id(spark, odd).collect()}
    log = {r.sessionid: r for r in read_bid_log(spark, odd).select(
        "sessionid", "requestdate", "requestmode", "processnode", "iseffective").collect()}
    rows = [(users[s], _time(r.requestdate), r.requestmode, r.processnode, r.iseffective) for s, r in log.items()
            if users[s] and _time(r.requestdate)]
    assert sorted(map(tuple, campaigns.user_journeys(spark, odd).collect())) == sorted(plain_journeys(rows))


def test_journeys_by_hand(spark):
    def row(at, mode, **more):
        return {"imei": "1", "requestdate": at, "requestmode": mode, "processnode": 1, "iseffective": 1, **more}
    log = make_log(spark, [row("2026-10-01 10:00:00", 3), row("2026-10-01 10:00:00", 2), row("2026/10/01 10:00:00", 1),
                           row("2026-10-02 10:00:00", 0), row("2026-10-03 10:00:01", 2), row("2026-10-03 10:00:02", 1),
                           row("2026-10-03 10:00:03", 3), row("never", 1), row("2026-10-03 10:00:02", 1, imei=" "),
                           row("2026-10-03 10:00:02", 1, sessionid="s5")])
    day = lambda d, s=0: datetime(2026, 10, d, 10, 0, s)
    assert sorted(tuple(r)[1:] for r in journeys.user_journeys(log).collect()) == [(day(1), day(2), 4, 3), (day(3, 1), day(3, 3), 3, 1)]


def test_updates_give_the_components_of_the_whole_log(spark, odd, scratch):
    log = read_bid_log(spark, odd)
    parts = [log.filter(f"crc32(sessionid) % 3 = {i}") for i in range(3)]
    maps = []
    for part in (*parts, parts[1]):
        profiles.update_identity_map(part, scratch)
        maps.append({r.user_id: (r.component, r.stored_component) for r in read_identity_map(spark, scratch).collect()})
    whole = {r.user_id: r.component for r in profiles.device_identity_components(spark, odd).collect()}
    assert {k: c for k, (c, _) in maps[2].items()} == whole
    for before, after in zip(maps, maps[1:]):
        assert {k: c for k, (c, _) in before.items()} == {k: c for k, (_, c) in after.items() if c is not None}
    assert maps[3] == {k: (c, c) for k, c in whole.items()}


def test_a_merge_rewrites_the_stored_map_in_one_read(spark, scratch):
    profiles.update_identity_map(make_log(spark, [{"imei": "1", "mac": "a"}, {"imei": "2", "mac": "b"}, {"imei": "3"}]), scratch)
    stored = read_identity_map(spark, scratch).select("user_id", "component")
    merged = merge_identities(stored, identity_edges(make_log(spark, [{"mac": "b", "idfa": "x"}, {"imei": "1", "idfa": "x"}, {"idfa": "y"}])))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert sorted(map(tuple, merged.collect()), key=str) == [
        ("ID: x", "ID: x", None), ("ID: y", "ID: y", None), ("IM: 1", "ID: x", "IM: 1"), ("IM: 2", "ID: x", "IM: 2"),
        ("IM: 3", "IM: 3", "IM: 3"), ("MC: a", "ID: x", "IM: 1"), ("MC: b", "ID: x", "IM: 2")]


def plain_closeness(rows):
    near = defaultdict(set)
    for ids in rows:
        for a in ids:
            near[a] |= set(ids) - {a}
    for a, others in near.items():
        linked = sum(c in near[b] for b, c in itertools.combinations(others, 2))
        n = len(others)
        yield a, n, linked, linked / (n * (n - 1) / 2) if n > 1 else None


def test_shared_identifiers_equal_a_plain_count(spark, odd):
    rows = [r.user_ids for r in profiles.all_user_ids(spark, odd).collect()]
    got = sorted(map(tuple, profiles.shared_identifiers(spark, odd).collect()))
    assert got == sorted(plain_closeness(rows))
    assert sum(r[2] for r in got) % 3 == 0


def test_a_placeholder_links_strangers(spark):
    log = make_log(spark, [{"imei": str(i), "mac": f"m{i}", "idfa": "0000"} for i in range(5)] + [{"imei": "alone"}, {}])
    got = {r.user_id: tuple(r)[1:] for r in glue.shared_identifiers(log).collect()}
    assert got["ID: 0000"] == (10, 5, pytest.approx(1 / 9)) and got["IM: 3"] == (2, 1, 1.0) and got["IM: alone"] == (0, 0, None)
    assert glue.shared_identifiers(log.limit(0)).count() == 0


def test_pairs_are_made_of_numbers(spark, monkeypatch):
    made, pairs = [], glue.neighbour_pairs

    def watched(*args):
        made.append(pairs(*args))
        return made[-1]

    monkeypatch.setattr(glue, "neighbour_pairs", watched)
    # Blank, missing and repeated values, and a row that comes twice.
    log = make_log(spark, [{"imei": "1", "mac": "a", "idfa": " "}, {"imei": "1", "mac": "a", "idfa": None}, {"imei": "1"},
                           {"mac": "a", "idfa": "1"}, {"openudid": "x"}, {"openudid": "x"}, {"imei": None}])
    got = sorted(map(tuple, glue.shared_identifiers(log).collect()))
    assert got == [("ID: 1", 1, 0, None), ("IM: 1", 1, 0, None), ("MC: a", 2, 0, 0.0), ("OD: x", 0, 0, None)]
    assert [dict(df.dtypes) for df in made] == [{"a": "bigint", "b": "bigint"}]
    assert sorted(map(tuple, pairs(log).collect())) == [
        ("ID: 1", "MC: a"), ("IM: 1", "IM: 1"), ("IM: 1", "MC: a"), ("OD: x", "OD: x")]


def plain_landscape(bids):
    """The fitted chance at a price: the largest, over first prices up to it, of the
    smallest share of wins, over last prices from it on."""
    apps = defaultdict(lambda: defaultdict(list))
    for app, price, won in bids:
        apps[app][price].append(won)
    for app, prices in apps.items():
        order = sorted(prices)
        total = list(itertools.accumulate((len(prices[p]) for p in order), initial=0))
        wins = list(itertools.accumulate((sum(prices[p]) for p in order), initial=0))
        share = lambda a, b: Fraction(wins[b] - wins[a], total[b] - total[a])
        for i, price in enumerate(order):
            fit = max(min(share(a, b) for b in range(i + 1, len(order) + 1)) for a in range(i + 1))
            yield repr(app), price, len(prices[price]), sum(prices[price]), float(fit)


def test_landscape_equals_the_best_rising_fit(spark, odd):
    log = {r.sessionid: r for r in read_bid_log(spark, odd).filter("iseffective = 1 AND isbilling = 1 AND isbid = 1").select(
        "sessionid", "appid", "bidprice", "iswin", "adorderid").collect()}
    bids = [(r.appid, r.bidprice, r.iswin == 1 and r.adorderid != 0) for r in log.values() if abs(r.bidprice) < float("inf")]
    got = sorted((repr(r[0]), *r[1:]) for r in campaigns.bid_landscape(spark, odd).collect())
    assert got == sorted(plain_landscape(bids))


def test_landscape_is_the_same_in_small_ranges(spark):
    bid = {"iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 1}
    made = [(None if i % 5 == 0 else "a", float(i % 40), (i * 7919) % 97 < i % 40 + 20) for i in range(600)]
    log = make_log(spark, [{"appid": a, "bidprice": p, "iswin": int(w), **bid} for a, p, w in made]
                   + [{"bidprice": float("nan"), **bid}])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = auctions.bid_landscape(log).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((repr(r[0]), *r[1:]) for r in got) == sorted(plain_landscape(made))
    assert Counter(r.appid for r in got) == {"a": 32, None: 8}
