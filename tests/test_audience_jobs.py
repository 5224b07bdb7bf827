"""Frequency caps, media plans, influence, interests and click chances against plain
Python (all hand-made rows are made up)."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import date, timedelta

import pytest

from adlens.operators import influence, interests, media
from adlens.plans import campaigns, profiles
from adlens.sources.tables import read_bid_log, read_table
from adlens.streaming import jobs
from tests.rows import make_log
from tests.test_campaigns import _time

DAY = timedelta(days=1)


def impressions(spark, root):
    """(sessionid, user, time, app, advertiser) of distinct effective impressions."""
    users = {r.sessionid: r.user_id for r in profiles.primary_user_id(spark, root).collect()}
    log = read_bid_log(spark, root).filter("iseffective = 1 AND requestmode = 2")
    return {r.sessionid: (users[r.sessionid], _time(r.requestdate)) for r in log.select("sessionid", "requestdate").collect()}


def plain_alerts(shown, cap=2):
    by_user = defaultdict(list)
    for session, (user, at) in shown.items():
        if user and at:
            by_user[user].append((at, session))
    for user, rows in by_user.items():
        for at, session in rows:
            seen = sum(at - DAY < other <= at for other, _ in rows)
            if seen > cap:
                yield session, user, at, seen


def test_cap_alerts_do_not_depend_on_arrival(spark, odd, scratch):
    expected = sorted(plain_alerts(impressions(spark, odd)))
    assert expected and sorted(map(tuple, jobs.frequency_cap_alerts(spark, odd).select(
        "sessionid", "user_id", "shown_at", "seen").collect())) == expected
    # In three parts, with a stop between them; the files arrive in one folder.
    log, folder = read_bid_log(spark, odd), f"{scratch}/log"
    for i in (2, 0, 1):
        log.filter(f"crc32(concat(sessionid, '?')) % 3 = {i}").coalesce(1).write.mode("append").parquet(folder)
        got = jobs.frequency_cap_alerts_from(spark, folder, f"{scratch}/caps", f"{scratch}/ckpt")
    assert sorted(map(tuple, got.collect())) == expected


def test_media_plan_equals_a_plain_greedy_choice(spark, odd):
    users = {r.sessionid: r.user_id for r in profiles.primary_user_id(spark, odd).collect()}
    reach = defaultdict(set)
    for r in read_bid_log(spark, odd).select("sessionid", "appid").collect():
        if users[r.sessionid] and (r.appid or "").strip(" \t\r\n　"):
            reach[r.appid].add(users[r.sessionid])
    expected, held = [], set()
    for position in range(1, 11):
        app = min(reach, key=lambda a: (-len(reach[a] - held), a))
        new = len(reach[app] - held)
        held |= reach[app]
        expected.append((position, app, new, len(held)))
    assert sorted(map(tuple, campaigns.media_plan(spark, odd).collect())) == expected


def test_media_plan_ends_when_all_are_reached(spark):
    log = make_log(spark, [{"imei": "1", "appid": "b"}, {"imei": "1", "appid": "a"}, {"imei": "2", "appid": "c"},
                           {"imei": "", "appid": "d"}, {"imei": "3", "appid": " "}])
    assert [tuple(r) for r in media.media_plan(log).collect()] == [(1, "a", 1, 1), (2, "c", 1, 2)]
    assert media.media_plan(log.limit(0)).count() == 0


def test_audience_overlap_equals_plain_sets(spark, odd):
    users = {r.sessionid: r.user_id for r in profiles.primary_user_id(spark, odd).collect()}
    shown, seen = defaultdict(set), defaultdict(set)
    for r in read_bid_log(spark, odd).select("sessionid", "advertisersid", "provincename", "requestmode", "iseffective").collect():
        if user := users[r.sessionid]:
            if r.requestmode == 2 and r.iseffective == 1:
                shown[r.advertisersid].add(user)
            if (r.provincename or "").strip(" \t\r\n　"):
                seen[r.provincename].add(user)
    expected = {(a, p, len(shown[a] & seen[p]), len(shown[a]), len(seen[p])) for a in shown for p in seen if shown[a] & seen[p]}
    got = campaigns.audience_overlap(spark, odd).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_a_province_counts_whoever_advertised_there(spark):
    ad = {"requestmode": 2, "iseffective": 1}
    log = make_log(spark, [{"imei": "1", "advertisersid": 7, "provincename": "north", **ad},
                           {"imei": "1", "advertisersid": 8, "provincename": "south"},  # a request shows no ad
                           {"imei": "2", "advertisersid": 7, "provincename": " ", **ad},
                           {"imei": "3", "provincename": "south"}, {"advertisersid": 7, "provincename": "south", **ad}])
    assert sorted(map(tuple, media.audience_overlap(log).collect())) == [(7, "north", 1, 2, 1), (7, "south", 1, 2, 2)]
    assert media.audience_overlap(log.limit(0)).count() == 0


def plain_influence(people, links):
    near = {p: set() for p in people} | {p: set() for link in links for p in link}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    value = dict.fromkeys(near, 1 / len(near))
    for _ in range(300):
        alone = sum(v for p, v in value.items() if not near[p])
        value = {p: 0.15 / len(near) + 0.85 * (sum(value[f] / len(near[f]) for f in near[p]) + alone / len(near)) for p in near}
    return {p: (len(near[p]), value[p]) for p in near}


def test_influence_without_friends(spark):
    people = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    links = spark.createDataFrame([(1, 1)], "src long, dst long")
    assert sorted(map(tuple, influence.friend_influence(links, people).collect())) == [(1, 0, 0.5), (2, 0, 0.5)]
    assert influence.friend_influence(links.limit(0), people.limit(0)).count() == 0


def test_interests_fade_and_unreadable_items_are_kept_aside(spark, odd, scratch):
    components = {r.user_id: r.component for r in profiles.device_identity_components(spark, odd).collect()}
    rows, aside = [], []
    for r in read_table(spark, odd, "stored_profiles").select("user_id", "tags", "day").collect():
        try:
            day = date.fromisoformat(r.day) if re.fullmatch(r"\d{4}-\d\d-\d\d", r.day) else None
        except ValueError:
            day = None
        for item in r.tags.split(","):
            parts = re.fullmatch(r"(?s)(.+):([0-9]+)", item)
            (rows if day and parts else aside).append((r.user_id, day if day and parts else r.day, item))
    latest, expected = max(d for _, d, _ in rows), defaultdict(float)
    for user, day, item in rows:
        tag, weight = item.rsplit(":", 1)
        expected[components.get(user, user), tag] += int(weight) * 0.5 ** ((latest - day).days / 7)
    got = {(r.component, r.tag): r.weight for r in profiles.interest_profiles(spark, odd, f"{scratch}/aside").collect()}
    assert got == pytest.approx(dict(expected))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/aside").collect())) == sorted(aside)


def test_items_by_hand(spark):
    given = spark.createDataFrame([("u", "a:b:2,c,:3,d:1x,e:4", "2026-10-08"), ("u", "e:4", "2026-10-01"), ("v", "f:1", "2026-02-30")],
                                  "user_id string, tags string, day string")
    items = interests.profile_items(given)
    assert sorted(r["item"] for r in interests.unreadable_items(items).collect()) == [":3", "c", "d:1x", "f:1"]
    alone = spark.createDataFrame([], "user_id string, component string")
    assert sorted(map(tuple, interests.interest_profiles(items, alone).collect())) == [("u", "a:b", 2.0), ("u", "e", 6.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_click_chances_beat_the_common_share(spark, request, folder):
    root = request.getfixturevalue(folder)
    shown = {s: at for s, (_, at) in impressions(spark, root).items() if at}
    split = _time("2026-10-30 00:00:00")
    past = {r.impression_sessionid for r in campaigns.click_attribution(spark, root).collect()
            if r.impression_sessionid and shown[r.impression_sessionid] + timedelta(seconds=r.delay_seconds) < split}
    clicked = {r.impression_sessionid for r in campaigns.click_attribution(spark, root).collect()}
    got = {r.sessionid: r.click_chance for r in campaigns.click_prediction(spark, root).collect()}
    assert got.keys() == {s for s, at in shown.items() if at >= split}
    before = [s for s, at in shown.items() if at < split]
    share = (len(past & set(before)) + 1) / (len(before) + 2)
    loss = lambda chance: -sum(math.log(chance(s) if s in clicked else 1 - chance(s)) for s in got)
    assert all(0 < p < 1 for p in got.values())
    assert loss(got.get) <= loss(lambda s: share) + 1
