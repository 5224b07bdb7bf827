"""Cells, the business-area cache and geocoder replies (replies are made up)."""

from __future__ import annotations

import json

from adlens.operators import geo, tags
from adlens.operators.profiles import user_profiles
from adlens.sources.side_inputs import read_geocode_responses
from tests.rows import make_log


def replies(spark, bodies, coords=None):
    coords = coords or [("116.310003", "39.991957")] * len(bodies)
    rows = [(i, x, y, b) for i, (b, (x, y)) in enumerate(zip(bodies, coords))]
    return spark.createDataFrame(rows, "response_id bigint, long string, lat string, body string")


def ok(regeocode, status="1"):
    return json.dumps({"status": status, "info": "OK", "regeocode": regeocode}, ensure_ascii=False)


def test_geohash_examples_and_bounds(spark):
    log = make_log(spark, [{"long": "116.310003", "lat": "39.991957"}, {"long": "73", "lat": "3"},
                           {"long": "135", "lat": "54"}, {"long": "72.99", "lat": "3"},
                           {"long": "", "lat": ""}, {"long": "abc", "lat": "30"}])
    got = {r.sessionid: r.geohash for r in geo.assign_geo_cells(log, ["sessionid"]).collect()}
    assert got == {"s0": "wx4ew8q6", "s1": "t8ecj4hu", "s2": "z1850n2h"}
    assert geo.filter_geo_bounds(log).count() == 3


def test_reply_filter(spark):
    bodies = [ok({"pois": []}), ok({"pois": []}, status="0"), ok({}),
              json.dumps({"regeocode": {"a": 1}}), ok({"pois": []})[:-5], ok([]),
              json.dumps({"status": 1, "regeocode": {"x": 1}}), ok({"a": 1}, status="abc"),
              json.dumps({"status": True, "regeocode": {"x": 1}}), ok({"a": 1}, status=None)]
    kept = sorted(r.response_id for r in read_geocode_responses(replies(spark, bodies)).collect())
    assert kept == [0, 6]


def test_business_area_names(spark):
    bodies = [
        ok({"addressComponent": {"businessAreas": [{"name": "A"}, [], "x", {"id": 1}, {"name": "B"}]}}),
        ok({"addressComponent": {"businessAresArray": [{"name": "C"}]}}),
        ok({"addressComponent": {"businessAreas": [[]]}}),
        ok({"addressComponent": "none"}),
        ok({"addressComponent": {"businessAreas": {"name": "D"}}}),
    ]
    got = {r.response_id: r.areas for r in geo.extract_business_areas(replies(spark, bodies)).collect()}
    assert got == {0: ["A", "B"], 1: ["C"], 2: [], 3: [], 4: []}


def test_poi_counts(spark):
    bodies = [
        ok({"pois": [7, {"businessarea": "B", "type": "x;y"}, {"businessarea": [], "type": "x,z"},
                     {"type": []}, {"businessarea": "B,, ,[]", "type": "a;b|c;d"}]}),
        ok({"pois": [{"businessarea": "B"}]}, status="0"),
        '{"status":"1","regeocode":{"pois":[{"businessarea":"Q"}',
        ok({"pois": "none"}),
    ]
    resp = replies(spark, bodies)
    pois = sorted(tuple(r) for r in geo.explode_pois(resp).collect())
    assert pois == [(0, 1, "B", "x;y"), (0, 2, "[]", "x,z"), (0, 3, None, "[]"),
                    (0, 4, "B,, ,[]", "a;b|c;d")]
    areas = {r.business_area: r.n for r in geo.poi_business_area_counts(resp).collect()}
    assert areas == {"B": 2}
    types = {r.poi_type: r.n for r in geo.poi_type_counts(resp).collect()}
    assert types == {"x": 2, "y": 1, "z": 1, "a": 1, "b|c": 1, "d": 1}
    stats = {(r.kind, r.token): r.n for r in geo.poi_statistics(resp).collect()}
    assert stats == {**{("business_area", k): v for k, v in areas.items()},
                     **{("type", k): v for k, v in types.items()}}
    raw = {r.business_area: r.n for r in geo.poi_business_area_counts(resp, keep_placeholders=True).collect()}
    assert raw == {"B": 2, "[]": 2, "null": 1}
    poi_tags = sorted(r.tag for r in tags.tag_poi_type(resp).collect())
    assert poi_tags == ["Typea", "Typeb|c", "Typed", "Typex", "Typex,z", "Typey"]


def test_lookup_and_refresh(spark):
    log = make_log(spark, [{"long": "116.310003", "lat": "39.991957"},   # cached, non-empty
                           {"long": "73", "lat": "3"},                   # cached, empty
                           {"long": "135", "lat": "54"},                 # not cached
                           {"long": "0", "lat": "0"}])                   # out of bounds
    cache = spark.createDataFrame([("wx4ew8q6", "A,,B"), ("t8ecj4hu", ""), ("zzzzzzzz", "Z")],
                                  "geohash string, areas string")
    looked = {r.sessionid: (r.geohash, r.areas) for r in
              geo.lookup_business_areas(log, cache, ["sessionid"]).collect()}
    assert looked == {"s0": ("wx4ew8q6", ["A", "B"]), "s1": ("t8ecj4hu", []),
                      "s2": ("z1850n2h", None), "s3": (None, None)}
    area = lambda names: ok({"addressComponent": {"businessAreas": [{"name": n} for n in names]}})
    resp = replies(spark, [area(["N"]), area(["M", "b"]), area(["M"]), area(["P"]), area([])],
                   [("116.310003", "39.991957"), ("73", "3"), ("73", "3"), ("135", "54"),
                    ("135", "54")])
    resolved = geo.resolved_cells(resp)
    refreshed = geo.refresh_geo_cache(log, cache, resolved)
    got = {r.geohash: r.areas for r in refreshed.collect()}
    assert got == {"wx4ew8q6": "A,,B", "t8ecj4hu": "M", "zzzzzzzz": "Z", "z1850n2h": "P"}
    again = {r.geohash: r.areas for r in geo.refresh_geo_cache(log, refreshed, resolved).collect()}
    assert again == got


def test_business_area_tags_use_in_bounds_rows(spark):
    log = make_log(spark, [{"long": "116.310003", "lat": "39.991957", "imei": "u"},
                           {"long": "116.310003", "lat": "39.991957", "imei": "u"},
                           {"long": "200", "lat": "39.991957", "imei": "u"}])
    cache = spark.createDataFrame([("wx4ew8q6", "A,B,A")], "geohash string, areas string")
    rows = tags.apply_taggers(log, ["sessionid"], ["business_area"], geo_cache=cache).collect()
    assert sorted((r.sessionid, r.tag) for r in rows) == [
        ("s0", "A"), ("s0", "A"), ("s0", "B"), ("s1", "A"), ("s1", "A"), ("s1", "B")]
    prof = {r.tag: r.weight for r in user_profiles(log, ["business_area"], geo_cache=cache).collect()}
    assert prof == {"A": 4, "B": 2}
