"""Identifiers, taggers and profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators import identity, profiles, tags
from adlens.operators.apps import fill_app_name
from adlens.sources.side_inputs import read_app_dictionary
from tests.rows import make_log


def dictionary(spark, pairs):
    return spark.createDataFrame(pairs, "appid string, dict_name string")


def stopwords(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def tag_rows(df):
    return sorted((r.sessionid, r.family, r.tag, r.weight) for r in df.collect())


def test_blank_identifiers(spark):
    log = make_log(spark, [{"imei": "\t"}, {"idfa": "a", "openudid": "b"},
                           {"mac": "　 ", "androidid": " "}])
    assert identity.filter_identified(log).count() == 2
    ids = {r.sessionid: r.user_id for r in identity.primary_user_id(log).collect()}
    assert ids == {"s0": None, "s1": "OD: b", "s2": "AD:  "}
    every = {r.sessionid: r.user_ids for r in identity.all_user_ids(log).collect()}
    assert every["s1"] == ["OD: b", "ID: a"] and every["s0"] == []


def test_ad_slot_codes(spark):
    log = make_log(spark, [{"adspacetype": t, "adspacetypename": n}
                           for t, n in ((0, "banner"), (3, ""), (12, " "), (123, "x"))])
    got = tag_rows(tags.apply_taggers(log, ["sessionid"], ["ad_slot"]))
    assert got == [("s0", "ad_slot", "LNbanner", 1), ("s1", "ad_slot", "LC03", 1),
                   ("s2", "ad_slot", "LC12", 1), ("s3", "ad_slot", "LC123", 1),
                   ("s3", "ad_slot", "LNx", 1)]


def test_app_name_fill_and_app_tag_differ(spark):
    log = make_log(spark, [{"appname": " ", "appid": "x"}, {"appname": "", "appid": "d"},
                           {"appname": "n ", "appid": "d"}, {"appname": "", "appid": ""}])
    d = dictionary(spark, [("d", "")])
    filled = {r.sessionid: r.appname for r in fill_app_name(log, d).collect()}
    assert filled == {"s0": "unknow", "s1": "", "s2": "n ", "s3": "unknow"}
    got = tag_rows(tags.apply_taggers(log, ["sessionid"], ["app"], dictionary=d))
    assert got == [("s0", "app", "APPx", 1), ("s1", "app", "APP", 1), ("s2", "app", "APPn ", 1)]


def test_code_tags(spark):
    log = make_log(spark, [{"client": 1, "networkmannerid": 2, "ispid": 1,
                            "adplatformproviderid": 100002},
                           {"client": 7, "networkmannerid": 0, "ispid": 3}])
    got = tag_rows(tags.apply_taggers(log, ["sessionid"], ["os", "network", "carrier", "channel"]))
    assert got == [
        ("s0", "carrier", "移动_D0003001", 1), ("s0", "channel", "CN100002", 1),
        ("s0", "network", "４G_D00020002", 1), ("s0", "os", "Andriod_D00010001", 1),
        ("s1", "carrier", "电信_D0003003", 1), ("s1", "channel", "CN0", 1),
        ("s1", "network", "_D00020005", 1), ("s1", "os", "其它D00010004", 1)]


def test_keywords(spark):
    log = make_log(spark, [{"keywords": "ab|news|news|the|abcdefghi|The|😀😀|😀"}])
    got = tag_rows(tags.apply_taggers(log, ["sessionid"], ["keyword"],
                                      stopwords=stopwords(spark, ["the", "the"])))
    assert got == [("s0", "keyword", "KThe", 1), ("s0", "keyword", "Knews", 1),
                   ("s0", "keyword", "Knews", 1), ("s0", "keyword", "K😀😀", 1)]


def test_region_tags_repeat_when_equal(spark):
    log = make_log(spark, [{"provincename": "P0", "cityname": "P0", "imei": "i"},
                           {"provincename": "\t", "cityname": "C "}])
    got = tag_rows(tags.apply_taggers(log, ["sessionid"], ["region"]))
    assert got == [("s0", "region", "ZPP0", 1), ("s0", "region", "ZPP0", 1),
                   ("s1", "region", "ZPC ", 1)]
    split = tag_rows(tags.apply_taggers(log, ["sessionid"], ["region"], city_prefix="ZC"))
    assert [t for _, _, t, _ in split] == ["ZCP0", "ZPP0", "ZCC "]
    prof = profiles.user_profiles(log, ["region"]).collect()
    assert [(r.user_id, r.tag, r.weight) for r in prof] == [("IM: i", "ZPP0", 2)]


def test_keyword_profile_example(spark):
    log = make_log(spark, [{"imei": "u1", "keywords": "ab|news|news|the|abcdefghi"}])
    prof = profiles.user_profiles(log, ["keyword"], stopwords=stopwords(spark, ["the"])).collect()
    assert [(r.user_id, r.tag, r.weight) for r in prof] == [("IM: u1", "Knews", 2)]


def test_user_taggers_are_unioned(spark):
    log = make_log(spark, [{"imei": "u", "device": "phone"}])

    def device_tagger(df, key):
        return df.select(*key, F.lit("device").alias("family"),
                         F.concat(F.lit("DV"), "device").alias("tag"), F.lit(1).alias("weight"))

    got = tags.apply_taggers(log, ["sessionid"], ["os", device_tagger]).collect()
    assert sorted(r.tag for r in got) == ["DVphone", "其它D00010004"]


def test_serialized_profiles(spark):
    prof = spark.createDataFrame([("u", "b", 2), ("u", "a:x", 1), ("u", "中", 3), ("v", "z", 1)],
                                 "user_id string, tag string, weight bigint")
    got = {r.user_id: r.tags for r in profiles.serialize_profiles(prof).collect()}
    assert got == {"u": "a:x:1,b:2,中:3", "v": "z:1"}
    old = {r.user_id: r.tags for r in profiles.serialize_profiles(prof, sep="").collect()}
    assert old["v"] == "z1"


def test_tagger_and_profile_laws(spark, sf001):
    root = sf001
    log = spark.read.parquet(f"{root}/bid_log.parquet")
    sides = {
        "dictionary": read_app_dictionary(spark.read.parquet(f"{root}/app_dict_lines.parquet")),
        "stopwords": spark.read.parquet(f"{root}/stop_words.parquet"),
        "geo_cache": spark.read.parquet(f"{root}/geo_cache.parquet"),
    }
    every = tags.apply_taggers(log, ["sessionid"], **sides)
    parts = sum(tags.apply_taggers(log, ["sessionid"], [t], **sides).count()
                for t in tags.ALL_TAGGERS)
    assert every.count() == parts
    identified = identity.filter_identified(log)
    expected = tags.apply_taggers(identified, ["sessionid"], **sides).count()
    prof = profiles.user_profiles(log, **sides)
    assert prof.agg(F.sum("weight")).first()[0] == expected
    assert prof.filter("weight < 1").count() == 0
