"""Raw text to the typed log."""

from __future__ import annotations

from adlens.sources.ingest import read_ad_log, read_ad_log_text, type_ad_log
from adlens.sources.schema import AD_LOG_COLUMNS
from adlens.sources.side_inputs import (read_app_dictionary, read_app_dictionary_text,
                                        read_geocode_responses_text, read_stopwords,
                                        read_stopwords_text)

NAMES = [n for n, _ in AD_LOG_COLUMNS]


def line(values: dict[str, str], fields: int = 85) -> str:
    out = [""] * fields
    for name, v in values.items():
        out[NAMES.index(name)] = v
    return ",".join(out)


def lines_df(spark, lines):
    """Raw log lines made up for the tests."""
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_short_lines_and_84_commas_are_dropped(spark):
    lines = [",".join(["x"] * 84), "," * 84, "x" + "," * 84, line({"sessionid": "k"}, 86)]
    kept = read_ad_log(lines_df(spark, lines)).collect()
    assert len(kept) == 2
    assert kept[0].fields[0] == "x" and len(kept[0].fields) == 85
    assert len(kept[1].fields) == 86


def test_integers_follow_the_jvm_parser(spark):
    raw = ["+7", " 12", "1.5", "2147483648", "", "-3", "3\r", "abc"]
    lines = [line({"sessionid": f"r{i}", "advertisersid": v}) for i, v in enumerate(raw)]
    typed = type_ad_log(read_ad_log(lines_df(spark, lines)))
    got = {r.sessionid: r.advertisersid for r in typed.collect()}
    assert [got[f"r{i}"] for i in range(len(raw))] == [7, 0, 0, 0, 0, -3, 0, 0]


def test_doubles_follow_the_jvm_parser(spark):
    raw = [" 12", "1e3", "1d", "inf", "abc", "NaN", "0x1p3", "-Infinity", "nan", "2.5"]
    lines = [line({"sessionid": f"r{i}", "adprice": v}) for i, v in enumerate(raw)]
    typed = type_ad_log(read_ad_log(lines_df(spark, lines)))
    got = {r.sessionid: r.adprice for r in typed.collect()}
    vals = [got[f"r{i}"] for i in range(len(raw))]
    assert vals[:5] == [12.0, 1000.0, 1.0, 0.0, 0.0]
    assert vals[5] != vals[5]  # NaN
    assert vals[6:] == [8.0, float("-inf"), 0.0, 2.5]


def test_titles_with_commas_shift_later_fields(spark):
    fields = [""] * 85
    fields[NAMES.index("title")] = "a,b"
    typed = type_ad_log(read_ad_log(lines_df(spark, [",".join(fields)]))).collect()[0]
    assert typed.title == "a" and typed.keywords == "b"


def test_raw_table_types_every_kept_line(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_log_lines.parquet")
    typed = type_ad_log(read_ad_log(raw))
    assert len(typed.columns) == 85
    assert typed.filter("requestmode IS NULL OR winprice IS NULL").count() == 0
    assert typed.count() <= raw.count()


def test_dictionary_latest_line_wins_and_short_lines_drop(spark):
    lines = spark.createDataFrame([
        (1, "no\tname\tcat\tdev\tappid\tlink"),          # header line counts too
        (2, "1\told\tc\td\ta1\tu"), (5, "2\tnew\tc\td\ta1\tu"), (3, "3\tmid\tc\td\ta1\tu"),
        (4, "4\tshort\tc\ta2"), (6, "5\t \tc\td\ta3\r"), (7, "6\tx\tc\td\tA1"),
    ], "line_no bigint, line string")
    got = {r.appid: r.dict_name for r in read_app_dictionary(lines).collect()}
    assert got == {"appid": "name", "a1": "new", "a3\r": " ", "A1": "x"}
    words = spark.createDataFrame([("the",), ("The",), ("the ",), ("the",)], "word string")
    assert sorted(r.word for r in read_stopwords(words).collect()) == ["The", "the", "the "]


def test_text_file_readers(spark, scratch):
    # made-up side-input files
    with open(f"{scratch}/dict.txt", "w", encoding="utf-8") as fh:
        fh.write("no\tname\tcat\tdev\tappid\n1\told\tc\td\ta1\n2\tshort\n3\tnew\tc\td\ta1\n")
    with open(f"{scratch}/stop.txt", "w", encoding="utf-8") as fh:
        fh.write("the\nThe\nthe\n")
    with open(f"{scratch}/replies.txt", "w", encoding="utf-8") as fh:
        fh.write('{"status":"1","regeocode":{"pois":[]}}\n{"status":"0","regeocode":{"a":1}}\n{"status":1\n')
    got = {r.appid: r.dict_name for r in read_app_dictionary_text(spark, f"{scratch}/dict.txt").collect()}
    assert got == {"appid": "name", "a1": "new"}
    assert sorted(r.word for r in read_stopwords_text(spark, f"{scratch}/stop.txt").collect()) == ["The", "the"]
    assert read_geocode_responses_text(spark, f"{scratch}/replies.txt").count() == 1


def test_raw_text_files_with_crlf(spark, scratch):
    # made-up raw log lines with Windows line ends and one short line
    rows = [line({"sessionid": "a", "mediatype": "3"}), line({"sessionid": "b", "mediatype": "4"}),
            "short,line"]
    with open(f"{scratch}/log.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(rows) + "\r\n")
    typed = type_ad_log(read_ad_log_text(spark, f"{scratch}/log.txt"))
    assert sorted((r.sessionid, r.mediatype) for r in typed.collect()) == [("a", 3), ("b", 4)]
