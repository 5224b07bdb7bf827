"""The pipeline's stages on a small made-up corpus, and on an empty one."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_do_their_work(spark, scratch):
    rng = random.Random(6)
    text = lambda n=60: " ".join(str(rng.randrange(10_000)) for _ in range(n))
    copy = text()
    rows = [(i, text() + (" grumblefink" if i % 5 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(300)]
    rows += [(300, copy, None, None, 0), (300, copy, None, None, 0), (None, copy + " end", None, None, 0),
             (301, None, None, None, None), (302, "", "en", "s1", 0), (303, "the token=abcdefghijklmnop", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(250)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        out = spark.read.parquet(f"{scratch}/{name}")
        sizes.append(out.count())
        if name != "token_ids":
            assert out.columns == docs.columns
        if name == "secrets":
            assert out.filter("doc_id = 303").first().text == "the [secret]"
        docs = out
    assert sizes == [246, 244, 244, 244, 244]


def test_an_empty_corpus_passes(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_one_copy_stays_when_the_scan_is_split_anew(spark, scratch):
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10_000)) for _ in range(30)) for _ in range(24)]
    for i in range(24):  # a file for each text, every second one a copy of the one before
        spark.createDataFrame([(i, texts[i // 2 * 2])], "doc_id long, text string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/copies")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/copies"), scratch)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted(r.text for r in kept.collect()) == sorted(texts[::2])
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_token_ids_keep_the_mixed_order(spark, scratch):
    rows = [(i, "word " * (1 + i), f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
        wanted = [r.doc_id for r in mixed.collect()]
        mixed.write.option("maxRecordsPerFile", 50).parquet(f"{scratch}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = spark.read.parquet(f"{scratch}/mixed")
    assert len(read.inputFiles()) > 8
    encoded = corpus_pipeline.encode_texts(spark, read, scratch)
    assert [r.doc_id for r in encoded.orderBy("mix_place").collect()] == wanted
