"""A training-data pipeline over a ``documents`` table.

Toxic documents go, one document of each group of near duplicates stays,
secrets are masked, the sources are mixed to their target weights, and the
texts are encoded to token ids.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame.
``run`` writes each stage's result as Parquet to the shared folder and hands
the next stage what it reads back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import bpe, mixing, partenum, secrets, toxicity
from adlens.llm.grouping import if_small_broadcast
from adlens.llm.queries import tokenizer_file
from adlens.session import fresh_path
from adlens.sources.tables import read_table

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC``.  The lexicon is learned
    from the labelled documents among ``docs``.  Null and empty texts stay."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    lexicon = toxicity.learn(docs, labels)
    return docs.filter(toxicity.score(F.col("text"), lexicon) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity
    of at least 0.8.  ``docs`` is read from files, and its rows are told apart by
    their file and place there, so null and repeated ids need no care and another
    scan finds the same rows; texts without words all stay."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select(place.alias("place"), F.struct(*docs.columns).alias("doc"))
    linked = partenum.link(rows.select("place", "doc.text"), shingle=5, percent=80, key="place", cells=2)
    others = linked.filter(F.col("place") != F.col("component_id")).select("place").checkpoint()
    return rows.join(if_small_broadcast(others), "place", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their secrets replaced by a mark, and n_chars to match; null
    texts stay null."""
    return secrets.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in an order that follows the sources' target weights; those
    without a source form one."""
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc"))
    return mixing.mix(rows).orderBy("mix_slot", "mix_offset").select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded text, and
    ``mix_place``, by which the rows sort into the mixed order.  A null text has no tokens.  ``docs`` is read
    from the files of the mix, whose part numbers and rows follow that order;
    Spark itself reads files in another one."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")
    place = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    placed = docs.select(F.struct("doc_id", place.alias("mix_place")).alias("key"), "text")
    encoded = bpe.encode_documents(placed, tokenizer_file("byte_bpe_50k.json"), key="key")
    return encoded.select("key.doc_id", *encoded.columns[1:], "key.mix_place")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
