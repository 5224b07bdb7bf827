"""Corpus jobs over a folder of tables: each is a function (spark, folder).

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic) or ``embeddings`` (vec_id, embedding) and return the full result of one
operator.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (bpe, centroids, language, leaks, merkle, mixing, ngrams, partenum, secrets, tokenfiles,
                        toxicity, vectors)
from adlens.session import fresh_path
from adlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, key: str = "doc_id") -> Column:
    """The fold of a row, from 0: a checksum of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", *columns)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all texts and of edited versions, and how alike they are."""
    return merkle.compare_edits(_documents(spark, root, "text"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of all texts (as digests), decoded again."""
    return bpe.encode_documents(_documents(spark, root, "text"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return vectors.link(read_table(spark, root, "embeddings").select("vec_id", "embedding"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all texts."""
    return secrets.scan(_documents(spark, root, "text"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Probability of all texts under a model of nine of ten folds."""
    docs = _documents(spark, root, "text")
    model = ngrams.learn(docs.filter(fold(10) != 0).select("text"))
    return ngrams.score(docs, model).withColumn("held_out", fold(10) == 0)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all texts, learned from three of four folds."""
    docs = _documents(spark, root, "text", "lang")
    model = language.learn(docs.filter(fold(4) != 2))
    return language.predict(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_spans")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mixing.mix(_documents(spark, root, "source"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all texts, learned from four of five folds of the labels."""
    docs = _documents(spark, root, "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").filter(fold(5) != 0)
    lexicon = toxicity.learn(docs, labels)
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"),
                        toxicity.score(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of texts that share nine tenths of their three-word shingles."""
    return partenum.link(_documents(spark, root, "text"), shingle=3, percent=90)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all texts written to files and read back from them."""
    files = tokenfiles.write_tokens(_documents(spark, root, "text"), tokenizer_file("word_bpe_49k.json"),
                                    fresh_path(spark, "tokens"))
    return tokenfiles.read_tokens(spark, files)


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the embeddings with 64 components, after five rounds."""
    found = centroids.cluster(read_table(spark, root, "embeddings"), count=40, size=64, rounds=5, seed=2)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)) \
        .drop("centroid")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every text are words of benchmark items, and of which."""
    found = leaks.find(_documents(spark, root, "text"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
