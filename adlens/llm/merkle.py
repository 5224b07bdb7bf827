"""Document fingerprints: a Merkle tree over paragraphs and sections.

A text is cut into paragraphs (a line, or a sentence-sized piece of a long
line, at most ``PARAGRAPH`` characters); a run of paragraphs forms a section,
closed by a paragraph whose digest ends in 0, so an inserted paragraph moves
only the section it lies in.  Paragraph digests hash into section digests and
those into the root.

A fingerprint is a string ``root:section.section...``; a section is 8 hex
digits of its own digest and 6 of each paragraph's.  Equal texts have equal
roots; where roots differ, the sections and paragraphs that differ tell where
the edit is.  Everything here is a Spark column expression.

A null text counts as empty; an empty text has one empty paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.expressions import let

PARAGRAPH = 80
SECTION_DIGITS, PARAGRAPH_DIGITS = 8, 6
_PIECES = r"[^\n.!?]{1,%d}[\n.!?]*|[\n.!?]+" % PARAGRAPH


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text; joined, they give the text again."""
    found = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    return let(found, lambda p: F.when(F.size(p) > 0, p).otherwise(F.array(F.lit(""))))


def _sections(digests: Column) -> Column:
    """Paragraph digests grouped into sections."""
    n = F.size(digests)
    ends = F.filter(F.sequence(F.lit(1), n),
                    lambda i: (i == n) | F.element_at(digests, i).endswith("0"))
    return let(ends, lambda e: F.transform(e, lambda end, k: let(
        F.when(k > 0, F.get(e, k - 1)).otherwise(0),
        lambda before: F.slice(digests, before + 1, end - before))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    def encode(sections: Column) -> Column:
        digests = F.transform(sections, lambda s: F.md5(F.array_join(s, "")))
        branches = F.transform(sections, lambda s: F.concat(
            F.substring(F.md5(F.array_join(s, "")), 1, SECTION_DIGITS),
            F.array_join(F.transform(s, lambda p: F.substring(p, 1, PARAGRAPH_DIGITS)), "")))
        return F.concat(F.md5(F.array_join(digests, "")), F.lit(":"), F.array_join(branches, "."))

    pieces = paragraphs(F.coalesce(text, F.lit("")))
    return let(let(F.transform(pieces, F.md5), _sections), encode)


def branches(print_: Column) -> Column:
    """The sections of a fingerprint, as strings of section and paragraph digits."""
    return F.split(F.substring_index(print_, ":", -1), r"\.")


def _leaves(print_: Column) -> Column:
    return F.flatten(F.transform(branches(print_), lambda s: F.regexp_extract_all(
        F.substr(s, F.lit(SECTION_DIGITS + 1)), F.lit(".{%d}" % PARAGRAPH_DIGITS), F.lit(0))))


def _numbered(leaves: Column) -> Column:
    """Repeats of a leaf made distinct by a running number, so that set
    functions count them."""
    def number(s: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(s)),
                          lambda i: (i == 1) | (F.get(s, i - 1) != F.get(s, i - 2)))
        return let(starts, lambda b: F.flatten(F.transform(b, lambda start, k: F.transform(
            F.sequence(start, F.coalesce(F.get(b, k + 1) - 1, F.size(s))),
            lambda i: F.concat(F.get(s, start - 1), (i - start).cast("string"))))))
    return let(F.array_sort(leaves), number)


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, 0 to 1
    (repeats counted); 1 exactly when the roots are equal."""
    def shared(x: Column) -> Column:
        return let(_numbered(_leaves(b)), lambda y: 2.0 * F.size(F.array_intersect(x, y))
                   / (F.size(x) + F.size(y)))
    return F.when(a == b, F.lit(1.0)).otherwise(let(_numbered(_leaves(a)), shared))


def changed_sections(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the sections of ``old`` that ``new`` lacks."""
    return let(branches(new), lambda kept: F.filter(
        F.transform(branches(old), lambda s, i: F.when(~F.array_contains(kept, s), i)),
        lambda i: i.isNotNull()))


def with_following(df: DataFrame, key: str, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``following``: a struct of ``columns`` of the next row by falling
    ``key``; after the last row comes the first.

    Rows are dealt to buckets of consecutive keys (equal slices between
    approximate quantiles), so one shuffle puts neighbours together.  The top
    row of each bucket is also sent to the bucket above, where it follows the
    last row; only one key per bucket is broadcast for that.  Null keys come
    last and rows of equal keys follow each other in the order of ``columns``.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = 64
    edges = df.select(F.percentile_approx(
        key, [i / quantiles for i in range(quantiles + 1)], 10_000)).first()[0] or [0]
    cuts = sorted(set(edges))
    slices = max(1, buckets // len(cuts))
    at = F.array(*[F.lit(c) for c in cuts])

    def bucket(value: Column) -> Column:
        place = F.greatest(F.size(F.filter(at, lambda c: c <= value)), F.lit(1))
        return let(place, lambda i: i * slices + F.least(F.lit(slices - 1), F.greatest(F.lit(0), F.floor(
            slices * (value - F.get(at, i - 1)) / F.coalesce(F.get(at, i) - F.get(at, i - 1), F.lit(1))))))

    dealt = F.coalesce(bucket(F.col(key)), F.lit(-1)).cast("long")
    tops = df.groupBy(dealt.alias("_bucket")).agg(F.max(key).alias("_top"))
    # One narrow row per bucket: its top row follows the bucket above it.
    order = Window.orderBy(F.desc("_bucket"))
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = tops.select("_top", F.coalesce(F.lag("_bucket").over(order),
                                           F.last("_bucket").over(everywhere)).alias("_host"))
    placed = (df.join(F.broadcast(hosts), F.col(key).eqNullSafe(F.col("_top")), "left")
              .withColumn("_place", F.explode(F.array(
                  F.struct(dealt.alias("bucket"), F.lit(False).alias("guest")),
                  F.struct(F.col("_host").alias("bucket"), F.lit(True).alias("guest")))))
              .filter(F.col("_place.bucket").isNotNull())
              .withColumns({"_bucket": F.col("_place.bucket"), "_guest": F.col("_place.guest")}))
    near = Window.partitionBy("_bucket").orderBy("_guest", F.desc_nulls_last(key), *columns)
    return (placed.withColumn("following", F.lead(F.struct(*columns)).over(near))
            .filter(~F.col("_guest")).select(*df.columns, "following"))


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, whose last third is
    replaced by the start of the following document, and tell how alike the
    fingerprints are.

    Returns one row per row of ``docs``: key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.
    """
    own = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumn("fingerprint", fingerprint(F.col("text")))
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - cut), F.substr("following.text", F.lit(1), cut))
    return (with_following(own, "doc_id", ["text", "fingerprint"])
            .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", edited.alias("edited"),
                    F.col("following.fingerprint").alias("next_fingerprint"))
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
