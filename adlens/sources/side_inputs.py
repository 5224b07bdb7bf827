"""Side inputs: app dictionary, stop words and stored geocoder replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_app_dictionary(lines: DataFrame) -> DataFrame:
    """Tab-separated dictionary lines to one name per app id.

    ``lines`` has ``line_no`` (position in the file) and ``line``.  Lines with
    at least 5 fields count, a header included; field 4 is the app id and
    field 1 the name, both untrimmed.  The line with the largest ``line_no``
    wins for a repeated app id.  The result is one row per app id, reduced
    with partial aggregation.
    """
    fields = F.split(F.col("line"), "\t", -1)
    return (lines
            .select(F.col("line_no"), fields.alias("f"))
            .filter(F.size("f") >= 5)
            .select(F.col("f")[4].alias("appid"), F.col("f")[1].alias("dict_name"), "line_no")
            .groupBy("appid")
            .agg(F.max_by("dict_name", "line_no").alias("dict_name")))


def read_stopwords(words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words, exactly as stored (no trimming or case folding)."""
    return words.select(F.col(column).alias("word")).filter(F.col("word").isNotNull()).distinct()


def parsed_body(body: str = "body"):
    """The reply body as a VARIANT, NULL when it is not complete JSON."""
    return F.try_parse_json(F.col(body))


def valid_reply(doc) -> object:
    """A reply succeeded: status (JSON number or numeric text) is a non-zero
    integer and ``regeocode`` is an object with at least one key."""
    raw_status = F.try_variant_get(doc, "$.status", "variant")
    status = F.when(F.schema_of_variant(raw_status) != F.lit("BOOLEAN"),
                    F.try_variant_get(raw_status, "$", "int"))
    regeocode = F.try_variant_get(doc, "$.regeocode", "map<string,variant>")
    return F.coalesce((status != 0) & (F.size(regeocode) > 0), F.lit(False))


def valid_replies(responses: DataFrame, body: str = "body") -> DataFrame:
    """Replies that succeeded, with the parsed body as ``_doc``.

    The parsed body comes out of a generator, which Spark never merges into
    the expressions that use it, so each reply is parsed once.
    """
    return (responses.select("*", F.explode(F.array(parsed_body(body))).alias("_doc"))
            .filter(valid_reply(F.col("_doc"))))


def read_geocode_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Keep replies that parse, report success and carry a non-empty result.

    Rows are returned unchanged; replies for the same coordinate stay apart.
    """
    return valid_replies(responses, body).drop("_doc")


def read_app_dictionary_text(spark, path: str) -> DataFrame:
    """The dictionary from tab-separated text files.

    A line's position is (file name, position within the file); within one
    file Spark reads splits in offset order, so the id Spark assigns grows
    with the line.  Line 1 of each file, the header, counts like any other
    line, as in :func:`read_app_dictionary`.
    """
    lines = spark.read.text(path).select(
        F.struct(F.input_file_name().alias("file"),
                 F.monotonically_increasing_id().alias("pos")).alias("line_no"),
        F.col("value").alias("line"))
    return read_app_dictionary(lines)


def read_stopwords_text(spark, path: str) -> DataFrame:
    """Stop words from text files, one whole line per word."""
    return read_stopwords(spark.read.text(path).withColumnRenamed("value", "word"))


def read_geocode_responses_text(spark, path: str) -> DataFrame:
    """Successful replies from JSON-lines files, one reply per line (body)."""
    return read_geocode_responses(spark.read.text(path).withColumnRenamed("value", "body"))
