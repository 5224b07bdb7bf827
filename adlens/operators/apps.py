"""App names and keyword tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_blank

UNKNOWN_APP = "unknow"  # name given to an app found neither in the log nor the dictionary


def with_dictionary_name(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left-join ``dict_name`` by exact app id; a NULL app id finds nothing."""
    side = dictionary.select("appid", "dict_name")
    return log.join(side, on="appid", how="left")


def filled_app_name():
    """The logged name when not blank, else the dictionary name (even a blank
    one), else 'unknow'.  Needs ``dict_name`` from :func:`with_dictionary_name`."""
    return (F.when(non_blank("appname"), F.col("appname"))
            .otherwise(F.coalesce(F.col("dict_name"), F.lit(UNKNOWN_APP))))


def fill_app_name(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``appname`` by the filled name."""
    joined = with_dictionary_name(log, dictionary)
    return joined.withColumn("appname", filled_app_name()).drop("dict_name")


def keyword_tokens(log: DataFrame, key: list[str]) -> DataFrame:
    """One row per '|'-separated keyword piece with its 0-based ``pos``.

    Empty pieces are kept ('' gives one empty token); NULL gives none.
    """
    return log.select(*key, F.posexplode(F.split(F.col("keywords"), r"\|", -1)).alias("pos", "word"))


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame, column: str = "word") -> DataFrame:
    """Tokens that are not exactly a stop word (case-sensitive, untrimmed).

    Written as a left join with a NULL test so it also works on a stream.
    """
    side = stopwords.select(F.col("word").alias("_stop")).distinct()
    return (tokens.join(side, tokens[column] == side["_stop"], "left")
            .filter(F.col("_stop").isNull()).drop("_stop"))
