"""One spelling for every city, however its name was typed."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions import title_case


def clean_city(name: Column) -> Column:
    """The name in title case, without a state suffix such as `` / KA`` and without spare white space."""
    bare = F.regexp_replace(name, r"(?U)\s*/\s*\p{L}{2}\s*$", "")
    return title_case(F.regexp_replace(F.regexp_replace(bare, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Names in lower case without combining marks; Spark has no canonical decomposition of its own."""
    def plain(name: str) -> str:
        lower = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).lower())
        return "".join(c for c in lower if not unicodedata.category(c).startswith("M"))

    return names.map(plain)


def canonical_cities(places: list[DataFrame]) -> DataFrame:
    """For each stored city name and state, the spelling that most rows of that city use.

    ``places`` are frames of a city and a state column, in this order. Rows are
    counted per stored name first; all later steps see each spelling once.
    """
    stacked = reduce(DataFrame.union, places).toDF("raw_city", "state")
    spelled = (
        stacked.groupBy("raw_city", F.upper("state").alias("state")).agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("_clean", clean_city(F.col("raw_city"))).where("_clean <> ''")
        .withColumn("_key", without_accents("_clean"))
    )
    city = Window.partitionBy("state", "_key")
    counted = spelled.withColumn("_used", F.sum("row_count").over(Window.partitionBy("state", "_key", "_clean")))
    best = F.min(F.struct(-F.col("_used"), F.col("_clean"))).over(city)
    return counted.select("raw_city", "state", best["_clean"].alias("city"), "row_count")
