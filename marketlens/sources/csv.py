"""CSV exports and loads with declared schemas.

Exports follow RFC 4180: a header row, comma separators, fields holding a
comma, quote or line break enclosed in double quotes with inner quotes
doubled, NULL as an empty field. Loads read them back with the declared
schema; ``multiLine`` keeps quoted line breaks inside one row. A multi-line
file cannot be split between tasks, so exports are written as many part
files and the load parallelizes over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

# Timestamps are written as yyyy-MM-dd HH:mm:ss, followed by the fraction of a
# second only when it is not zero, so sub-second values survive a round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV, replacing ``path``; text is written unchanged."""
    as_text = [
        F.col(f.name).cast("string").alias(f.name)
        if isinstance(f.dataType, (TimestampNTZType, TimestampType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*as_text).write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = True
) -> DataFrame:
    """Read CSV with a header; a declared ``schema`` avoids an inference pass.

    Empty fields are NULL. Without a schema, types are inferred (slower, and
    zip prefixes would lose their leading zeros).
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multiline).lower())
    reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def normalize_headers(df: DataFrame, case: str = "lower") -> DataFrame:
    """Fold every column name to one case."""
    fold = str.lower if case == "lower" else str.upper
    return df.toDF(*[fold(c) for c in df.columns])
