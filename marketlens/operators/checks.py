"""Column assertions that count their failures in a distributed aggregate.

Each check is a list of named aggregate expressions over one relation, so all
not-null checks of a table run in one pass, and each uniqueness check adds one
grouped aggregate. Failing rows can also be listed for inspection.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Assertion:
    table_name: str
    column_name: str
    check_name: str  # "not_null", "unique" or "accepted_values"
    accepted: tuple | None = None


def not_null(table: str, *columns: str) -> list[Assertion]:
    return [Assertion(table, c, "not_null") for c in columns]


def unique(table: str, column: str) -> Assertion:
    return Assertion(table, column, "unique")


def accepted_values(table: str, column: str, values: Iterable) -> Assertion:
    return Assertion(table, column, "accepted_values", tuple(values))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _failure_count(df: DataFrame, a: Assertion) -> DataFrame:
    """One-row frame with the failures of a grouped assertion."""
    if a.check_name == "unique":
        failing = check_unique(df, a.column_name)
    elif a.check_name == "accepted_values":
        failing = check_accepted_values(df, a.column_name, a.accepted or ())
    else:
        raise ValueError(a.check_name)
    return failing.agg(F.count(F.lit(1)).alias("failures"))


def run_assertions(tables: dict[str, DataFrame], assertions: list[Assertion]) -> DataFrame:
    """One row per assertion: table_name, column_name, check_name, failures, passed.

    A table is read once for all its not-null assertions and its first unique
    column: rows are counted per value of that column, along with the NULLs of
    the others, and the counts are summed. Further unique columns and
    accepted values group their own column. The per-table results are
    combined with ``unionByName`` and small.
    """
    parts: list[DataFrame] = []
    answered: set[tuple[str, str, str]] = set()
    for table in dict.fromkeys(a.table_name for a in assertions):
        df = tables[table]
        own = [a for a in assertions if a.table_name == table]
        columns = [a.column_name for a in own if a.check_name == "not_null"]
        key = next((a.column_name for a in own if a.check_name == "unique"), None)
        if not columns and key is None:
            continue
        nulls: list[Column] = [F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(columns)]
        found = [(c, "not_null", f"_nn{i}") for i, c in enumerate(columns)]
        if key is None:
            wide = df.agg(*nulls)
        else:
            found.append((key, "unique", "_repeated"))
            per_value = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), *nulls)
            wide = per_value.agg(
                F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("_repeated"),
                *[F.coalesce(F.sum(f"_nn{i}"), F.lit(0)).alias(f"_nn{i}") for i in range(len(columns))])
        answered |= {(table, column, check) for column, check, _ in found}
        stacked = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), F.col(n).cast("long").alias("failures"))
            for column, check, n in found]))
        parts.append(wide.select(stacked.alias("_r")).select(F.lit(table).alias("table_name"), "_r.*"))
    for a in assertions:
        if (a.table_name, a.column_name, a.check_name) in answered:
            continue
        parts.append(
            _failure_count(tables[a.table_name], a).select(
                F.lit(a.table_name).alias("table_name"),
                F.lit(a.column_name).alias("column_name"),
                F.lit(a.check_name).alias("check_name"),
                F.col("failures").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
