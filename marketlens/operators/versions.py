"""Type-2 versioning of a change log.

Every change-log row becomes one version of its key. Versions are numbered in
one total order per key, each is valid until the day before the next one, and
the last one is current. All three windows share one partitioning and one
ordering, so Spark sorts each key's rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_versions(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    valid_from: str,
) -> DataFrame:
    """Append ``version_number``, ``valid_to`` and ``is_current``.

    ``valid_to`` is the next version's ``valid_from`` minus one day (NULL on
    the last version); ``is_current`` marks the last version. Ties in
    ``order_cols`` must be rows that are identical in every output column.
    """
    ordered = Window.partitionBy(key).orderBy(*order_cols)
    whole = Window.partitionBy(key)
    return (
        df.withColumn("version_number", F.row_number().over(ordered))
        .withColumn("valid_to", F.date_sub(F.lead(valid_from).over(ordered), 1))
        .withColumn("is_current", F.col("version_number") == F.count(F.lit(1)).over(whole))
    )


def changes_from_previous(df: DataFrame, key: str, order_col: str, value: str) -> DataFrame:
    """Flag rows whose ``value`` differs from the previous row of the same key.

    The first row of a key is never a change; NULL against a value is one.
    """
    w = Window.partitionBy(key).orderBy(order_col)
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    return df.withColumn(
        f"{value}_changed", F.when(first, F.lit(False)).otherwise(~prev.eqNullSafe(F.col(value)))
    )
