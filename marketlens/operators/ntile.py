"""Exact equal-count buckets over a whole table, without sorting it.

``ntile(n)`` over an unpartitioned window moves every row into one task. The
same buckets follow from their ``n - 1`` cut rows, the first ones of buckets 2
to ``n``:

1. A sample of at most ``SAMPLED`` rows or so tells roughly where the cut rows
   are. Places a little before and after each of them split the ordering into
   ranges, and each task counts its rows per range.
2. The counts tell which range holds each cut row, and how many of its rows come
   before. Only the rows of those ranges, mostly narrow ones, move and are ranked,
   which gives the cut rows. A poor sample makes them wider, not the result wrong.
3. A row's bucket is one more than the number of cut rows it doesn't precede.

Groups (``group_cols``) are independent rankings, e.g. one per scoring date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import materialize

# A stored column with one value, so that a ranking without groups has one to join on.
_ALL = "_all"
#: Rows looked at to guess where the cut rows are.
SAMPLED = 100_000


def _place(order_cols: Sequence[str]) -> Column:
    """A row's values in an ordering with NULLs last, comparable as a whole."""
    return F.struct(*[part for i, c in enumerate(order_cols)
                      for part in (F.col(c).isNull().alias(f"missing{i}"), F.col(c).alias(f"value{i}"))])


def _same(left: str, right: str, columns: Sequence[str]) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]


def _passed(place: Column, marks: Column, count: int) -> Column:
    """How many of the first ``count`` places in the array ``marks`` a row doesn't precede."""
    return sum([F.coalesce((place >= F.get(marks, F.lit(k))).cast("int"), F.lit(0)) for k in range(count)], F.lit(0))


def _marks(stored: DataFrame, specs: Sequence[tuple[str, Sequence[str]]], shares: Sequence[tuple[float, int]], groups: list[str]) -> DataFrame:
    """One row per group: for each ordering, the sampled places at ``shares`` of it.

    A share comes with the number of standard errors, at most, to go beyond it.
    """
    chance = int(min(1.0, SAMPLED / max(stored.count(), 1)) * 1_000_000)
    columns = sorted({c for _, order_cols in specs for c in order_cols})
    sample = stored.where(F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) < chance)
    ordered = sample.groupBy(*groups).agg(*[F.array_sort(F.collect_list(_place(order_cols))).alias(out) for out, order_cols in specs])

    def at(out: str, share: float, errors: int) -> Column:
        size = F.size(out)
        position = F.floor(size * share + errors * F.sqrt(size) / 2).cast("int")
        return F.get(F.col(out), F.greatest(F.lit(0), F.least(position, size - 1)))

    return ordered.select(*groups, *[F.array(*[at(out, *share) for share in shares]).alias(out) for out, _ in specs])


def _cut_rows(stored: DataFrame, marks: DataFrame, order_cols: Sequence[str], n: int, count: int, groups: list[str], out: str) -> DataFrame:
    """One row per group: the array ``out`` of its cut rows in order; ``marks`` has ``count`` places per group."""
    places = stored.select(*groups, _place(order_cols).alias("_place"))
    marked = places.alias("_p").join(F.broadcast(marks.select(*groups, out)).alias("_m"), _same("_p", "_m", groups), "left")
    ranged = marked.select(
        *[F.col(f"_p.{g}").alias(g) for g in groups], "_p._place", _passed(F.col("_p._place"), F.array_sort(f"_m.{out}"), count).alias("_part"))
    # as many rows as ranges and groups
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = ranged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    spans = spans.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "_size": F.sum("_n").over(group)})
    spans = spans.withColumn("_bucket", F.explode(F.sequence(F.lit(1), F.lit(n - 1))))
    k, low = F.col("_bucket"), F.call_function("div", F.col("_size"), F.lit(n))
    # the first buckets hold one row more where the size isn't a multiple of n
    skipped = k * low + F.least(k.cast("long"), F.col("_size") - low * n) - F.col("_before")
    bounds = spans.withColumn("_skipped", skipped).where((F.col("_skipped") >= 0) & (F.col("_skipped") < F.col("_n")))
    near = ranged.alias("_p").join(F.broadcast(bounds).alias("_b"), _same("_p", "_b", [*groups, "_part"]))
    near = near.select(*[F.col(f"_p.{g}").alias(g) for g in groups], "_p._place", "_bucket", "_skipped")
    at = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy("_place"))
    cuts = near.withColumn("_at", at).where(F.col("_at") == F.col("_skipped") + 1)
    return cuts.groupBy(*groups).agg(F.array_sort(F.collect_list("_place")).alias(out))


def exact_ntiles(
    df: DataFrame,
    specs: Sequence[tuple[str, Sequence[str]]],
    n: int,
    group_cols: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Append one ``ntile(n)`` column per ``(out_col, order_cols)`` spec.

    Each ordering is ascending with NULLs last and must be total (end it
    with a unique key), or ties would be split arbitrarily. With ``num_ranges``,
    the ordering is split into as many ranges of about one size, instead of
    narrow ones around the cut rows. The table is stored once, and so are its cut rows.
    """
    stored = materialize(df.withColumn(_ALL, F.lit(0)), "ranked")
    groups = [_ALL, *group_cols]
    if num_ranges:
        shares = [(k / num_ranges, 0) for k in range(num_ranges)]
    else:
        shares = [(k / n, errors) for k in range(1, n) for errors in (-4, 4)]
    marks = materialize(_marks(stored, specs, shares, groups), "marks")
    found = [_cut_rows(stored, marks, order_cols, n, len(shares), groups, out).alias(out) for out, order_cols in specs]

    def both(left: DataFrame, right: DataFrame) -> DataFrame:
        new = right.columns[-1]
        return left.alias("_l").join(right.alias("_r"), _same("_l", "_r", groups), "left").select("_l.*", F.col(f"_r.{new}"))

    # every group has its rows in all orderings, so the first one names them all
    cuts = materialize(reduce(both, found), "cuts")
    joined = stored.alias("_t").join(F.broadcast(cuts).alias("_c"), _same("_t", "_c", groups), "left")  # one row per group

    def bucket(out: str, order_cols: Sequence[str]) -> Column:
        return (_passed(_place([f"_t.{c}" for c in order_cols]), F.col(f"_c.{out}"), n - 1) + 1).cast("int").alias(out)

    return joined.select(*[F.col(f"_t.{c}") for c in df.columns], *[bucket(*spec) for spec in specs])


def exact_ntile(
    df: DataFrame,
    order_cols: Sequence[str],
    n: int,
    out_col: str,
    group_cols: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Append ``out_col`` = ``ntile(n)`` over ``order_cols`` (ascending, NULLs last)."""
    return exact_ntiles(df, [(out_col, order_cols)], n, group_cols, num_ranges)
