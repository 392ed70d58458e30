"""BI metrics over the order, RFM and lane marts.

Measures and dimensions are named Column expressions, so a request is an
ordinary ``groupBy(...).agg(...)`` over one mart. Requests that span marts go
through :func:`explore`, which never lets a join fan-out count a row twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import money, month_start, quarter_start, to_double

# -------------------------------------------------------------- order measures


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, to_double(total) / count)


def order_sums() -> dict[str, Column]:
    """What the order measures are made from. All of it adds up over groups of orders; money is summed exactly."""
    days = F.when(F.col("is_delivered"), F.col("delivery_days"))
    return {
        "orders": F.count(F.lit(1)),
        "revenue": F.sum(money("gross_revenue")),
        "priced": F.count("gross_revenue"),
        "paid": F.sum(money("total_payment_value")),
        "freight": F.sum(money("total_freight")),
        "scores": F.sum("review_score"),
        "scored": F.count("review_score"),
        "days": F.sum(days),
        "timed": F.count(days),
        "late": F.count_if(F.col("is_late")),
    }


def order_measures(sums: dict[str, Column] | None = None) -> dict[str, Column]:
    """The ten order measures, from order rows or from given sums. Means are not rounded."""
    s = sums or order_sums()
    return {
        "count_orders": s["orders"],
        "total_gross_revenue": to_double(s["revenue"]),
        "avg_order_value": _mean(s["revenue"], s["priced"]),
        "total_payment_value": to_double(s["paid"]),
        "total_freight": to_double(s["freight"]),
        "avg_review_score": _mean(s["scores"], s["scored"]),
        "avg_delivery_days": _mean(s["days"], s["timed"]),
        "count_late_orders": s["late"],
        "late_rate": F.when(s["orders"] > 0, s["late"] / s["orders"]),
        "count_reviewed_orders": s["scored"],
    }


def customer_measures() -> dict[str, Column]:
    """The six customer measures over RFM rows."""
    return {
        "count_customers": F.count_distinct("customer_unique_id"),
        "avg_rfm_score": F.avg("rfm_score"),
        "total_lifetime_revenue": to_double(F.sum(money("monetary"))),
        "avg_monetary": _mean(F.sum(money("monetary")), F.count("monetary")),
        "avg_recency_days": F.avg("recency_days"),
        "avg_frequency": F.avg("frequency"),
    }


def lane_measures() -> dict[str, Column]:
    """The seven lane measures: sums of counts and unweighted means of rounded rates."""
    return {
        "total_orders_delivered": F.sum("orders_delivered"),
        "avg_delivery_days": F.avg("avg_delivery_days"),
        "avg_delay_days": F.avg("avg_delay_days"),
        "total_late_orders": F.sum("late_orders"),
        "avg_late_rate": F.avg("late_rate_pct"),
        "avg_review_score": F.avg("avg_review_score"),
        "count_lanes": F.count(F.lit(1)),
    }


def measure(df: DataFrame, by: Sequence[str | Column], measures: dict[str, Column],
            names: Sequence[str] | None = None) -> DataFrame:
    """Group ``df`` by ``by`` and compute the named measures (all, or ``names``)."""
    names = list(names or measures)
    return df.groupBy(*by).agg(*[measures[n].alias(n) for n in names])


# ----------------------------------------------------------------- dimensions


def yes_no(flag: Column | str) -> Column:
    """A boolean shown as a two-valued dimension: 'Yes' when true, else 'No'."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))


def delivery_lane(seller_state: Column | str = "seller_state",
                  customer_state: Column | str = "customer_state") -> Column:
    """'<seller state> → <customer state>'; NULL when either state is NULL."""
    s = F.col(seller_state) if isinstance(seller_state, str) else seller_state
    c = F.col(customer_state) if isinstance(customer_state, str) else customer_state
    return F.concat(s, F.lit(" → "), c)


def segment_health(segment: Column | str = "segment") -> Column:
    """Health group of an RFM segment; unknown labels and NULL give '5 - Unknown'."""
    s = F.col(segment) if isinstance(segment, str) else segment
    return (
        F.when(s.isin("Champions", "Loyal Customers"), "1 - High Value")
        .when(s.isin("At Risk", "Cant Lose Them"), "2 - At Risk")
        .when(s.isin("Potential Loyalists", "Recent Customers"), "3 - Growing")
        .when(s == "Lost", "4 - Lost")
        .otherwise("5 - Unknown")
    )


def time_grains(col: Column | str, grains: Sequence[str]) -> dict[str, Column]:
    """Time dimension at several grains: raw, date, month, quarter (start dates), year (int)."""
    c = F.col(col) if isinstance(col, str) else col
    table = {
        "raw": c,
        "date": F.to_date(c),
        "month": month_start(c),
        "quarter": quarter_start(c),
        "year": F.year(c),
    }
    return {g: table[g] for g in grains}


def format_fixed(x: Column | str, decimals: int, suffix: str = "") -> Column:
    """Display text with ',' thousands separators and a fixed number of decimals.

    The value is rounded half away from zero on its decimal form before
    formatting, so 1234.125 shows as 1,234.13. NULL stays NULL.
    """
    c = F.col(x) if isinstance(x, str) else x
    rounded = F.round(c.cast("decimal(38,10)"), decimals)
    text = F.format_number(rounded, decimals)
    return F.when(c.isNotNull(), F.concat(text, F.lit(suffix)) if suffix else text)


# ------------------------------------------------------------- joined explore

ORDERS, RFM, LANES = "orders", "rfm", "lanes"


def order_fields(facts: DataFrame) -> DataFrame:
    """Order facts with derived dimension fields (time grains, yes/no flags)."""
    grains = {}
    for src, gs in (
        ("order_date", ("date", "month", "quarter", "year")),
        ("delivered_at", ("raw", "date", "month", "quarter", "year")),
        ("estimated_delivery_at", ("raw", "date", "month")),
    ):
        for g, c in time_grains(src, gs).items():
            grains[f"{src}_{g}"] = c
    grains["order_date_raw"] = F.col("order_date")
    return facts.withColumns(grains)


def rfm_fields(rfm: DataFrame) -> DataFrame:
    return rfm.withColumn("segment_health", segment_health("segment"))


def lane_fields(lanes: DataFrame) -> DataFrame:
    extra = {"delivery_lane": delivery_lane()}
    for g, c in time_grains("year_month", ("raw", "date", "month", "quarter", "year")).items():
        extra[f"year_month_{g}"] = c
    return lanes.withColumns(extra)


_LANE_KEY = ["seller_id", "seller_state", "customer_state", "year_month"]
_OPS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "in": lambda c, v: c.isin(list(v)),
    "is null": lambda c, v: c.isNull(),
    "is not null": lambda c, v: c.isNotNull(),
}


def _q(field: str) -> tuple[str, str]:
    table, _, name = field.partition(".")
    if table not in (ORDERS, RFM, LANES) or not name:
        raise ValueError(f"field {field!r} must be qualified as orders., rfm. or lanes.")
    return table, name


def _shown(value):
    """A filter's value as the field shows it."""
    if isinstance(value, (list, tuple, set)):
        return [_shown(v) for v in value]
    return {True: "Yes", False: "No"}[value] if isinstance(value, bool) else value


def _alias(field: str) -> str:
    return field.replace(".", "__")


def explore(
    facts: DataFrame,
    rfm: DataFrame,
    lanes: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    where: Sequence[tuple] = (),
) -> DataFrame:
    """Measures from the order, RFM and lane marts grouped by any of their fields.

    Orders join RFM rows on ``customer_unique_id`` and lanes on customer
    state and purchase month, as left joins from orders. Every measure counts
    each row of its own table once per group, however many rows the joins
    pair it with: the joined rows are reduced to distinct pairs of (group,
    row key) of the measure's table before aggregating. Lanes are keyed by
    their four grouping columns and RFM rows by customer. All orders of one
    state and month reach the same lanes, so orders are summed per (group,
    state, month) first, and each sum is added once per group. Lanes are
    reduced to their distinct requested fields, state and month.

    ``dimensions`` and ``measures`` are qualified names such as
    ``orders.customer_state`` or ``lanes.avg_late_rate``; ``where`` holds
    ``(field, op[, value])`` conditions combined with AND and applied after
    the joins, so orders that reach no lane form NULL lane groups. Flags are
    shown and filtered as Yes and No, with unknown as No; True and False stand
    for the two.
    """
    dims = list(dimensions)
    fields = set(dims) | {w[0] for w in where}
    for m in measures:
        _q(m)
    tables = {_q(f)[0] for f in fields} | {_q(m)[0] for m in measures}
    need_rfm = RFM in tables
    want_orders = any(_q(m)[0] == ORDERS for m in measures)
    # only grouping or filtering by lanes can repeat or drop rows of the other tables
    lanes_matter = any(_q(f)[0] == LANES for f in fields)
    fan_out = lanes_matter and want_orders

    def cols_of(table: str) -> list[str]:
        return sorted({_q(f)[1] for f in fields if _q(f)[0] == table})

    group = [_alias(d) for d in dims] or ["_all"]
    group_pre = [g for g in group if not g.startswith(f"{LANES}__")]

    o = order_fields(facts)
    base = o.select(
        F.lit(1).alias("_all"),
        *[(yes_no(c) if o.schema[c].dataType.typeName() == "boolean" else F.col(c)).alias(_alias(f"{ORDERS}.{c}"))
          for c in cols_of(ORDERS)],
        F.col("customer_unique_id").alias("_cuid"),
        F.col("customer_state").alias("_cstate"),
        month_start("order_date").alias("_month"),
        *(_order_measure_inputs() if want_orders else []),
    )
    if need_rfm:
        base = base.join(
            rfm_fields(rfm).select(
                F.col("customer_unique_id").alias("_rfm_key"),
                *[F.col(c).alias(_alias(f"{RFM}.{c}")) for c in cols_of(RFM)],
            ),
            F.col("_cuid") == F.col("_rfm_key"),
            "left",
        )
    for field, op, *value in where:
        if _q(field)[0] != LANES:
            base = base.filter(_OPS[op](F.col(_alias(field)), _shown(value[0]) if value else None))

    lane_side = lane_fields(lanes).select(
        *[F.col(k).alias(f"_lk_{k}") for k in _LANE_KEY],
        *[F.col(c).alias(_alias(f"{LANES}.{c}")) for c in cols_of(LANES)],
    )

    def with_lanes(extra: list[str], each_lane: bool = False, sums: dict[str, Column] | None = None) -> DataFrame:
        """Rows joined to their lanes, or to the distinct requested fields of those lanes."""
        keys = [*group_pre, "_cstate", "_month", *extra]
        reduced = base.groupBy(*keys).agg(*[c.alias(f"_sum_{n}") for n, c in sums.items()]) if sums else base.select(*keys).distinct()
        requested = [_alias(f"{LANES}.{c}") for c in cols_of(LANES)]
        j = reduced.join(
            lane_side if each_lane else lane_side.select("_lk_customer_state", "_lk_year_month", *requested).distinct(),
            (F.col("_cstate") == F.col("_lk_customer_state"))
            & (F.col("_month") == F.col("_lk_year_month")),
            "left",
        )
        for field, op, *value in where:
            if _q(field)[0] == LANES:
                j = j.filter(_OPS[op](F.col(_alias(field)), value[0] if value else None))
        return j

    results = []
    by_table: dict[str, list[str]] = {}
    for m in measures:
        t, name = _q(m)
        by_table.setdefault(t, []).append(name)
    for t, names in by_table.items():
        if t == ORDERS:
            if fan_out:
                # lanes that differ only in filtered fields repeat a sum
                rows = with_lanes([], sums=order_sums()).dropDuplicates([*group, "_cstate", "_month"])
                table_measures = order_measures({n: F.sum(f"_sum_{n}") for n in order_sums()})
            else:
                rows, table_measures = base, order_measures()
        elif t == RFM:
            table_measures = customer_measures()
            frame = with_lanes(["_rfm_key"]) if lanes_matter else base
            reached = frame.filter(F.col("_rfm_key").isNotNull()).select(*group, "_rfm_key")
            rows = reached.distinct().join(
                rfm.withColumnRenamed("customer_unique_id", "_rfm_key"), "_rfm_key"
            ).withColumn("customer_unique_id", F.col("_rfm_key"))
        else:
            table_measures = lane_measures()
            keys = [f"_lk_{k}" for k in _LANE_KEY]
            reached = (
                with_lanes([], each_lane=True).filter(F.col("_lk_year_month").isNotNull())
                .select(*group, *keys).distinct()
            )
            values = [c for c in lanes.columns if c not in _LANE_KEY]
            lane_rows = lanes.select(
                *[F.col(k).alias(f"_lv_{k}") for k in _LANE_KEY], *values
            ).alias("_lv")
            reached = reached.alias("_rc")
            cond = [F.col(f"_rc._lk_{k}").eqNullSafe(F.col(f"_lv._lv_{k}")) for k in _LANE_KEY]
            rows = reached.join(lane_rows, cond).select(
                *[F.col(f"_rc.{g}").alias(g) for g in group],
                *[F.col(f"_lv.{c}").alias(c) for c in values],
            )
        results.append(
            rows.groupBy(*group).agg(*[table_measures[n].alias(_alias(f"{t}.{n}")) for n in names])
        )

    groups = (with_lanes([]) if lanes_matter else base).select(*group).distinct()
    out = groups
    for agg in results:
        cond = [out[g].eqNullSafe(agg[g]) for g in group]
        out = out.join(agg, cond, "left").select(
            *[out[c] for c in out.columns], *[agg[c] for c in agg.columns if c not in group]
        )
    return out.drop("_all")


def _order_measure_inputs() -> list[str]:
    return ["gross_revenue", "total_payment_value", "total_freight", "review_score",
            "is_delivered", "delivery_days", "is_late"]
