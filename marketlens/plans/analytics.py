"""Analyses over staged relations and marts: cohorts, seller history, categories, payments."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import money, month_start, rounded_ratio, seconds_between, to_double
from marketlens.operators.versions import changes_from_previous
from marketlens.plans import marts


def order_dates(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, order_date) pairs of the staged orders."""
    return orders.select("order_id", "order_date").distinct()


# ------------------------------------------------------------ seller history


def seller_version_at(items: DataFrame, orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Each order line with the seller location version valid on its purchase date.

    Versions are looked up once per distinct (seller, date) pair rather than
    per line, so a seller with a large share of all lines contributes only
    its distinct dates to the range join; the result is then attached to the
    lines with an equi-join on (seller, date), which spreads that seller
    over its dates. Where several versions qualify the highest number wins.
    """
    lines = items.select("order_id", "order_item_id", "seller_id").join(
        order_dates(orders), "order_id"
    )
    pairs = lines.select("seller_id", "order_date").distinct()
    v = dim.select(
        F.col("seller_id").alias("_sid"), "valid_from", "valid_to", "version_number",
        "seller_version_key", "seller_state",
    )
    hits = pairs.join(
        v,
        (F.col("seller_id") == F.col("_sid"))
        & (F.col("valid_from") <= F.col("order_date"))
        & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to"))),
    )
    best = hits.groupBy("seller_id", "order_date").agg(
        F.max_by(
            F.struct("seller_version_key", "seller_state"), F.col("version_number")
        ).alias("_v")
    )
    return lines.join(best, ["seller_id", "order_date"], "left").select(
        "order_id",
        "order_item_id",
        "seller_id",
        "order_date",
        F.col("_v.seller_version_key").alias("seller_version_key"),
        F.col("_v.seller_state").alias("seller_state_at_purchase"),
    )


def seller_relocations(dim: DataFrame) -> DataFrame:
    """Per seller: versions, state and city changes, first validity, current state."""
    flagged = changes_from_previous(dim, "seller_id", "version_number", "seller_state")
    flagged = changes_from_previous(flagged, "seller_id", "version_number", "seller_city")
    return flagged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("seller_state_changed")).alias("state_changes"),
        F.count_if(F.col("seller_city_changed")).alias("city_changes"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(F.when(F.col("is_current"), F.col("seller_state"))).alias("current_state"),
    )


def seller_state_moves(dim: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivery days and late rate of each seller before and after every move to another state.

    Of versions that start on one day the last counts. Each stretch between
    moves is measured once and serves as "after" of one move and "before" of
    the next; the first begins with the seller's first version.
    """
    kept = dim.groupBy("seller_id", "valid_from").agg(F.max_by("seller_state", "version_number").alias("state"))
    history = Window.partitionBy("seller_id").orderBy("valid_from")
    stretches = (
        kept.withColumns({"from_state": F.lag("state").over(history), "_n": F.row_number().over(history)})
        .filter((F.col("_n") == 1) | ~F.col("state").eqNullSafe(F.col("from_state")))
        .withColumns({"_end": F.lead("valid_from").over(history), "_moves": F.count("*").over(Window.partitionBy("seller_id"))})
        .filter(F.col("_moves") > 1)
    )
    # lines are summed per seller and day first, so a large seller joins as a few rows
    days = (
        items.select("order_id", "seller_id")
        .join(stretches.select("seller_id").distinct(), "seller_id", "left_semi")
        .join(orders.filter("is_delivered").select("order_id", "order_date", "delivery_days", "delay_days"), "order_id")
        .groupBy("seller_id", "order_date").agg(
            F.count("*").alias("items"), F.count("delivery_days").alias("timed"),
            F.sum("delivery_days").alias("days"), F.count_if(F.col("delay_days") > 0).alias("late"))
    )
    inside = (F.col("order_date") >= F.col("valid_from")) & (F.col("_end").isNull() | (F.col("order_date") < F.col("_end")))
    keys = ["seller_id", "valid_from", "from_state", "state", "_n"]
    measured = stretches.alias("s").join(days.alias("d"), (F.col("s.seller_id") == F.col("d.seller_id")) & inside, "left").groupBy(
        *[F.col(f"s.{k}").alias(k) for k in keys]).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("items", "timed", "days", "late")])
    values = {
        "items": F.col("items"),
        "avg_delivery_days": rounded_ratio("days", "timed", 1),
        "late_rate_pct": rounded_ratio(F.col("late") * 100, "items", 1),
    }
    before = {f"{name}_before": F.lag(value).over(history) for name, value in values.items()}
    return measured.withColumns(before).filter(F.col("_n") > 1).select(
        "seller_id", F.col("valid_from").alias("moved_on"), "from_state", F.col("state").alias("to_state"),
        *before, *[value.alias(f"{name}_after") for name, value in values.items()])


# ------------------------------------------------------------------ customers


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Active customers per first-purchase cohort month and months since it."""
    active = (
        facts.filter(F.col("is_delivered") & F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def totals_over_dates(facts: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Each customer's purchase totals up to every scoring date ``as_of``.

    Orders are summed once per customer and interval between scoring dates, and
    these sums accumulate over the dates; single orders are never copied.
    """
    scoring = F.array(*[F.lit(d) for d in sorted(dates)])
    since = F.array_min(F.filter(scoring, lambda d: d >= F.col("order_date")))
    sums = marts.purchase_totals(facts.withColumn("_since", since).filter("_since IS NOT NULL"), "_since")
    history = Window.partitionBy("customer_unique_id").orderBy("_since")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.select(
        "customer_unique_id",
        "_since",
        F.lead("_since").over(history).alias("_until"),
        F.max("last_date").over(so_far).alias("last_date"),
        F.sum("frequency").over(so_far).alias("frequency"),
        F.sum("revenue").over(so_far).alias("revenue"),
    )
    valid = F.filter(scoring, lambda d: (d >= F.col("_since")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return running.withColumn("as_of", F.explode(valid)).drop("_since", "_until")


def rfm_over_dates(facts: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """RFM scores recomputed per scoring date from the orders up to that date.

    All dates are ranked in one pass: the exact quintile operator treats each
    date as its own group.
    """
    base = marts.rfm_measures(totals_over_dates(facts, dates), F.col("as_of")).withColumn("_as_of", F.col("as_of_date"))
    return marts.score_rfm(base, group_cols=["_as_of"]).drop("_as_of")


def segment_migration(facts: DataFrame, from_date: _dt.date, to_date: _dt.date) -> DataFrame:
    """Customers moving between RFM segments from one scoring date to another."""
    scored = rfm_over_dates(facts, [from_date, to_date])
    a = scored.filter(F.col("as_of_date") == F.lit(from_date)).select(
        F.col("customer_unique_id").alias("_a"), F.col("segment").alias("from_segment")
    )
    b = scored.filter(F.col("as_of_date") == F.lit(to_date)).select(
        F.col("customer_unique_id").alias("_b"), F.col("segment").alias("to_segment")
    )
    both = a.join(b, F.col("_a").eqNullSafe(F.col("_b")), "full")
    return both.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(_dt.date(ny, nm, 1) - _dt.timedelta(days=1))
        y, m = ny, nm
    return out


def rfm_snapshots(facts: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Segment sizes and mean spend and recency per scoring date."""
    scored = rfm_over_dates(facts, dates)
    return scored.groupBy("as_of_date", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        (to_double(F.sum(money("monetary"))) / F.count(F.lit(1))).alias("avg_monetary"),
        F.avg("recency_days").alias("avg_recency_days"),
    )


def tier_summary(ltv: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share per lifetime value tier."""
    per = ltv.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(money("total_revenue")).alias("_rev"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg("projected_annual_ltv").alias("avg_projected_annual_ltv"),
    )
    # a handful of tiers: the grand total is a window over the grouped rows
    grand = F.sum("_rev").over(Window.partitionBy())
    return per.select(
        "customer_tier",
        "customers",
        to_double("_rev").alias("total_revenue"),
        (to_double("_rev") / to_double(grand)).alias("revenue_share"),
        "avg_orders",
        "avg_projected_annual_ltv",
    )


def state_summary(facts: DataFrame) -> DataFrame:
    """Customers, orders, delivered revenue and delivered late rate per customer state."""
    delivered = F.col("is_delivered")
    n_delivered = F.count_if(delivered)
    return facts.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        n_delivered.alias("delivered_orders"),
        to_double(F.sum(F.when(delivered, money("gross_revenue")))).alias("delivered_revenue"),
        F.when(n_delivered > 0, F.count_if(delivered & F.col("is_late")) / n_delivered).alias(
            "late_rate_delivered"
        ),
    )


# -------------------------------------------------------------------- sellers


def top_sellers_by_state(seller_scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue sellers per seller state (a top-k report)."""
    w = Window.partitionBy("seller_state").orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
        F.col("seller_city").asc_nulls_last(),
    )
    return (
        seller_scores.withColumn("seller_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("seller_rank") <= k)
        .select("seller_state", "seller_rank", "seller_id", "seller_city", "total_revenue")
    )


def seller_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, orders, revenue and freight per seller and purchase month."""
    rows = items.join(order_dates(orders), "order_id")
    return rows.groupBy("seller_id", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        to_double(F.sum(money("price"))).alias("revenue"),
        to_double(F.sum(money("freight_value"))).alias("freight"),
    )


# ----------------------------------------------------------------- categories


def category_performance(items: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Sales, delivery and review outcomes per English category over all lines."""
    f = facts.select("order_id", "is_delivered", "is_late", "review_score")
    rows = items.select("order_id", "product_id", "price").join(
        products.select("product_id", "category"), "product_id", "left"
    ).join(f, "order_id", "left")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        to_double(F.sum(money("price"))).alias("revenue"),
        (to_double(F.sum(money("price"))) / F.count("price")).alias("avg_price"),
        F.count_if(F.col("is_delivered")).alias("delivered_items"),
        F.count_if(F.col("is_late")).alias("late_items"),
        F.avg("review_score").alias("avg_review_score"),
    )


def category_monthly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, revenue and freight per English category and purchase month."""
    rows = items.join(order_dates(orders), "order_id").join(
        products.select("product_id", "category"), "product_id", "left"
    )
    return rows.groupBy("category", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        to_double(F.sum(money("price"))).alias("revenue"),
        to_double(F.sum(money("freight_value"))).alias("freight"),
    )


# ------------------------------------------------------------------- payments


def payment_mix(facts: DataFrame) -> DataFrame:
    """Orders, paid value and installments by primary payment type, with shares."""
    per = facts.groupBy("primary_payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        to_double(F.sum(money("total_payment_value"))).alias("total_payment_value"),
        F.avg("max_installments").alias("avg_max_installments"),
    )
    # one row per payment type: the total is a window over the grouped rows
    return per.withColumn("order_share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def installments_distribution(payments: DataFrame) -> DataFrame:
    """Payment rows and value by payment type and number of installments."""
    from marketlens.plans.staging import clean_payments

    return clean_payments(payments).groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        to_double(F.sum(money("payment_value"))).alias("total_value"),
    )


def payment_reconciliation(facts: DataFrame) -> DataFrame:
    """Orders whose paid total and item gross revenue differ by more than a cent."""
    gross_c = F.round(money("gross_revenue"), 2) * 100
    paid_c = F.round(money("total_payment_value"), 2) * 100
    diff = paid_c - gross_c
    one_missing = F.col("gross_revenue").isNull() != F.col("total_payment_value").isNull()
    return facts.filter(one_missing | (F.abs(diff) > 1)).select(
        "order_id",
        "order_status",
        "gross_revenue",
        "total_payment_value",
        (diff.cast("double") / F.lit(100.0)).alias("difference"),
    )


# ------------------------------------------------------------------- timings


def lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Mean hours to approval and days in handling and transit per purchase month."""
    def mean_seconds(a: str, b: str):
        return F.avg(seconds_between(a, b))

    return orders.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        (mean_seconds("purchased_at", "approved_at") / 3600.0).alias("avg_approval_hours"),
        (mean_seconds("approved_at", "shipped_at") / 86400.0).alias("avg_handling_days"),
        (mean_seconds("shipped_at", "delivered_at") / 86400.0).alias("avg_transit_days"),
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Reviews, answers and mean hours to answer per review creation month."""
    return reviews.groupBy(month_start("review_created_at").alias("created_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answered_at").alias("answered"),
        (F.avg(seconds_between("review_created_at", "review_answered_at")) / 3600.0).alias(
            "avg_response_hours"
        ),
        F.count_if(F.col("review_score") <= 2).alias("low_scores"),
    )


# -------------------------------------------------------------- geolocation


def zip_conflicts(points: DataFrame) -> DataFrame:
    """Zip prefixes whose points name more than one (upper-cased) state.

    The state list per zip is bounded by the number of distinct states.
    """
    p = points.filter(
        F.col("geolocation_zip_code_prefix").isNotNull() & F.col("geolocation_state").isNotNull()
    ).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.upper("geolocation_state").alias("state"),
    )
    per_state = p.groupBy("zip_code", "state").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_state.groupBy("zip_code")
        .agg(
            F.count(F.lit(1)).alias("state_count"),
            F.sum("_n").alias("row_count"),
            F.array_join(F.array_sort(F.collect_list("state")), ",").alias("states"),
        )
        .filter(F.col("state_count") >= 2)
    )


# ------------------------------------------------------------ distance bands

EARTH_RADIUS_KM = 6371.0
# Upper edges (km) of the distance bands; the last band is open-ended.
DISTANCE_BANDS_KM = (100, 500, 1000)


def zip_centroids(points: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix over all its points, whatever state they name."""
    return points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in km between two coordinate pairs (built-in math only)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))  # least() would turn NULL into 1


def distance_band(km):
    """Label of the distance band holding ``km``; NULL when the distance is unknown."""
    label = F.lit(f"{DISTANCE_BANDS_KM[-1]}+ km")
    for hi, lo in reversed(list(zip(DISTANCE_BANDS_KM, (0, *DISTANCE_BANDS_KM[:-1])))):
        label = F.when(km < hi, F.lit(f"{lo}-{hi} km")).otherwise(label)
    return F.when(km.isNotNull(), label)


def delivery_by_distance(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Delivered order lines by seller-to-customer distance band.

    Each line of a delivered order is placed by the distance between the
    centroids of its seller's and its customer's zip prefixes. Lines are summed
    per seller and customer zip before the lookups, so a large seller joins as
    one row per zip; lines without a known centroid form the NULL band.
    """
    cent = zip_centroids(points)
    delivered = orders.filter(F.col("is_delivered")).select(
        "order_id", "customer_id", "delivery_days", "delay_days"
    )
    lines = (
        delivered.join(customers.select("customer_id", F.col("zip_code").alias("c_zip")),
                       "customer_id", "left")
        .join(items.select("order_id", "seller_id"), "order_id")
        .groupBy("seller_id", "c_zip").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("delivery_days").alias("days"),
            F.count("delivery_days").alias("timed"), F.count_if(F.col("delay_days") > 0).alias("late"))
        .join(sellers.select("seller_id", F.col("zip_code").alias("s_zip")), "seller_id", "left")
    )
    c = cent.select(F.col("zip_code").alias("c_zip"), F.col("lat").alias("c_lat"),
                    F.col("lng").alias("c_lng"))
    s = cent.select(F.col("zip_code").alias("s_zip"), F.col("lat").alias("s_lat"),
                    F.col("lng").alias("s_lng"))
    placed = lines.join(c, "c_zip", "left").join(s, "s_zip", "left")
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return placed.withColumn("km", km).groupBy(distance_band(F.col("km")).alias("distance_band")).agg(
        F.sum("lines").alias("item_rows"),
        (F.sum(F.col("km") * F.col("lines")) / F.sum("lines")).alias("avg_distance_km"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        (F.sum("late") / F.sum("lines")).alias("late_rate"),
    )


def delivery_by_state_at_purchase(
    orders: DataFrame, customers: DataFrame, items: DataFrame, dim: DataFrame
) -> DataFrame:
    """Delivered order lines by the seller state valid at purchase, customer state and month.

    The seller's state comes from the type-2 dimension version valid on the
    order date (see :func:`seller_version_at`), so a seller who moved counts
    under the state it shipped from then. Sellers or dates without a version
    form the NULL state. Means and rates are rounded half away from zero.
    """

    located = seller_version_at(items, orders, dim)
    delivered = orders.filter(F.col("is_delivered")).select(
        "order_id", "customer_id", "order_date", "delivery_days", "delay_days"
    ).join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    rows = located.join(delivered, ["order_id", "order_date"])
    grouped = rows.groupBy(
        "seller_state_at_purchase", "customer_state", month_start("order_date").alias("year_month")
    ).agg(
        F.count(F.lit(1)).alias("orders_delivered"),
        F.sum("delivery_days").alias("_dd"),
        F.count("delivery_days").alias("_dn"),
        F.count_if(F.col("delay_days") > 0).alias("late_orders"),
    )
    return grouped.select(
        "seller_state_at_purchase",
        "customer_state",
        "year_month",
        "orders_delivered",
        rounded_ratio("_dd", "_dn", 1).alias("avg_delivery_days"),
        "late_orders",
        rounded_ratio(F.col("late_orders") * 100, "orders_delivered", 1).alias("late_rate_pct"),
    )


def dispatch_punctuality(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, delivered lines handed over late, and whether late deliveries go back to that or to the carrier."""
    delivered = orders.filter(F.col("is_delivered")).select("order_id", "shipped_at", "delay_days")
    dispatched_late, late = F.col("shipped_at") > F.col("shipping_limit_at"), F.col("delay_days") > 0
    rows = items.select("order_id", "seller_id", "shipping_limit_at").join(delivered, "order_id")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_items"),
        F.count_if(dispatched_late).alias("late_dispatches"),
        F.try_divide(F.count_if(dispatched_late) * F.lit(100.0), F.count("shipped_at")).alias("late_dispatch_pct"),
        F.count_if(late).alias("late_items"),
        F.count_if(late & dispatched_late).alias("late_by_seller"),
        F.count_if(late & ~dispatched_late).alias("late_by_carrier"),
    )


def ltv_backtest(facts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per tier, the annual value projected on ``as_of`` against what the same customers spent in the year after."""
    projected = marts.customer_ltv(facts.filter(F.col("order_date") <= F.lit(as_of)), as_of).select(
        "customer_unique_id", "customer_tier", "projected_annual_ltv").dropna()
    year_after = F.datediff("order_date", F.lit(as_of)).between(1, 365)
    spent = facts.filter(F.col("is_delivered") & year_after).groupBy("customer_unique_id").agg(
        F.coalesce(F.sum(money("gross_revenue")), F.lit(0)).alias("_spent"))
    both = projected.join(spent, "customer_unique_id", "left")
    error = F.abs(F.col("projected_annual_ltv") - F.coalesce(to_double("_spent"), F.lit(0.0)))
    return both.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_spent").alias("returning_customers"),
        to_double(F.sum(money("projected_annual_ltv"))).alias("projected_revenue"),
        F.coalesce(to_double(F.sum("_spent")), F.lit(0.0)).alias("actual_revenue"),
        F.avg(error).alias("mean_abs_error"),
    )
