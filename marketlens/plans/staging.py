"""Staging: type, clean, deduplicate and roll up the raw tables.

Each function is a pure ``DataFrame -> DataFrame`` transformation over a raw
table read with its declared schema. Staged relations are not stored; marts
compose them and Catalyst inlines them into one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import blank_to_null, days_between, money, title_case, to_double



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def stage_orders(orders: DataFrame) -> DataFrame:
    """One row per raw order with an id: status flags, delivery and delay days.

    Repeated and conflicting rows for an order id are kept. ``delivery_days``
    and ``delay_days`` are calendar-day differences, NULL without a delivery
    date; a positive delay means the order arrived after its estimate.
    """
    delivered = F.col("order_delivered_customer_date")
    return orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("shipped_at"),
        delivered.alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
        (F.col("order_status") == F.lit("delivered")).alias("is_delivered"),
        (F.col("order_status") == F.lit("canceled")).alias("is_canceled"),
        delivered.isNotNull().alias("has_delivery_date"),
        days_between("order_purchase_timestamp", delivered).alias("delivery_days"),
        days_between("order_estimated_delivery_date", delivered).alias("delay_days"),
        F.to_date("order_purchase_timestamp").alias("order_date"),
    )


def stage_order_items(items: DataFrame) -> DataFrame:
    """Order lines with an order, product and seller id, plus price + freight."""
    total = (money("price") + money("freight_value")).cast("double")
    return items.filter(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("seller_id").isNotNull()
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_at"),
        "price",
        "freight_value",
        total.alias("item_total"),
    )


def payment_winner_key(value: Column, sequential: Column, ptype: Column) -> Column:
    """Sort key whose minimum picks the primary payment row.

    The largest value wins, NULL values never beat a present one; ties go to
    the lowest sequence number, then to the type that sorts first with NULL
    last. The key is made of null flags and negations so that ``min`` over
    it needs no window and aggregates partially before the shuffle.
    """
    return F.struct(
        value.isNull().alias("value_missing"),
        (-value).alias("neg_value"),
        sequential.isNull().alias("seq_missing"),
        sequential.alias("seq"),
        ptype.isNull().alias("type_missing"),
        ptype.alias("payment_type"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payment rows with an order id; the ``not_defined`` type becomes NULL."""
    return payments.filter(F.col("order_id").isNotNull()).withColumn(
        "payment_type", F.nullif(F.col("payment_type"), F.lit("not_defined"))
    )


def payment_rollup_aggs() -> list[Column]:
    """Aggregates of one order's payment rows (shared by batch and streaming)."""
    return [
        F.sum(money("payment_value")).alias("_total"),
        F.max("payment_installments").alias("max_installments"),
        F.min(
            payment_winner_key(
                F.col("payment_value"), F.col("payment_sequential"), F.col("payment_type")
            )
        ).alias("_winner"),
        F.count(F.lit(1)).alias("payment_row_count"),
    ]


def finish_payment_rollup(rolled: DataFrame) -> DataFrame:
    return rolled.select(
        "order_id",
        to_double("_total").alias("total_payment_value"),
        "max_installments",
        F.when(~F.col("_winner.value_missing"), F.col("_winner.payment_type")).alias(
            "primary_payment_type"
        ),
        "payment_row_count",
    )


def stage_order_payments(payments: DataFrame) -> DataFrame:
    """One row per order: total paid, most installments, primary type, row count."""
    rolled = clean_payments(payments).groupBy("order_id").agg(*payment_rollup_aggs())
    return finish_payment_rollup(rolled)


def review_winner_key(whole: bool = True) -> Column:
    """Sort key whose minimum picks an order's latest review.

    Latest answer time first, then latest creation time, NULLs last in both,
    then the smallest review id, then the smallest score. The row's payload
    rides along so one ``min`` aggregate returns the whole winning review;
    without ``whole``, nothing beyond its score does.
    """
    answered = F.col("review_answer_timestamp")
    created = F.col("review_creation_date")
    payload = [
        F.col("review_comment_title").alias("title"),
        F.col("review_comment_message").alias("message"),
        created.alias("created"),
        answered.alias("answered"),
    ]
    return F.struct(
        answered.isNull().alias("a_missing"),
        (_epoch() - answered).alias("a_neg"),
        created.isNull().alias("c_missing"),
        (_epoch() - created).alias("c_neg"),
        F.col("review_id").isNull().alias("id_missing"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").alias("review_score"),
        *(payload if whole else []),
    )


def usable_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())


def score_flags(score: Column) -> list[Column]:
    return [(score >= 4).alias("is_positive"), (score <= 2).alias("is_negative")]


def finish_latest_review(winners: DataFrame) -> DataFrame:
    w = "_w"
    score = F.col(f"{w}.review_score")
    return winners.select(
        F.col(f"{w}.review_id").alias("review_id"),
        "order_id",
        score.alias("review_score"),
        blank_to_null(F.col(f"{w}.title")).alias("review_comment_title"),
        blank_to_null(F.col(f"{w}.message")).alias("review_comment_message"),
        F.col(f"{w}.created").alias("review_created_at"),
        F.col(f"{w}.answered").alias("review_answered_at"),
        *score_flags(score),
    )


def stage_order_reviews(reviews: DataFrame) -> DataFrame:
    """Each order's latest usable review, comments trimmed, with score flags."""
    winners = usable_reviews(reviews).groupBy("order_id").agg(
        F.min(review_winner_key()).alias("_w")
    )
    return finish_latest_review(winners)


def latest_scores(reviews: DataFrame) -> DataFrame:
    """Order id, score and flags of ``stage_order_reviews``, for jobs that need no comments and shouldn't shuffle them."""
    winners = usable_reviews(reviews).groupBy("order_id").agg(F.min(review_winner_key(whole=False)).alias("_w"))
    score = F.col("_w.review_score")
    return winners.select("order_id", score.alias("review_score"), *score_flags(score))


def stage_customers(customers: DataFrame) -> DataFrame:
    """Customer aliases with both ids; title-cased city, upper-cased state."""
    return customers.filter(
        F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()
    ).select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        title_case("customer_city").alias("customer_city"),
        F.upper("customer_state").alias("customer_state"),
    )


def stage_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with an id; title-cased city, upper-cased state."""
    return sellers.filter(F.col("seller_id").isNotNull()).select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code"),
        title_case("seller_city").alias("seller_city"),
        F.upper("seller_state").alias("seller_state"),
    )


def stage_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an English category (else the original, else 'uncategorized').

    The translation has one row per category; Spark broadcasts it when its
    measured size is under the broadcast threshold (it normally is) and
    shuffles otherwise. A left join keeps untranslated products.
    """
    names = translation.groupBy(F.col("product_category_name").alias("_pt")).agg(
        F.min("product_category_name_english").alias("_en")
    )
    joined = products.filter(F.col("product_id").isNotNull()).join(
        names, F.col("product_category_name") == F.col("_pt"), "left"
    )
    return joined.select(
        "product_id",
        F.coalesce(F.col("_en"), F.col("product_category_name"), F.lit("uncategorized")).alias(
            "category"
        ),
        F.col("product_category_name").alias("category_pt"),
        F.col("product_name_lenght").cast("int").alias("product_name_length"),
        F.col("product_description_lenght").cast("int").alias("product_description_length"),
        F.col("product_photos_qty").cast("int").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )


def stage_geolocation(points: DataFrame) -> DataFrame:
    """One row per raw zip prefix and raw state: mean coordinates, a city name.

    The city is the title case of the smallest raw city of the group. The
    aggregate is partial, so a zip holding a large share of all points is
    reduced on the map side before the shuffle.
    """
    return (
        points.groupBy("geolocation_zip_code_prefix", "geolocation_state")
        .agg(
            F.min("geolocation_city").alias("_city"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
        .select(
            F.col("geolocation_zip_code_prefix").alias("zip_code"),
            F.upper("geolocation_state").alias("state"),
            title_case("_city").alias("city"),
            "lat",
            "lng",
        )
    )
