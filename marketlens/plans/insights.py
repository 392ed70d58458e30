"""What customers buy together, complain about and come back for."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources import materialize

# ------------------------------------------------------- bought by the same


def category_affinity(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """For each two categories, how many customers bought both, and how much more often than by chance.

    Every customer becomes a set of categories, so buying one often counts
    once and no two order lines are paired. A NULL in each set pairs with all
    of its categories; those pairs count the customers of single categories.
    """
    per_order = items.join(products.select("product_id", "category"), "product_id").select("order_id", "category").distinct()
    buyers = orders.filter(F.col("is_delivered")).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    sets = (
        buyers.select("order_id", "customer_unique_id").distinct().join(per_order, "order_id")
        .groupBy("customer_unique_id").agg(F.array_append(F.collect_set("category"), F.lit(None)).alias("_set"))
    )
    pairs = (
        sets.select(F.explode("_set").alias("category"), "_set").select("category", F.explode("_set").alias("other_category"))
        .groupBy("category", "other_category").agg(F.count(F.lit(1)).alias("both_customers"))
    )

    def of_single(column: str, by: list[str]) -> Column:
        return F.max(F.when(F.col(column).isNull(), F.col("both_customers"))).over(Window.partitionBy(*by))

    # a row per two categories: few, however many customers there are
    counted = pairs.withColumns({
        "customers": of_single("other_category", ["category"]), "_others": of_single("category", ["other_category"])})
    counted = counted.withColumn("_all", F.max("both_customers").over(Window.partitionBy()))
    both = F.col("both_customers").cast("double")
    return counted.where("category <> other_category").select(
        "category", "other_category", "customers", "both_customers", (both / F.col("customers")).alias("share"),
        (both * F.col("_all") / (F.col("customers").cast("double") * F.col("_others"))).alias("lift"))


# ------------------------------------------------------- words of complaints

# A letter or decimal digit, then also combining marks.
_WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"


def words(text: Column) -> Column:
    """The words of a text in lower case; NULL has none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0)), F.lower)


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per word, how many latest reviews hold it, how many of those are negative, and how that compares to all.

    Titles and messages are read apart; a review counts a word once.
    """
    own = F.array_distinct(F.concat(words(F.col("review_comment_title")), words(F.col("review_comment_message"))))
    worded = reviews.select("is_negative", own.alias("_words")).where(F.size("_words") > 0)
    # one value for all words, looked up once
    negative_share = worded.agg(F.count_if("is_negative") / F.count(F.lit(1))).scalar()
    counted = worded.select(F.explode("_words").alias("term"), "is_negative").groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("is_negative").alias("negative_reviews"))
    share = F.col("negative_reviews") / F.col("reviews")
    return counted.select("term", "reviews", "negative_reviews", share.alias("negative_share"), F.try_divide(share, negative_share).alias("lift"))


# ------------------------------------------------------------ repeat purchases

HISTORY = ("orders", "recent_orders", "recency", "tenure", "pace")


def purchase_history(purchases: DataFrame, at: _dt.date, horizon: int) -> DataFrame:
    """Per customer what was known at the end of ``at``, from one row per order placed by then."""
    known = purchases.where(F.col("order_date") <= F.lit(at))
    seen = known.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_date") > F.lit(at - _dt.timedelta(days=horizon))).alias("recent"),
        F.datediff(F.lit(at), F.max("order_date")).alias("since_last"),
        F.datediff(F.lit(at), F.min("order_date")).alias("since_first"),
    )
    return seen.select(
        "customer_unique_id", F.log("n").alias("orders"), F.log1p("recent").alias("recent_orders"),
        F.log1p("since_last").alias("recency"), F.log1p("since_first").alias("tenure"),
        ((F.col("n") - 1) * 30 / (F.col("since_first") + 30.0)).alias("pace"),  # further orders a month
    )


def repeat_purchase_scores(facts: DataFrame, as_of: _dt.date, horizon: int) -> DataFrame:
    """Each customer's chance to order again within ``horizon`` days after ``as_of``.

    Learns from what happened in the ``horizon`` days up to ``as_of`` to
    customers seen before them. Only purchase dates are used, as delivery,
    reviews and statuses may have changed later. Rows of one order are one
    order, placed at its first date. As long as the past holds only customers
    who came back, or only others, each customer's share of further orders is
    the score.
    """
    known = facts.where(F.col("customer_unique_id").isNotNull() & (F.col("order_date") <= F.lit(as_of)))
    purchases = known.groupBy("customer_unique_id", "order_id").agg(F.min("order_date").alias("order_date"))
    start = as_of - _dt.timedelta(days=horizon)
    later = purchases.where(F.col("order_date") > F.lit(start)).select("customer_unique_id").distinct().withColumn("label", F.lit(1.0))
    past = purchase_history(purchases, start, horizon).join(later, "customer_unique_id", "left").fillna(0.0, "label")
    vectors = VectorAssembler(inputCols=list(HISTORY), outputCol="features")
    past = materialize(vectors.transform(past).select("label", "features"), "past-purchases")
    now = purchase_history(purchases, as_of, horizon)
    if past.select("label").distinct().count() < 2:
        return now.select("customer_unique_id", (1 - F.exp(-F.col("orders"))).alias("repeat_probability"))
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(past)
    return model.transform(vectors.transform(now)).select(
        "customer_unique_id", vector_to_array("probability")[1].alias("repeat_probability"))
