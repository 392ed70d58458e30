"""Models: k-means customer clusters and a late-delivery classifier, on Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["f_recency", "f_frequency", "f_monetary"]


def standardized_rfm_points(rfm: DataFrame) -> DataFrame:
    """recency, ln(frequency), ln(1 + monetary), each scaled to mean 0 and population sd 1."""
    raw = rfm.select(
        "customer_unique_id",
        F.col("recency_days").cast("double").alias("f_recency"),
        F.log(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.col("monetary")).alias("f_monetary"),
    )
    stats = raw.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES],
    ).first()
    cols = []
    for c in FEATURES:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return raw.select("customer_unique_id", *cols)


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest center per point (ties to the lowest index) and the distance to it."""
    d2 = [
        sum((F.col(c) - F.lit(float(center[j]))) ** 2 for j, c in enumerate(FEATURES))
        for center in centers
    ]
    best = F.lit(0)
    best_d = d2[0]
    for i in range(1, len(d2)):
        closer = d2[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, d2[i]).otherwise(best_d)
    return points.withColumn("cluster", best.cast("int")).withColumn("distance", F.sqrt(best_d))


def kmeans_fixed_point(points: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k-means to a fixed point: every centre is the mean of its members.

    Spark ML's k-means (k-means|| start, distributed Lloyd steps) finds the
    centres; Lloyd rounds over the DataFrame then run until no point changes
    its cluster, which doesn't depend on the last digits of the means. An empty
    cluster is reseeded with the point farthest from its centre. Each round is
    one small aggregate of k rows.
    """
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    assigned = _assign(points, centers).withColumn("_was", F.lit(-1))
    while True:
        stats = assigned.groupBy("cluster").agg(
            F.count_if(F.col("cluster") != F.col("_was")).alias("moved"), *[F.avg(c).alias(c) for c in FEATURES]
        ).collect()
        if not any(r["moved"] for r in stats):
            return assigned.select("customer_unique_id", "cluster", "distance")
        means = {r["cluster"]: [float(r[c]) for c in FEATURES] for r in stats}
        if len(means) < k:
            far = assigned.orderBy(F.col("distance").desc()).select(*FEATURES).first()
            means = {i: means.get(i, [float(x) for x in far]) for i in range(k)}
        before = _assign(points, centers).withColumnRenamed("cluster", "_was")
        centers = [means[i] for i in range(k)]
        assigned = _assign(before, centers)


# ----------------------------------------------------------- late deliveries


def late_delivery_features(facts: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per delivered, labelled order with facts known at purchase time."""
    labelled = facts.filter(F.col("is_delivered") & F.col("is_late").isNotNull())
    per_order = labelled.groupBy("order_id").agg(
        F.max(F.col("is_late").cast("int")).alias("label"),
        F.min("purchased_at").alias("purchased_at"),
        F.min("customer_state").alias("customer_state"),
        F.min("estimated_delivery_at").alias("estimated_delivery_at"),
        F.max("item_count").alias("item_count"),
        F.max("items_revenue").alias("items_revenue"),
        F.max("total_freight").alias("total_freight"),
    )
    seller_states = items.select("order_id", "seller_id").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    order_sellers = seller_states.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("n_sellers"),
        F.min("seller_state").alias("seller_state"),
    )
    f = per_order.join(order_sellers, "order_id", "left")
    est_days = F.datediff(F.to_date("estimated_delivery_at"), F.to_date("purchased_at"))
    return f.select(
        "order_id",
        F.col("label").cast("double").alias("label"),
        F.date_format("purchased_at", "yyyy-MM").alias("purchase_month"),
        F.coalesce(F.col("customer_state"), F.lit("?")).alias("customer_state"),
        F.coalesce(F.col("seller_state"), F.lit("?")).alias("seller_state"),
        F.when(F.col("seller_state") == F.col("customer_state"), 1.0).otherwise(0.0).alias(
            "same_state"
        ),
        est_days.cast("double").alias("est_days"),
        F.hour("purchased_at").cast("double").alias("hour"),
        F.dayofweek("purchased_at").cast("double").alias("weekday"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("double").alias("item_count"),
        F.log1p(F.coalesce(F.col("items_revenue"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.coalesce(F.col("total_freight"), F.lit(0.0))).alias("log_freight"),
        F.coalesce(F.col("n_sellers"), F.lit(0)).cast("double").alias("n_sellers"),
    )


def is_evaluation(order_id_col="order_id"):
    """Held-out orders: ids ending in '0' or '1'."""
    return F.substring(F.col(order_id_col), -1, 1).isin("0", "1")


def late_delivery_model(features: DataFrame) -> DataFrame:
    """Train logistic regression on training orders; score every evaluation order."""
    cats = ["purchase_month", "customer_state", "seller_state"]
    stages = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats
    ] + [
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(
            inputCols=[f"{c}_oh" for c in cats]
            + ["same_state", "est_days", "hour", "weekday", "item_count", "log_revenue",
               "log_freight", "n_sellers"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    train = features.filter(~is_evaluation())
    test = features.filter(is_evaluation())
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "order_id", vector_to_array("probability")[1].alias("late_probability")
    )
