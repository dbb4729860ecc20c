"""Models over the star: a daily revenue forecast, customer behaviour clusters and repurchase scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.measures import ratio
from retailstar.functions import calendar
from retailstar.plans.analytics import customer_rfm
from retailstar.plans.star import Star, enriched_lines
from retailstar.sources.tables import materialize


def daily_actuals(star: Star) -> DataFrame:
    """Total revenue of every calendar day, zero for days without lines.

    One row per calendar day, so every later step works on a table bounded
    by the calendar, whatever the sales volume.
    """
    daily = enriched_lines(star).groupBy("full_date").agg(F.sum("revenue").alias("rev"))
    days = calendar.build_dim_date(star.spark).select("full_date")
    return days.join(daily, "full_date", "left").select(
        "full_date", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("actual"))


def daily_revenue_forecast(star: Star, train_end: str = "2025-12-03", horizon: int = 28,
                           season: int = 364) -> DataFrame:
    """Forecast daily revenue for ``horizon`` days after ``train_end``.

    Same weekday one year earlier (``season`` = 52 weeks back), scaled by the
    year-over-year growth of the last four training weeks. A last-year day that
    looks like an outage (below half the median of the same weekday two weeks
    around it) is replaced by the mean of those four neighbours. Only days up
    to ``train_end`` are read.
    """
    end = F.lit(train_end).cast("date")
    actual = daily_actuals(star).where(F.col("full_date") <= end)
    recent = F.sum(F.when(F.col("full_date") > F.date_sub(end, 28), F.col("actual")))
    year_ago = F.sum(F.when((F.col("full_date") <= F.date_sub(end, season))
                            & (F.col("full_date") > F.date_sub(end, season + 28)), F.col("actual")))
    growth = actual.select(ratio(recent, year_ago).alias("g")).scalar()

    targets = star.spark.range(1, horizon + 1).select(F.date_add(end, F.col("id").cast("int")).alias("full_date"))
    lookup = actual.select(F.col("full_date").alias("_d"), F.col("actual"))
    out = targets
    for name, shift in (("ly", 0), ("m14", -14), ("m7", -7), ("p7", 7), ("p14", 14)):
        key = F.date_add(F.date_sub(F.col("full_date"), season), shift)
        out = out.join(lookup.withColumnRenamed("actual", name), key == F.col("_d"), "left").drop("_d")
    nb = F.sort_array(F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in ("m14", "m7", "p7", "p14")]))
    median = (nb[1] + nb[2]) / 2
    mean = (nb[0] + nb[1] + nb[2] + nb[3]) / 4
    ly = F.coalesce(F.col("ly"), F.lit(0.0))
    base = F.when(ly >= median * 0.5, ly).otherwise(mean)
    return out.select("full_date", (base * F.coalesce(growth, F.lit(1.0))).cast("double").alias("forecast")) \
        .orderBy("full_date")


def rfm_customer_clusters(star: Star, k: int = 4, as_of: str = "2025-12-31", seed: int = 7) -> DataFrame:
    """Cluster buying customers by recency, frequency and monetary value.

    Features are log-scaled and standardised, then grouped by Spark ML
    k-means (distributed: each iteration is one pass over the customers). The
    measures are written once, as every step of the model reads them.
    Returns each customer's cluster with its measures and scores.
    """
    rfm = materialize(customer_rfm(star, as_of), "scored_customers")
    feats = rfm.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_key", F.col("cluster").cast("int"), "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score")


#: Customers that the repurchase model learns from at most, chosen by a hash of their key.
PROPENSITY_SAMPLE = 200_000


def buying_behaviour(purchases: DataFrame, as_of: str) -> DataFrame:
    """What is known of each buyer at the end of the day ``as_of``, one row per customer.

    ``purchases`` has ``customer_key``, ``order_id`` and ``full_date``. Counts
    are on a log scale; later purchases are not read.
    """
    end = F.lit(as_of).cast("date")
    since = F.date_diff(end, F.col("full_date"))
    orders = purchases.where(F.col("full_date") <= end).groupBy("customer_key", "order_id").agg(
        F.count("*").alias("lines"), F.min(since).alias("age"), F.max(since).alias("first_age"))
    return orders.groupBy("customer_key").agg(
        F.log1p(F.count("order_id")).alias("orders"),
        F.log1p(F.sum("lines")).alias("lines"),
        F.log1p(F.min("age")).alias("recency"),
        F.log1p(F.max("first_age")).alias("tenure"),
        F.log1p(F.count_if(F.col("age") < 90)).alias("recent_orders"),
        F.log1p(F.count_if(F.col("age") < 365)).alias("year_orders"),
    )


def repurchase_propensity(star: Star, as_of: str = "2025-09-30", horizon: int = 92) -> DataFrame:
    """Probability that each known buyer buys again within ``horizon`` days after ``as_of``.

    The same behaviour is measured twice: ``horizon`` days before ``as_of``,
    where what followed is known and a logistic regression learns from it, and
    at ``as_of``, where the model scores every buyer. No line after ``as_of``
    is used. Where all or none of the earlier buyers returned, or there were
    none, everyone gets that share, or one half.
    """
    end = F.lit(as_of).cast("date")
    known = star.dim_customer.select("customer_key").where("customer_key is not null").distinct()
    purchases = star.with_day(star.sales).where((F.col("full_date") <= end) & F.col("customer_key").isNotNull())
    purchases = materialize(purchases.select("customer_key", "order_id", "full_date").join(known, "customer_key", "left_semi"),
                            "known_purchases")
    earlier = (dt.date.fromisoformat(as_of) - dt.timedelta(days=horizon)).isoformat()
    returned = purchases.where(F.col("full_date") > F.lit(earlier).cast("date")).select("customer_key").distinct()
    sample = buying_behaviour(purchases, earlier).orderBy(F.xxhash64("customer_key"), "customer_key").limit(PROPENSITY_SAMPLE)
    sample = materialize(sample.join(returned.withColumn("label", F.lit(1.0)), "customer_key", "left").fillna(0.0, ["label"]),
                         "labelled_buyers")
    now = buying_behaviour(purchases, as_of)
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("customer_key", F.lit(0.5 if share is None else share).alias("score"))
    features = [c for c in sample.columns if c not in ("customer_key", "label")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=50),
    ]).fit(sample)
    return model.transform(now).select("customer_key", vector_to_array("probability")[1].alias("score"))
