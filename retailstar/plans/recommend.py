"""Product recommendations from what customers with similar purchases buy."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.ordering import global_running
from retailstar.plans.star import Star
from retailstar.sources.tables import materialize

#: Features that product categories are hashed to, and groups of customers that these tell apart.
FEATURES, GROUPS = 32, 8
#: Customers that the groups are learned from at most; every customer is put in one.
GROUP_SAMPLE = 200_000
#: A group's own taste counts as much as that of all customers once it has this many members.
SHRINKAGE = 2000


def customer_groups(bought: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_key, taste, owned): each buyer's group by the categories bought, and the number of products bought."""
    bucket = F.pmod(F.xxhash64(F.lower(F.trim("category"))), F.lit(FEATURES))
    category = products.groupBy("product_key").agg(F.min(bucket).alias("bucket"))
    names = [f"bucket_{i}" for i in range(FEATURES)]
    tastes = materialize(bought.join(category, "product_key").groupBy("customer_key").agg(
        F.count("*").alias("owned"), *[F.count_if(F.col("bucket") == i).cast("double").alias(n) for i, n in enumerate(names)]
    ), "customer_tastes")
    sample = tastes.orderBy(F.xxhash64("customer_key"), "customer_key").limit(GROUP_SAMPLE)
    if sample.isEmpty():
        return tastes.select("customer_key", F.lit(0).alias("taste"), "owned")
    groups = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="counts"), Normalizer(inputCol="counts", outputCol="shares"),
        KMeans(k=GROUPS, seed=7, featuresCol="shares", predictionCol="taste"),
    ]).fit(sample)
    return groups.transform(tastes).select("customer_key", "taste", "owned")


def recommend_products(star: Star, as_of: str = "2025-09-30", n: int = 10, shrinkage: int = SHRINKAGE) -> DataFrame:
    """``n`` products for each known buyer that the buyer has not bought up to the day ``as_of``, best first.

    Buyers are grouped by what they buy. A group ranks the products by the
    share of its members who bought them, drawn towards the share among all
    buyers as the group is small. A buyer who owns k products needs only the
    first k + ``n`` of the ranking, so the work grows with the purchases, not
    with buyers times products, and nobody is left with fewer than there are.
    Later sales are not read.
    """
    past = star.with_day(star.sales).where(F.col("full_date") <= F.lit(as_of).cast("date"))
    known = star.dim_customer.where("customer_key is not null").select("customer_key").distinct()
    bought = past.where("customer_key is not null").select("customer_key", "product_key").distinct().join(
        known, "customer_key", "left_semi").join(star.dim_product.select("product_key"), "product_key", "left_semi")
    bought = materialize(bought, "bought_products")
    groups = materialize(customer_groups(bought, star.dim_product), "customer_groups")

    sizes = groups.groupBy("taste").agg(F.count("*").alias("members"))
    total = groups.select(F.count("*").cast("double")).scalar()
    popular = bought.groupBy("product_key").agg(F.count("*").alias("buyers"))
    own = bought.join(groups.select("customer_key", "taste"), "customer_key").groupBy("taste", "product_key").agg(F.count("*").alias("fans"))
    # Every group ranks every product, also those that none of its members has.
    ranked = popular.select("product_key", "buyers", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))).alias("taste")).join(
        sizes, "taste").join(own, ["taste", "product_key"], "left")
    liking = (F.coalesce("fans", F.lit(0)) + shrinkage * F.col("buyers") / total) / (F.col("members") + shrinkage)
    ranked = ranked.select("taste", "product_key", liking.alias("liking"))
    numbered = global_running(ranked, [F.asc("taste"), F.desc("liking"), F.asc("product_key")], row_number="at")
    first = numbered.groupBy("taste").agg(F.min("at").alias("first"))
    ranking = materialize(numbered.join(first, "taste").select(
        "taste", "product_key", (F.col("at") - F.col("first") + 1).cast("int").alias("place")), "product_ranking")

    wanted = groups.select("customer_key", "taste", F.explode(F.sequence(F.lit(1), F.col("owned").cast("int") + n)).alias("place"))
    new = wanted.join(ranking, ["taste", "place"]).join(bought, ["customer_key", "product_key"], "left_anti")
    position = F.row_number().over(Window.partitionBy("customer_key").orderBy("place"))
    return new.withColumn("position", position).where(F.col("position") <= n).select("customer_key", "position", "product_key")
