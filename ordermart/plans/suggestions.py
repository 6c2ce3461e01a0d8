"""Products that customers are likely to buy next, from a factorisation of who bought what."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.storage import use_checkpoint_dir

#: Tastes that the model tells apart, rounds of fitting, and how much more a purchase says than its absence.
TASTES, ROUNDS, CONFIDENCE = 24, 12, 20.0


def suggest_products(purchases: DataFrame, count: int = 10) -> DataFrame:
    """The `count` products that each customer most probably buys next, among those they haven't bought.

    `purchases` has a row (id_customer, product_no) for each item; both ids
    must fit in 32 bits, which the factorisation demands, and rows without
    either don't count. Returns id_customer, rank (1 is best) and product_no.
    Fewer than `count` rows return for customers with fewer products left.

    Customers are asked about in groups by the number of products that they
    have, each with as many candidates as its members could own, so those who
    bought nearly everything don't lengthen the lists of all others.
    """
    use_checkpoint_dir(purchases.sparkSession)
    known = purchases.where("id_customer is not null and product_no is not null").groupBy(
        F.col("id_customer").cast("int").alias("customer"), F.col("product_no").cast("int").alias("product")).agg(
        F.log1p(F.count(F.lit(1))).cast("float").alias("weight")).checkpoint()
    if known.isEmpty():
        return purchases.sparkSession.createDataFrame([], "id_customer bigint, rank int, product_no bigint")
    model = ALS(rank=TASTES, maxIter=ROUNDS, regParam=0.05, alpha=CONFIDENCE, implicitPrefs=True, seed=1,
                userCol="customer", itemCol="product", ratingCol="weight").fit(known)
    owned = known.groupBy("customer").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size")).checkpoint()
    sizes = [r["size"] for r in owned.select("size").distinct().collect()]  # a few: logarithms
    lists = [model.recommendForUserSubset(owned.where(F.col("size") == size), count + 2**size) for size in sizes]
    ranked = reduce(DataFrame.unionByName, lists).select("customer", F.posexplode("recommendations").alias("at", "found"))
    new = ranked.select("customer", "at", F.col("found.product").alias("product")).join(known, ["customer", "product"], "left_anti")
    order = Window.partitionBy("customer").orderBy("at")
    best = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.select(F.col("customer").cast("bigint").alias("id_customer"), "rank", F.col("product").cast("bigint").alias("product_no"))
