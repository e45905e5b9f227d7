"""Learned customer models: products to recommend, and who will buy again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.generate import dense_index

# Customers and products that one task scores at a time.
CUSTOMER_PART, CATALOGUE_BLOCK = 5_000, 4_096


# ---------------------------------------------------------------------------
# Products for each customer
# ---------------------------------------------------------------------------


def each_up_to(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(last)))


def top_products(customers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """``customer``, ``product`` and ``rank`` of the ``k`` best products for each customer.

    ``customers`` has ``customer``, ``taste`` (factors) and ``owned`` (products); ``products`` has ``product`` and
    ``factors``. Thousands of customers meet a block of the catalogue at once, as two matrices, and only
    the best of each block go on.
    """

    def best(asked: pa.Table, offered: pa.Table) -> pa.Table:
        offered = offered.sort_by("product")
        if not asked.num_rows or not offered.num_rows:
            return pa.table({"customer": pa.array([], pa.int32()), "score": pa.array([], pa.float32()), "product": pa.array([], pa.int32())})
        numbers = offered["product"].to_numpy()
        tastes, factors = (np.stack(c.to_numpy()).astype("f4") for c in (asked["taste"], offered["factors"]))
        scores = tastes @ factors.T
        owned = asked["owned"].combine_chunks()
        rows, own = np.repeat(np.arange(len(owned)), owned.value_lengths().to_numpy()), owned.flatten().to_numpy()
        known = np.isin(own, numbers)
        scores[rows[known], np.searchsorted(numbers, own[known])] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        chosen = np.take_along_axis(scores, top, axis=1)
        left = np.isfinite(chosen)
        return pa.table({"customer": np.repeat(asked["customer"].to_numpy(), left.sum(axis=1)), "score": chosen[left], "product": numbers[top[left]]})

    parts, blocks = customers.count() // CUSTOMER_PART + 1, products.agg(F.max("product")).first()[0] or 0
    asked = customers.select("*", F.pmod(F.hash("customer"), F.lit(parts)).alias("part"), each_up_to(blocks // CATALOGUE_BLOCK).alias("block"))
    offered = products.select("*", each_up_to(parts - 1).alias("part"), F.floor(F.col("product") / CATALOGUE_BLOCK).cast("int").alias("block"))
    found = asked.groupBy("part", "block").cogroup(offered.groupBy("part", "block")).applyInArrow(best, "customer int, score float, product int")
    merged = found.groupBy("customer").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "product"))), 1, k).alias("best"))
    return merged.select("customer", F.posexplode("best.product").alias("rank", "product")).withColumn("rank", F.col("rank") + 1)


def owned_products(purchases: DataFrame) -> DataFrame:
    """The products that each customer has bought; at most the whole catalogue."""
    return purchases.groupBy("customer").agg(F.collect_set("product").alias("owned"))


def recommend(purchases: DataFrame, k: int = 10, rank: int = 8) -> DataFrame:
    """The ``k`` products that suit each customer best among those that only others have bought.

    ``purchases`` has one row for each ``customer`` and ``product``, both numbers. Factors are learned by alternating
    least squares on what was bought, not how often. Few factors, held small, keep customers with few
    purchases near what is popular among their like.
    """
    # Each customer's factors are sent to every block of products they bought from, in each iteration.
    model = ALS(rank=rank, numItemBlocks=3, maxIter=10, regParam=1.0, alpha=1.0, implicitPrefs=True, userCol="customer", itemCol="product", ratingCol="bought", seed=7).fit(
        purchases.withColumn("bought", F.lit(1.0))
    )
    tastes = model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste"))
    return top_products(tastes.join(owned_products(purchases), "customer"), model.itemFactors.select(F.col("id").alias("product"), F.col("features").alias("factors")), k)


def most_bought(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For comparison: the ``k`` products with most customers, among those that a customer has not bought."""
    counts = purchases.groupBy("product").agg(F.array(F.count(F.lit(1)).cast("float")).alias("factors"))
    return top_products(owned_products(purchases).withColumn("taste", F.array(F.lit(1.0).cast("float"))), counts, k)


def customers_hit(recommended: DataFrame, later: DataFrame) -> int:
    """Customers who later bought a product that was recommended to them."""
    return recommended.join(later, ["customer", "product"], "left_semi").select("customer").distinct().count()


def numbered_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``purchases`` with numbers for ``customer_id`` and ``product_id``, and both lists of numbers."""
    customers = dense_index(purchases, "customer_id").select("customer_id", F.col("idx").cast("int").alias("customer"))
    products = dense_index(purchases, "product_id").select("product_id", F.col("idx").cast("int").alias("product"))
    return purchases.join(customers, "customer_id").join(products, "product_id"), customers, products


# ---------------------------------------------------------------------------
# Who will buy again
# ---------------------------------------------------------------------------

HABITS = ("pace", "recent", "idle")


def habits(orders: DataFrame, as_of: Column, recent_days: int = 30) -> DataFrame:
    """What was known of each customer at the end of ``as_of``: pace of orders, recent ones, and days since the last.

    The pace is taken over the whole time that ``orders`` cover, so that earlier and later dates compare.
    """
    past = orders.where(F.col("order_date") <= as_of)
    since = past.agg(F.min("order_date")).first()[0]
    days = F.date_diff(as_of, F.col("order_date"))
    return past.groupBy("customer_id").agg(
        F.log(F.count(F.lit(1)) / (F.date_diff(as_of, F.lit(since).cast("date")) + 1)).alias("pace"),
        F.log1p(F.count_if(days < recent_days)).alias("recent"),
        F.log1p(F.min(days)).alias("idle"),
    )


def bought_within(orders: DataFrame, as_of: Column, horizon: int) -> DataFrame:
    """Customers with an order in the ``horizon`` days after ``as_of``."""
    return orders.where(F.date_diff("order_date", as_of).between(1, horizon)).select("customer_id").distinct().withColumn("again", F.lit(1.0))


def repeat_probability(orders: DataFrame, as_of, horizon: int) -> DataFrame:
    """The chance of each customer to order within ``horizon`` days after ``as_of``, from orders up to that date.

    The model learns from what was known ``horizon`` days earlier and what followed until ``as_of``. If
    all or none bought again then, everyone's probability is that share.
    """
    day = F.lit(as_of).cast("date")
    known, past = orders.where(F.col("order_date") <= day), F.date_sub(day, horizon)
    examples = habits(known, past).join(bought_within(known, past, horizon), "customer_id", "left").fillna(0.0, ["again"])
    vectors = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    now, share = habits(known, day), examples.agg(F.avg("again")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(share or 0.0).alias("buy_probability"))
    model = LogisticRegression(labelCol="again", maxIter=50, regParam=1e-4).fit(vectors.transform(examples))
    # The fitted model keeps its session, which can't be sent to tasks once rows were observed in it; its weights can.
    odds = sum((F.col(h) * float(w) for h, w in zip(HABITS, model.coefficients)), F.lit(0.0)) + model.intercept
    return now.select("customer_id", (1 / (1 + F.exp(-odds))).alias("buy_probability"))


def forecast_quality(scores: DataFrame, orders: DataFrame, as_of, horizon: int) -> DataFrame:
    """How ``scores`` compare with what happened: share who bought again, mean probability, and share of pairs in the right order."""
    outcome = scores.join(bought_within(orders, F.lit(as_of).cast("date"), horizon), "customer_id", "left").fillna(0.0, ["again"])
    right_order = BinaryClassificationEvaluator(rawPredictionCol="buy_probability", labelCol="again", numBins=0).evaluate(outcome)
    means = outcome.agg(F.avg("again").alias("bought_again"), F.avg("buy_probability").alias("mean_probability"))
    return means.withColumn("pairs_in_order", F.lit(right_order))
