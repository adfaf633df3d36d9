"""Models over customer behaviour: k-means segments and drink recommendations.

Both run on Spark MLlib over distributed DataFrames.  Only model parameters
(four centroids, or factor vectors inside MLlib) are small; customer rows
never leave the executors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.customers import customer_features, customer_order_summary, known_customers
from orderlake.session import run_folder, shared_root

FEATURES = ("f_orders", "f_revenue", "f_recency")


def _nearest(centroids: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centroid (squared Euclidean), lowest index on ties."""
    dists = [
        sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(FEATURES)) for c in centroids
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best.cast("int")


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 100) -> DataFrame:
    """Assign each row of ``features`` to one of ``k`` segments at a k-means fixed point.

    MLlib's k-means|| gives the starting centroids.  Lloyd rounds then
    alternate assignment and centroid means until no row changes segment, so
    every row ends in the segment whose centroid (the mean of its members)
    is nearest; an error says when ``max_rounds`` are too few.  Each round is one distributed pass plus ``k`` small rows
    brought to the driver; the assignment is checkpointed to cut lineage.
    """
    shared_root(features.sparkSession)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(vec)
    centroids = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    current = features.withColumn("segment", _nearest(centroids)).checkpoint()
    for _ in range(max_rounds):
        means = current.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        by_seg = {r["segment"]: tuple(r[f] for f in FEATURES) for r in means}
        if len(by_seg) < k:
            # An empty segment restarts at the row farthest from its own centroid.
            own = F.element_at(
                F.array(*[F.array(*[F.lit(float(v)) for v in by_seg.get(s, centroids[s])]) for s in range(k)]),
                F.col("segment") + 1,
            )
            dist = sum((F.col(f) - F.element_at(own, i + 1)) ** 2 for i, f in enumerate(FEATURES))
            far = current.agg(F.max_by(F.struct(*FEATURES), dist).alias("p")).first()["p"]
            for s in range(k):
                if s not in by_seg:
                    by_seg[s] = tuple(far[f] for f in FEATURES)
        centroids = [by_seg[s] for s in range(k)]
        nxt = current.withColumn("next_segment", _nearest(centroids)).checkpoint()
        changed = nxt.filter(F.col("next_segment") != F.col("segment")).limit(1).count()
        current = nxt.drop("segment").withColumnRenamed("next_segment", "segment")
        if changed == 0:
            return current
    raise RuntimeError(f"customers still change segment after {max_rounds} rounds")


def customer_segments(curated: DataFrame, k: int = 4) -> DataFrame:
    """Customers (without the walk-in account) in ``k`` behaviour segments."""
    features = customer_features(customer_order_summary(curated))
    seg = kmeans_segments(features, k=k)
    return seg.select("customer_id", "segment", *FEATURES)


def _dense_ids(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 without gathering them anywhere.

    The numbers follow the order of shuffled rows, which may differ when they are
    computed again, so they are written once and read back.
    """
    distinct = df.select(col).distinct()
    indexed = distinct.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1])))
    path = run_folder(df.sparkSession, "numbering")
    indexed.toDF(f"{col} string, {id_col} int").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def drink_recommendations(curated: DataFrame, n: int = 5, rank: int = 8, seed: int = 11) -> DataFrame:
    """Top ``n`` drinks per customer from implicit-feedback matrix factorisation.

    Order counts per (customer, drink) are the implicit ratings of MLlib's
    alternating least squares; each customer gets the ``n`` drinks with the
    highest predicted preference.
    """
    pairs = (
        known_customers(curated)
        .filter(F.col("drink").isNotNull())
        .groupBy("customer_id", "drink")
        .agg(F.count(F.lit(1)).cast("float").alias("orders"))
    )
    customers = _dense_ids(pairs, "customer_id", "cid")
    drinks = _dense_ids(pairs, "drink", "did")
    ratings = pairs.join(customers, "customer_id").join(drinks, "drink")
    als = ALS(
        rank=rank,
        implicitPrefs=True,
        userCol="cid",
        itemCol="did",
        ratingCol="orders",
        seed=seed,
        coldStartStrategy="drop",
        nonnegative=True,
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(n).select("cid", F.posexplode("recommendations").alias("pos", "rec"))
    out = (
        recs.select("cid", (F.col("pos") + 1).cast("int").alias("rank"), "rec.did", F.col("rec.rating").alias("score"))
        .join(customers, "cid")
        .join(drinks, "did")
    )
    return out.select("customer_id", "rank", "drink", F.col("score").cast("double").alias("score"))

