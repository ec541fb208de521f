"""Models over the event archive: hotel-cluster recommendations and booking propensity.

Cluster recommender. The fitted model is a set of count tables: for each
level of context (destination with hotel country and market, destination
alone, hotel market alone) the weighted events per (context, cluster);
bookings and searches carry their own weights. A search's score for a
cluster mixes the cluster's share at each level, the destination level
weighing most; the model serves the top five, filled up from the overall
most popular clusters. Fitting is a few aggregations, and
recommendations are computed once per distinct context present in the
requests, then joined to the requests - so serving a stream of searches is a
stream-static join, with no per-event model evaluation.

Booking propensity. A gradient-boosted tree classifier from Spark ML on
numeric search features. AUC is computed exactly, ties counting half, from
per-score counts of positives and negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer import session
from wayfarer.functions.time import utc_date
from wayfarer.operators.sequence import top_k_per_group

# Context levels of the recommender with their mixing weights. On the archive
# the cluster depends mostly on the destination; finer contexts only refine.
LEVELS: list[tuple[str, tuple[str, ...], float]] = [
    ("dest_market", ("srchDestinationId", "hotelCountry", "hotelMarket"), 0.3),
    ("dest", ("srchDestinationId",), 1.0),
    ("market", ("hotelMarket",), 0.1),
]
BOOKING_WEIGHT = 1.0
SEARCH_WEIGHT = 1.0
CONTEXT = ["srchDestinationId", "hotelCountry", "hotelMarket"]
K = 5


@dataclass
class ClusterModel:
    tables: dict[str, DataFrame]
    popular: DataFrame

    def save(self, path: str) -> None:
        """Write the model as one Parquet table, one ``level`` per count table."""
        keys = sorted({k for _, level_keys, _ in LEVELS for k in level_keys})
        parts = []
        for name, level_keys, _ in LEVELS:
            t = self.tables[name]
            parts.append(t.select(
                F.lit(name).alias("level"),
                *[(F.col(k) if k in level_keys else F.lit(None).cast("int")).alias(k) for k in keys],
                "hotelCluster", F.col("share").cast("double"),
                F.lit(None).cast("bigint").alias("events"), F.lit(None).cast("int").alias("rank"),
            ))
        parts.append(self.popular.select(
            F.lit("popular").alias("level"), *[F.lit(None).cast("int").alias(k) for k in keys],
            "hotelCluster", F.lit(None).cast("double").alias("share"), "events", F.col("rank").cast("int"),
        ))
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        table.write.mode("errorifexists").partitionBy("level").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ClusterModel":
        table = spark.read.parquet(path)
        tables = {
            name: table.filter(F.col("level") == name).select(*level_keys, "hotelCluster", "share")
            for name, level_keys, _ in LEVELS
        }
        popular = table.filter(F.col("level") == "popular").select("hotelCluster", "events", "rank")
        return ClusterModel(tables, popular)


def _weight() -> Column:
    return F.when(F.col("isBooking"), F.lit(BOOKING_WEIGHT)).otherwise(F.lit(SEARCH_WEIGHT))


def fit_cluster_model(train: DataFrame) -> ClusterModel:
    """Weighted (context, cluster) shares at each level, and the top clusters overall.

    All levels come from one scan: a grouping-sets aggregation counts every
    level (and the overall cluster popularity) at once, with partial
    aggregation before the shuffle. The counts - one row per context and
    cluster, far fewer than training rows - are materialised once and split
    by level.
    """
    keys = sorted({k for _, level_keys, _ in LEVELS for k in level_keys})
    sets = [list(level_keys) + ["hotelCluster"] for _, level_keys, _ in LEVELS] + [["hotelCluster"]]
    counts = train.groupingSets(sets, *keys, "hotelCluster").agg(
        F.sum(_weight()).alias("w"),
        F.count(F.lit(1)).alias("events"),
        F.grouping_id().alias("_set"),
    )
    counts = session.checkpointed(counts)
    gid = {}
    for name, level_keys, _ in LEVELS:
        absent = [k for k in keys if k not in level_keys]
        gid[name] = sum(1 << (len(keys) - i) for i, k in enumerate(keys) if k in absent)
    tables = {}
    for name, level_keys, _ in LEVELS:
        level = counts.filter(F.col("_set") == gid[name]).select(*level_keys, "hotelCluster", "w")
        total = Window.partitionBy(*level_keys)
        tables[name] = level.withColumn("share", F.col("w") / F.sum("w").over(total)).drop("w")
    overall = sum(1 << (len(keys) - i) for i in range(len(keys)))
    popular = counts.filter(F.col("_set") == overall).select("hotelCluster", "events")
    popular = top_k_per_group(
        popular.withColumn("_all", F.lit(0)), ["_all"],
        [F.col("events").desc(), F.col("hotelCluster").asc()], 2 * K, salt_buckets=1,
    ).drop("_all")
    return ClusterModel(tables, popular)


def _popular_list(popular: DataFrame) -> DataFrame:
    return popular.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "hotelCluster"))), lambda s: s["hotelCluster"]).alias(
            "_fill"
        )
    )


def recommend(model: ClusterModel, requests: DataFrame) -> DataFrame:
    """Five distinct clusters, best first, for each distinct context in ``requests``.

    Returns the context columns and ``clusters`` (array of 5 ints).
    """
    contexts = requests.select(*CONTEXT).distinct()
    scored = None
    for name, keys, weight in LEVELS:
        part = contexts.join(model.tables[name], list(keys)).select(
            *CONTEXT, "hotelCluster", (F.col("share") * F.lit(weight)).alias("score")
        )
        scored = part if scored is None else scored.unionByName(part)
    per = scored.groupBy(*CONTEXT, "hotelCluster").agg(F.sum("score").alias("score"))
    w = Window.partitionBy(*CONTEXT).orderBy(F.col("score").desc(), F.col("hotelCluster").asc())
    top = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= K)
    lists = top.groupBy(*CONTEXT).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "hotelCluster"))), lambda s: s["hotelCluster"]).alias(
            "_top"
        )
    )
    fill = _popular_list(model.popular).scalar()
    return (
        contexts.join(lists, CONTEXT, "left")
        .withColumn("_fill", fill)
        .select(
            *CONTEXT,
            F.slice(
                F.array_distinct(F.concat(F.coalesce(F.col("_top"), F.array().cast("array<int>")), F.col("_fill"))),
                1,
                K,
            ).alias("clusters"),
        )
    )


def baseline_recommend(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Per destination, the clusters with most training rows (ties by smaller
    cluster), filled up from the most frequent clusters overall."""
    per = train.groupBy("srchDestinationId", "hotelCluster").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(
        per, ["srchDestinationId"], [F.col("n").desc(), F.col("hotelCluster").asc()], K,
        salt_of=F.xxhash64("hotelCluster"), salt_buckets=8,
    )
    lists = top.groupBy("srchDestinationId").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "hotelCluster"))), lambda s: s["hotelCluster"]).alias(
            "_top"
        )
    )
    popular = train.groupBy("hotelCluster").agg(F.count(F.lit(1)).alias("events"))
    popular = top_k_per_group(
        popular.withColumn("_all", F.lit(0)), ["_all"],
        [F.col("events").desc(), F.col("hotelCluster").asc()], 2 * K, salt_buckets=1,
    )
    fill = _popular_list(popular).scalar()
    dests = requests.select("srchDestinationId").distinct()
    return (
        dests.join(lists, "srchDestinationId", "left")
        .withColumn("_fill", fill)
        .select(
            "srchDestinationId",
            F.slice(
                F.array_distinct(F.concat(F.coalesce(F.col("_top"), F.array().cast("array<int>")), F.col("_fill"))),
                1,
                K,
            ).alias("clusters"),
        )
    )


def average_precision(clusters: Column, truth: Column) -> Column:
    pos = F.array_position(clusters, truth)
    return F.when(pos > 0, F.lit(1.0) / pos).otherwise(F.lit(0.0))


# Booking propensity ---------------------------------------------------------

# Features the classifier uses: device, package, channel, party and stay.
# Location ids, site and distance carried no booking signal on the archive and
# only let the trees overfit when training data is small.
PROPENSITY_INPUTS = ["channel", "srchAdultsCnt", "srchChildrenCnt", "srchRmCnt"]
TASK_ROWS = 500_000  # about 150 MB of training data in memory
FEATURES = ["f_mobile", "f_package", "f_nights", "f_ahead"] + [f"f_{c}" for c in PROPENSITY_INPUTS]


def propensity_features(events: DataFrame) -> DataFrame:
    """Numeric features of a search: device, package, stay length in nights,
    days from the event date to check-in, channel and party size."""
    return events.select(
        "*",
        F.col("isMobile").cast("double").alias("f_mobile"),
        F.col("isPackage").cast("double").alias("f_package"),
        F.datediff("srchCo", "srchCi").cast("double").alias("f_nights"),
        F.datediff("srchCi", utc_date(F.col("dateTime"))).cast("double").alias("f_ahead"),
        *[F.col(c).cast("double").alias(f"f_{c}") for c in PROPENSITY_INPUTS],
    )


def training_rows(train: DataFrame) -> DataFrame:
    """The features and ``label`` of each event.

    Every round of boosting reads these rows from memory, where they take far more
    room than in files, so large inputs are dealt out to tasks of ``TASK_ROWS`` rows.
    """
    data = propensity_features(train).select(*FEATURES, F.col("isBooking").cast("double").alias("label"))
    tasks = math.ceil(train.count() / TASK_ROWS)
    return data.repartition(tasks) if tasks > data.rdd.getNumPartitions() else data


def fit_propensity(train: DataFrame, iterations: int = 30, depth: int = 3, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the search features, label ``isBooking``."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(maxIter=iterations, maxDepth=depth, seed=seed, maxBins=64, stepSize=0.1),
        ]
    )
    return pipeline.fit(training_rows(train))


def propensity_scores(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Booking probability per event."""
    scored = model.transform(propensity_features(events))
    return scored.select("isBooking", F.get(vector_to_array("probability"), 1).alias("score"))


def exact_auc(scored: DataFrame, score: str = "score", label: str = "isBooking") -> DataFrame:
    """Area under the ROC curve of scores from 0 to 1, with ties counting half.

    Without positives or without negatives the area is null.

    Negatives below a score are summed in two steps: over the slices of the
    score range below its own, of which there are 10,001 whatever the data, and
    within its slice.
    """
    per = scored.groupBy(score).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")
    ).withColumn("slice", F.floor(F.col(score) * 10_000))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = per.groupBy("slice").agg(F.sum("neg").alias("in_slice"))
    slices = slices.select("slice", F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("slices_below"))
    within = Window.partitionBy("slice").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(slices, "slice")
    ranked = ranked.withColumn("neg_below", F.col("below") + F.col("slices_below"))
    return ranked.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_wins"),
    ).select(
        (F.col("positives") + F.col("negatives")).alias("eval_rows"),
        "positives",
        F.try_divide("_wins", F.col("positives") * F.col("negatives")).alias("auc"),
    )
