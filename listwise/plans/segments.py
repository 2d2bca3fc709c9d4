"""Segments of users by how recently, how often and how successfully they work with todos."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.dates import as_date, date_of
from listwise.operators.activity import created_between

FEATURES = ("recency", "frequency", "success")
# k-means ends in a local optimum; the best of this many runs is kept.
RUNS = 10


def work_habits(users: DataFrame, todos: DataFrame, as_of: dt.date) -> DataFrame:
    """user_id and three features of each known account with todos from before ``as_of``.

    They are the logarithms of the days since its latest todo and of its days
    with todos, and the share of its todos that are finished.
    """
    t = as_date(as_of)
    daily = (created_between(todos, end_day=t).groupBy("creator_id", date_of("created_at").alias("day"))
             .agg(F.count("*").alias("todos"), F.count_if("is_finished").alias("finished")))
    return (daily.groupBy(F.col("creator_id").alias("user_id"))
            .agg(F.log(F.datediff(F.lit(t), F.max("day")).cast("double")).alias("recency"),
                 F.log(F.count("*").cast("double")).alias("frequency"),
                 (F.sum("finished") / F.sum("todos")).alias("success"))
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))


def user_segments(users: DataFrame, todos: DataFrame, as_of: dt.date, k: int = 4, runs: int = RUNS) -> DataFrame:
    """user_id and segment, from 1 (the most recently active) to at most ``k``.

    Features are scaled to mean 0 and deviation 1; one that is the same for all
    doesn't count.
    """
    habits = work_habits(users, todos, as_of)
    if habits.isEmpty():
        return habits.select("user_id", F.lit(None).cast("int").alias("segment"))
    scaling = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
                               StandardScaler(inputCol="_raw", outputCol="features", withMean=True)])
    scaled = scaling.fit(habits).transform(habits).select("user_id", "features").checkpoint()
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(scaled) for seed in range(runs)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    centers = best.clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
    number = F.array(*(F.lit(order.index(i) + 1) for i in range(len(centers))))
    return best.transform(scaled).select("user_id", number[F.col("prediction")].alias("segment"))
