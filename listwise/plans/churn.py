"""Churn risk: each recently active user's probability of going quiet for the next 30 days.

For a cutoff date C, a user is scored when active on some day in [C-90, C-1],
and churns when they have no active day in [C, C+29]. Features see only what
was known before C: the account's registration, and lists and todos created
before C (a todo's finish counts only if it happened before C). The last login
is never used, since it reveals later activity.

Training rows come from earlier cutoffs whose 30-day outcome is already known
at scoring time, so the model learns from history and scores the present. The
per-(user, day) activity is aggregated once and checkpointed; each cutoff's
features are one aggregation over it, and the logistic regression trains on
the executors with Spark ML.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.dates import as_date, date_of, day_start

HORIZON_DAYS = 30
LOOKBACK_DAYS = 90
TRAINING_CUTOFFS = 6

FEATURES = ("recency", "active_days_30", "active_days_90", "todos_30", "todos_90",
            "todos_before", "active_days_before", "account_age", "lists_before",
            "finished_share", "lists_used_30", "tenure_active")


@dataclass(frozen=True)
class Activity:
    """Activity reduced once and reused by every cutoff (all checkpointed)."""

    daily: DataFrame        # (user_id, day, todos)
    list_days: DataFrame    # distinct (user_id, day, list_id)
    finishes: DataFrame     # (user_id, known_day, finished): finish known on known_day


def reduce_activity(todos: DataFrame, end: dt.date) -> Activity:
    """Aggregate todos created before ``end`` into the three per-day tables."""
    rows = todos.where(F.col("creator_id").isNotNull() & (F.col("created_at") < day_start(end)))
    user, day = F.col("creator_id").alias("user_id"), date_of("created_at").alias("day")
    daily = rows.groupBy(user, day).agg(F.count(F.lit(1)).alias("todos")).checkpoint(eager=True)
    list_days = (rows.where(F.col("list_id").isNotNull())
                 .select(user, day, "list_id").distinct().checkpoint(eager=True))
    finishes = (rows.where(F.col("finished_at").isNotNull())
                .groupBy(user, date_of(F.greatest("created_at", "finished_at")).alias("known_day"))
                .agg(F.count(F.lit(1)).alias("finished")).checkpoint(eager=True))
    return Activity(daily, list_days, finishes)


def _features_at(act: Activity, users: DataFrame, lists: DataFrame,
                 cutoff: dt.date) -> DataFrame:
    """Feature rows of users active in [cutoff-90, cutoff-1], using only facts before cutoff."""
    c = F.lit(cutoff)
    recent = F.col("day") >= F.date_sub(c, 30)
    per_user = act.daily.where(F.col("day") < c).groupBy("user_id").agg(
        F.datediff(c, F.max("day")).alias("recency"),
        F.count_if(recent).alias("active_days_30"),
        F.count_if(F.col("day") >= F.date_sub(c, LOOKBACK_DAYS)).alias("active_days_90"),
        F.sum(F.when(recent, F.col("todos")).otherwise(0)).alias("todos_30"),
        F.sum(F.when(F.col("day") >= F.date_sub(c, LOOKBACK_DAYS), F.col("todos"))
              .otherwise(0)).alias("todos_90"),
        F.sum("todos").alias("todos_before"),
        F.count(F.lit(1)).alias("active_days_before"),
        F.datediff(c, F.min("day")).alias("tenure_active"))
    scored = per_user.where(F.col("active_days_90") > 0)
    lists_used = (act.list_days.where((F.col("day") < c) & recent)
                  .groupBy("user_id").agg(F.count_distinct("list_id").alias("lists_used_30")))
    finished = (act.finishes.where(F.col("known_day") < c)
                .groupBy("user_id").agg(F.sum("finished").alias("_finished")))
    cutoff_ts = day_start(cutoff)
    owned = (lists.where(F.col("created_at") < cutoff_ts)
             .groupBy(F.col("creator_id").alias("user_id"))
             .agg(F.count(F.lit(1)).alias("lists_before")))
    accounts = users.select(F.col("id").alias("user_id"),
                            F.datediff(c, date_of("registration_dt")).alias("account_age"))
    return (scored.join(lists_used, "user_id", "left").join(finished, "user_id", "left")
            .join(owned, "user_id", "left").join(accounts, "user_id", "left")
            .select("user_id", F.lit(cutoff).alias("cutoff"), "recency", "active_days_30",
                    "active_days_90", "todos_30", "todos_90", "todos_before",
                    "active_days_before", F.coalesce("account_age", F.lit(0)).alias("account_age"),
                    F.coalesce("lists_before", F.lit(0)).alias("lists_before"),
                    (F.coalesce("_finished", F.lit(0)) / F.col("todos_before"))
                    .alias("finished_share"),
                    F.coalesce("lists_used_30", F.lit(0)).alias("lists_used_30"),
                    "tenure_active"))


def _labels_at(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """1.0 for users without an active day in [cutoff, cutoff+29], per user active then."""
    c = F.lit(cutoff)
    active = (daily.where((F.col("day") >= c) & (F.col("day") < F.date_add(c, HORIZON_DAYS)))
              .select("user_id").distinct().withColumn("_stayed", F.lit(1)))
    return active


def _with_label(features: DataFrame, daily: DataFrame, cutoff: dt.date) -> DataFrame:
    stayed = _labels_at(daily, cutoff)
    return (features.join(stayed, "user_id", "left")
            .withColumn("label", F.when(F.col("_stayed").isNull(), 1.0).otherwise(0.0))
            .drop("_stayed"))


def _log_features(df: DataFrame) -> DataFrame:
    return df.select("user_id", *[c for c in df.columns if c not in FEATURES and c != "user_id"],
                     *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c)
                       for c in FEATURES])


def training_set(act: Activity, users: DataFrame, lists: DataFrame, score_cutoff: dt.date,
                 cutoffs: int = TRAINING_CUTOFFS) -> DataFrame:
    """Labelled feature rows at cutoffs 30, 60, ... days before the scoring cutoff."""
    frames = []
    for k in range(1, cutoffs + 1):
        cutoff = score_cutoff - dt.timedelta(days=HORIZON_DAYS * k)
        frames.append(_with_label(_features_at(act, users, lists, cutoff), act.daily, cutoff))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return _log_features(out)


def churn_scores(todos: DataFrame, users: DataFrame, lists: DataFrame,
                 as_of: dt.date) -> DataFrame:
    """(user_id, churn_probability) for users active in [T-120, T-31], scored at T-30."""
    t = as_date(as_of)
    score_cutoff = t - dt.timedelta(days=HORIZON_DAYS)
    act = reduce_activity(todos, score_cutoff)
    train = training_set(act, users, lists, score_cutoff).na.fill(0.0).checkpoint(eager=True)
    current = _log_features(_features_at(act, users, lists, score_cutoff)).na.fill(0.0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.01, elasticNetParam=0.0)])
    model = pipeline.fit(train)
    scored = model.transform(current)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))


def churn_labels(todos: DataFrame, as_of: dt.date) -> DataFrame:
    """The outcome at T for the users ``churn_scores`` scores: 1.0 when quiet in [T-30, T-1]."""
    t = as_date(as_of)
    cutoff = t - dt.timedelta(days=HORIZON_DAYS)
    daily = reduce_activity(todos, t).daily
    scored = (daily.where((F.col("day") >= F.lit(cutoff - dt.timedelta(days=LOOKBACK_DAYS)))
                          & (F.col("day") < F.lit(cutoff)))
              .select("user_id").distinct())
    return _with_label(scored, daily, cutoff).select("user_id", "label")
