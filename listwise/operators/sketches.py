"""Bounded-memory estimates: distinct users with a theta sketch, quantiles with a GK summary.

Each aggregation buffer has a fixed size whatever the number of rows or
distinct values, and partial buffers merge across tasks, so an estimate costs
one pass and one small shuffle. Repeated rows and partitioning do not change a
theta sketch: it keeps the smallest hashes of the values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.dates import as_date, date_of
from listwise.operators.activity import calendar, created_between

# log2 of the entries of a theta sketch: exact below them, within about 1% above.
SKETCH_LG_ENTRIES = 14
# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str) -> F.Column:
    """Estimated distinct non-NULL values of a column from a mergeable sketch."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), SKETCH_LG_ENTRIES))


def approx_mau(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    t = as_date(as_of)
    window = created_between(todos, t - dt.timedelta(days=days), t)
    return window.agg(F.coalesce(approx_distinct("creator_id"), F.lit(0))
                      .cast("bigint").alias("mau_estimate"))


def approx_active_users_series(todos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Estimated active users per day in [T-days, T-1], zero on quiet days."""
    t = as_date(as_of)
    first = t - dt.timedelta(days=days)
    per_day = (created_between(todos, first, t).where(F.col("creator_id").isNotNull())
               .groupBy(date_of("created_at").alias("_d"))
               .agg(approx_distinct("creator_id").alias("_n")))
    days_frame = calendar(todos.sparkSession, first, days)
    return (days_frame.join(per_day, days_frame["day"] == per_day["_d"], "left")
            .select("day", F.coalesce("_n", F.lit(0)).cast("bigint")
                    .alias("active_users_estimate")))


def approx_quantiles(values: DataFrame, column: str,
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """One row per quantile with an input value near that rank; NULL on empty input."""
    estimate = F.percentile_approx(column, list(quantiles), QUANTILE_ACCURACY)
    summary = values.agg(estimate.alias("_q"))
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("quantile"),
                               F.element_at("_q", i + 1).cast("double").alias(column))
                      for i, q in enumerate(quantiles)])
    return summary.select(F.inline(pairs))
