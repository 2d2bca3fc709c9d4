"""Lookups from a large fact table into a dimension with unique keys, safe under hot keys.

A single account can write a large share of all todos (an automation account
does). A shuffle join on the creator id would send all of that account's rows
to one task. ``lookup`` first counts rows per key (a partial-aggregated pass
that ships one count per key and task), takes the keys holding at least
``hot_share`` of the rows — at most ``1 / hot_share`` of them, so their
dimension rows are a proven-small set — and joins the fact rows of those keys
against a broadcast of just those dimension rows. All other rows take the
ordinary join, whose strategy Catalyst and adaptive execution choose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with at least this share of the fact rows are joined by broadcast.
HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """Keys holding at least ``hot_share`` of the rows; never more than 1 / hot_share keys.

    One query returns the total and the most frequent ``1 / hot_share + 1`` keys
    (every key at or above the share is among them); the per-key counts are
    computed once and shared by both parts of the query.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = int(1 / hot_share) + 1
    top = (counts.orderBy(F.desc("_n")).limit(limit)
           .select(F.lit(False).alias("_total"), key, "_n"))
    total = counts.agg(F.lit(True).alias("_total"),
                       F.lit(None).cast(fact.schema[key].dataType).alias(key),
                       F.sum("_n").alias("_n"))
    rows = top.unionByName(total).collect()
    all_rows = next((r["_n"] for r in rows if r["_total"]), None) or 0
    if all_rows == 0:
        return []
    threshold = max(1, int(all_rows * hot_share))
    return [r[key] for r in rows if not r["_total"] and r["_n"] >= threshold]


def lookup(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, how: str = "left",
           hot_share: float = HOT_SHARE, hot: list | None = None) -> DataFrame:
    """``fact.join(dim, fact[key] == dim[dim_key], how)`` with hot keys split off.

    ``dim_key`` must be unique in ``dim`` and ``how`` one of inner, left,
    left_semi or left_anti, so each fact row matches at most one dimension row
    and the two parts can be joined separately and unioned. ``hot`` passes
    keys found earlier (at most 1 / hot_share of them) instead of counting
    again; any such list gives the same result, it only decides which rows
    take the broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = hot_keys(fact, key, hot_share)
    elif len(hot) > int(1 / hot_share) + 1:
        raise ValueError("too many hot keys to broadcast their rows")
    if not hot:
        return fact.join(dim, fact[key] == dim[dim_key], how)
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.where(F.col(dim_key).isin(hot))
    hot_part = fact.where(is_hot).join(F.broadcast(hot_dim), F.col(key) == hot_dim[dim_key], how)
    cold_fact = fact.where(~is_hot | F.col(key).isNull())
    cold_dim = dim.where(~F.col(dim_key).isin(hot))
    cold_part = cold_fact.join(cold_dim, cold_fact[key] == cold_dim[dim_key], how)
    return hot_part.unionByName(cold_part)
