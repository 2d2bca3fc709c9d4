"""Streaming jobs end equal to the batch results, also after a restart from the checkpoint."""

import shutil
import tempfile
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from listwise import schemas
from listwise.operators import rollup
from listwise.sources import sinks
from listwise.streaming import rollup as stream

from fixtures import TODOS, frames, ts

COLUMNS = [f.name for f in schemas.AGG_DAILY_USER_TODO.fields]

# a late row for an early day, a repeated row, a row of an unknown creator and rows
# without a creation time, which count on the creator's registration day
LATE = [(40, "Call", ts("2024-01-24 11:00:00"), None, True, 3, 3),
        (40, "Call", ts("2024-01-24 11:00:00"), None, True, 3, 3),
        (41, "Start", ts("2024-01-26 11:00:00"), None, False, 77, 2),
        (42, "Call", None, None, False, 2, 2),
        (43, "Call", None, None, True, 2, 5)]


def _write_files(spark, folder, groups):
    for i, rows in enumerate(groups):
        spark.createDataFrame(rows, schemas.APP_TODO).coalesce(1).write.parquet(f"{folder}/part{i}")


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_stream_rollup_equals_batch_after_restart_and_a_kill(spark, monkeypatch):
    users, _, _ = frames(spark)
    root = tempfile.mkdtemp(prefix="listwise-stream-")
    groups = [TODOS[:5], TODOS[5:10], TODOS[10:], LATE]
    ns = f"s_{uuid.uuid4().hex[:8]}"

    def run():
        return stream.run_daily_rollup(spark, f"{root}/incoming/*", users, f"{root}/tables", ns, f"{root}/ckpt")

    _write_files(spark, f"{root}/incoming", groups[:2])
    table = run()
    expected = rollup.daily_rollup(spark.createDataFrame(TODOS[:10], schemas.APP_TODO), users, rollup.CORRECTED)
    assert _sorted(spark.table(table)) == _sorted(expected)

    def killed(session, name, rows):
        # Ends the trigger when a date that it rewrites has lost its folder.
        shutil.rmtree(f"{root}/tables/stream_rollup/date=2024-01-30")
        raise OSError("killed")

    for i, rows in enumerate(groups[2:], 2):
        spark.createDataFrame(rows, schemas.APP_TODO).coalesce(1).write.parquet(f"{root}/incoming/part{i}")
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "overwrite_partitions", killed)
        with pytest.raises(StreamingQueryException):
            run()
    assert _sorted(spark.read.parquet(f"{root}/tables/stream_rollup")) != _sorted(expected)
    run()
    all_todos = spark.createDataFrame(TODOS + LATE, schemas.APP_TODO)
    expected = rollup.daily_rollup(all_todos, users, rollup.CORRECTED)
    assert _sorted(spark.table(table)) == _sorted(expected)


def test_stream_active_users_by_day(spark):
    root = tempfile.mkdtemp(prefix="listwise-stream-")
    _write_files(spark, f"{root}/incoming", [TODOS[:7], TODOS[7:], LATE])
    table = stream.run_active_users_by_day(spark, f"{root}/incoming/*", f"{root}/tables",
                                           f"a_{uuid.uuid4().hex[:8]}", f"{root}/ckpt")
    todos = spark.createDataFrame(TODOS + LATE, schemas.APP_TODO)
    expected = (todos.where("created_at IS NOT NULL")
                .groupBy(F.col("created_at").cast("date").alias("day"))
                .agg(F.countDistinct("creator_id").alias("active_users")))
    assert sorted(tuple(r) for r in spark.table(table).select("day", "active_users").collect()) \
        == sorted(tuple(r) for r in expected.collect())
