"""Small hand-built tables with known answers (names and addresses are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from listwise import schemas


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


GOLDEN_AS_OF = dt.date(2024, 3, 1)

USERS = [
    (1, "ann", "ann@example.org", "h1", ts("2024-01-01 09:00:00"), ts("2024-02-29 23:00:00"), True),
    (2, "bo", "bo@example.org", "h2", ts("2024-01-01 10:00:00"), ts("2024-02-15 12:00:00"), False),
    (3, "cy", "cy@example.org", "h3", ts("2024-01-24 08:00:00"), ts("2024-01-31 12:00:00"), False),
    (4, "di", "di@example.org", "h4", ts("2024-02-23 12:00:00"), ts("2024-02-23 13:00:00"), False),
    (5, "ed", "ed@example.org", "h5", ts("2024-01-30 14:00:00"), ts("2024-03-01 01:00:00"), False),
]

LISTS = [
    (1, "Grocery", ts("2024-01-01 09:30:00"), 1),
    (2, "Learn", ts("2024-01-01 10:30:00"), 2),
    (3, "Meditate", ts("2024-01-24 08:30:00"), 3),
    (4, "Bake Cake", ts("2024-01-02 09:00:00"), 1),
    (5, "Write Blog", ts("2024-02-23 12:30:00"), 4),
]

TODOS = [
    (1, "Call", ts("2024-01-29 08:00:00"), ts("2024-01-29 09:00:00"), True, 1, 1),
    (2, "Start", ts("2024-01-29 09:00:00"), None, False, 1, 1),
    (3, "Call", ts("2024-01-29 23:59:59"), None, False, 1, 4),
    (4, "Planning", ts("2024-02-29 00:00:00"), ts("2024-02-29 10:00:00"), True, 1, 1),
    (5, "Postpone", ts("2024-01-30 11:00:00"), ts("2024-01-30 11:30:00"), False, 2, 2),
    (6, "Start", ts("2024-01-24 09:00:00"), ts("2024-01-24 10:00:00"), True, 3, 3),
    (7, "Call", ts("2024-01-25 09:00:00"), None, False, 3, 3),
    (8, "Call", ts("2024-01-27 09:00:00"), None, False, 3, 3),
    (9, "Check Status", ts("2024-01-30 09:00:00"), None, False, 3, 3),
    (10, "Call", ts("2024-01-31 09:00:00"), ts("2024-01-31 10:00:00"), True, 3, 3),
    (11, "Start", ts("2024-01-30 15:00:00"), None, False, 5, 2),
    (12, "Call", ts("2024-02-29 15:00:00"), None, False, 5, 2),
    (13, "Call", ts("2024-03-01 00:00:00"), None, False, 5, 2),
]


def frames(spark: SparkSession, users=USERS, lists=LISTS, todos=TODOS) -> tuple[DataFrame, ...]:
    return (spark.createDataFrame(users, schemas.APP_USER),
            spark.createDataFrame(lists, schemas.APP_LIST),
            spark.createDataFrame(todos, schemas.APP_TODO))
