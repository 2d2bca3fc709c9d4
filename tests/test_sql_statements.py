"""Every query with an SQL statement matches it on the small and the irregular tables."""

import pytest

from listwise.plans import queries
from listwise.plans.sql import available, statement_sql

from compare import assert_same_rows, duck_connection
from conftest import data_root

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_query_matches_sql_statement(spark, name, folder):
    source = f"{data_root()}/{folder}"
    query = getattr(queries, name)
    df = query(spark, source)
    con = duck_connection(source)
    rows = con.execute(statement_sql(name)).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, (cols, df.columns)
    assert_same_rows(df, rows, f"{name}@{folder}")
