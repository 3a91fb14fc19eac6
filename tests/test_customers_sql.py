"""Customer jobs against their reference SQL run in DuckDB over the same table."""

from __future__ import annotations

import duckdb
import pytest

from tillroll.plans import customers


def _duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW dim_customer AS SELECT * FROM '{data_dir}/dim_customer.parquet'")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_current_customer_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = [tuple(r) for r in customers.customer_current(spark, d).collect()]
    assert _norm(got) == _norm(_duck(customers.CURRENT_CUSTOMER_SQL, d))


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_customer_history_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = [tuple(r) for r in customers.customer_history_scd2(spark, d).collect()]
    assert _norm(got) == _norm(_duck(customers.CUSTOMER_HISTORY_SQL, d))
