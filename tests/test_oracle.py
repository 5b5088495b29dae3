"""Spark queries against their DuckDB reference SQL on the landed tables."""

import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from episodic.plans import queries as Q
from episodic.plans.oracle import reference_sql

TABLES = ["telemetry_lines", "readings", "diag_reports", "alarm_catalog"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    tables_dir = f"{data_dir}/{scale}"
    cols, expected = duck(tables_dir, reference_sql()[name])
    got = getattr(Q, name)(spark, tables_dir).select(*cols).collect()
    exp = Counter(tuple(norm(v) for v in r) for r in expected)
    act = Counter(tuple(norm(v) for v in r) for r in got)
    assert act == exp, (list((act - exp).items())[:3], list((exp - act).items())[:3])
