"""Every query with oracle SQL equals DuckDB's answer over the same tables."""

import os

import pytest
from cases import ORACLE_CASES
from oracle import compare, duck_connection

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(tables_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_oracle_sql(spark, folder, name):
    path, con = folder
    job, sql = ORACLE_CASES[name]
    ok, got, want = compare(job(spark, path), con, sql)
    if not ok:
        extra = sorted(set(got) - set(want), key=repr)[:3]
        missing = sorted(set(want) - set(got), key=repr)[:3]
        pytest.fail(f"{name}: {len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
