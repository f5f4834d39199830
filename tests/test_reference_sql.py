"""Each query that has a reference statement returns the same rows as DuckDB
running that statement over the same exports: the small table set, and the
set with NULLs, repeated rows and repeated keys when it is present."""

import os

import pytest

from sitelens.plans import catalog
from sitelens.reference_sql import available, reference_sql
from sitelens.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

# Statements that only feed other statements.
HELPERS = {"session_rows"}
NAMES = [n for n in available() if n not in HELPERS]


def query_function(name):
    return getattr(catalog, name, None) or getattr(streaming_jobs, name)


def table_sets():
    sets = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        sets.append("odd")
    return sets


@pytest.mark.parametrize("table_set", table_sets())
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, table_set):
    source = os.path.join(data_root(), table_set)
    df = query_function(name)(spark, source)
    assert_same_rows(df, source, reference_sql(name))
