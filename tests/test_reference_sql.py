"""Every deterministic event-log query equals its independent DuckDB statement."""

from __future__ import annotations

import os

import pytest

from betsentry import jobs
from betsentry.operators.reference_sql import BY_QUERY
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(BY_QUERY[name]).fetchall()
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_columns_match_reference(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    cols = [d[0] for d in duck(sf0001).execute(BY_QUERY[name]).description]
    assert df.columns == cols
