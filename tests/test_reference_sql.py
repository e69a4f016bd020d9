"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from subledger.operators.reference_sql import reference_sql_all
from subledger.plans import jobs, silver_gold
from tests.compare import assert_same, mart_sql
from tests.expected_marts import SCHEMAS

NAMES = sorted({*reference_sql_all(), *SCHEMAS})


def job(name):
    return getattr(silver_gold, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), sf001, mart_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    d = os.path.join(data_root, "odd")
    assert_same(job(name)(spark, d), d, mart_sql(name))
