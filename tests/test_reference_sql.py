"""Every job with a reference SQL file returns the same rows as DuckDB running that SQL."""

import pytest

from tallyspark.jobs import customers, marketplace, news, subscriber, workbook
from tallyspark.jobs.reference_sql import all_reference_sql

from compare import assert_same, duck

MODULES = [subscriber, workbook, customers, marketplace, news]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    sql = all_reference_sql()[name]
    assert_same(job(name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    sql = all_reference_sql()[name]
    assert_same(job(name)(spark, odd), duck(odd), sql)
