"""Each job against the reference SQL beside it, run by DuckDB over the same tables."""

import os

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from touchline.__main__ import report_names
from touchline.operators.matches import ENRICHED_MATCHES_SQL, enrich_matches
from touchline.plans import reports
from touchline.plans.tables import countries, goal_events, match_results

FOLDERS = ["sf0.01", "odd"]
WITH_SQL = [n for n in report_names() if hasattr(reports, n.upper() + "_SQL")]


def test_most_jobs_have_reference_sql():
    assert len(WITH_SQL) >= 50


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(getattr(reports, name)(spark, tables_dir))
    want = duck_rows(duck(tables_dir), getattr(reports, name.upper() + "_SQL"))
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrichment_matches_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = enrich_matches(
        match_results(spark, tables_dir), goal_events(spark, tables_dir), countries(spark, tables_dir)
    )
    only_spark, only_sql = diff(spark_rows(df), duck_rows(duck(tables_dir), ENRICHED_MATCHES_SQL))
    assert not only_spark and not only_sql, (only_spark, only_sql)
