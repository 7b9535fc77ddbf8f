"""Plan checks: jobs stay in the JVM, and scans read only the columns used."""

import pytest

from cohortlens.operators import catalogue
from cohortlens.plans import dashboard
from cohortlens.sources.tables import model_scores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(dashboard.risk_factor_table(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "Admission_grade" not in line and "GDP" not in line


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(catalogue.risky_scores(model_scores(spark, sf0001), 1))
    pushed = plan[plan.index("PushedFilters"):]
    assert "IsNotNull(p_dropout)" in pushed and "GreaterThanOrEqual(p_dropout,0.7)" in pushed
