"""Tests that every report expressible in SQL exactly matches its reference query."""

import pytest

from tests.support import assert_results_equal, run_sql
from tillstream.plans import REPORTS
from tillstream.plans.sql import load_statements

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, data_dir, name):
    assert_results_equal(
        REPORTS[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )
