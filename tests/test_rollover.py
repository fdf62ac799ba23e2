from datetime import date

import pytest
from runrate.plans import publishing, publishing_sql
from runrate.sources import files
from tests.support import assert_matches_sql


def test_both_rollover_runs_match_full_refresh(spark, messy_tables):
    result_df = publishing.month_rollover(spark, messy_tables)
    assert_matches_sql(result_df, messy_tables, publishing_sql.MONTH_ROLLOVER)
