from datetime import datetime, timedelta

import pytest

from runrate.jobs.workbook_kpi import summarize_workbooks
from runrate.operators.sheets import NoDataError
from tests import spreadsheets as plain
from tests.small_business import ASSUMPTIONS, JUN, MAY
from tests.spreadsheets import uploads, xlsx
from tests.support import assert_rows_equal, create_dataframe


def first_midnight(kind: str, text: str):
    """Return the date of the first midnight at or after the subscription's start timestamp."""
    start_ts = plain.parse_timestamp(kind, text)
    return start_ts and (start_ts + timedelta(days=1, seconds=-1)).date()


COLUMNS = {
    "customers": {
        "customer_id": plain.whole,
        "signup_date": plain.day,
        "segment": plain.text,
        "acquisition_channel": plain.text,
        "cac": plain.cents,
    },
    "subscriptions": {
        "subscription_id": plain.whole,
        "customer_id": plain.whole,
        "plan": plain.text,
        "start_date": first_midnight,
        "end_date": plain.day,
        "price_mrr": plain.cents,
    },
    "events": {
        "event_id": plain.whole,
        "customer_id": plain.whole,
        "event_date": plain.day,
        "event_type": plain.text,
        "delta_mrr": plain.cents,
    },
}


def test_parses_values_independently_and_counts_unreadable_values(spark, schema):
    sheets = {
        "Customers": [
            ["Customer ID", "Signup Date", "CAC ($)"],
            [1, "05/02/2024", "n/a"],
        ],
        "Subscriptions": [
            ["customer_id", "start_date", "end_date", "price_mrr"],
            [1, "2024-05-02", "soon", 10.005],
            [1, datetime(2024, 5, 31, 9), None, 100],
        ],
        "Events": [
            ["event_date", "event_type", "delta_mrr"],
            ["2024-05-02", "new", 10],
        ],
    }
    workbooks = create_dataframe(spark, "workbooks", uploads(xlsx(sheets), b""))

    summarize_workbooks(spark, workbooks, schema, ASSUMPTIONS)

    assert_rows_equal(
        spark.table(f"{schema}.kpi").select("month_start", "arr", "cac_total"),
        [(MAY, 10.01 * 12, None), (JUN, 110.01 * 12, None)],
    )
    assert_rows_equal(
        spark.table(f"{schema}.unreadable_values").where("unreadable_count > 0"),
        [("customers", "cac", 1, 1), ("subscriptions", "end_date", 1, 1)],
    )
    assert_rows_equal(
        spark.table(f"{schema}.unreadable_files").select("workbook_id"), [(2,)]
    )


def test_error_lists_missing_sheets(spark, schema):
    workbooks = create_dataframe(
        spark, "workbooks", uploads(xlsx({"Customers": [["customer_id"], [1]]}))
    )
    with pytest.raises(NoDataError, match="events, subscriptions"):
        summarize_workbooks(spark, workbooks, schema, ASSUMPTIONS)
