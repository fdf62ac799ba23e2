from runrate import Sources
from runrate.jobs.cleaning import clean_sources
from runrate.plans import revenue
from runrate.sources.releases import read_published
from runrate.sources.schemas import REVENUE_TABLES
from tests.small_business import ASSUMPTIONS, JUN, MAY
from tests.support import assert_rows_equal, write_tables


def test_cleaned_tables_feed_reports_and_rejected_rows_are_quarantined(spark, tmp_path):
    low_mrr_row = (1, 1, "team", JUN, None, 10)
    high_mrr_row = (1, 1, "team", MAY, None, 20)
    raw_dir = write_tables(
        tmp_path / "raw",
        customers=[(1, MAY), (1, None, "SMB"), (None, MAY)],
        subscriptions=[
            high_mrr_row,
            low_mrr_row,
            low_mrr_row,
            (None, 1, "team", MAY, None, 30),
        ],
        mrr_events=[(1, 1, JUN, " New ", 10, JUN, "kept"), (1, 1, JUN, "new", 99, MAY)],
    )
    output_dir = str(tmp_path / "clean")

    cleaned = clean_sources(spark, Sources.at(spark, raw_dir), output_dir)

    assert_rows_equal(revenue.mrr(spark, output_dir, ASSUMPTIONS), [(JUN, 10)])
    assert_rows_equal(cleaned.events.select("event_type", "note"), [("new", "kept")])
    assert_rows_equal(
        read_published(spark, output_dir, "quarantine/subscriptions").select(
            "price_mrr", "reason"
        ),
        [(10, "repeated_id"), (20, "repeated_id"), (30, "null_id")],
    )
    cleaned_twice = clean_sources(spark, cleaned, output_dir)
    for table in REVENUE_TABLES:
        assert_rows_equal(cleaned_twice.table(table), cleaned.table(table))
        assert read_published(spark, output_dir, f"quarantine/{table}").isEmpty()
