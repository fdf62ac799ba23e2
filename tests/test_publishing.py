import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from runrate import RevenueModel, Sources
from runrate.jobs import marts, views
from runrate.plans import (
    economics_sql,
    publishing,
    publishing_sql,
    retention_sql,
    revenue_sql,
)
from runrate.sources import catalog
from runrate.sources.releases import published_path
from runrate.sources.scratch import unique_name
from runrate.sources.sizing import ROWS_PER_TASK_SETTING
from tests import small_business
from tests.messy_business import HOT_CUSTOMER
from tests.small_business import ASSUMPTIONS, JUN
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    settings,
    tuples,
)

SQL = {
    "ASSUMPTIONS": "SELECT 0.8::DOUBLE AS gross_margin",
    **vars(revenue_sql),
    **vars(retention_sql),
    **vars(economics_sql),
}


@pytest.fixture(scope="module")
def live_schema(spark, messy_tables) -> str:
    schema = unique_name("live")
    df = publishing.install_views(spark, messy_tables, schema=schema)
    assert_matches_sql(df, messy_tables, publishing_sql.INSTALL_VIEWS)
    return schema


def test_publish_aborts_on_table_failure_and_completes_on_rerun(
    spark, messy_tables, schema
):
    failing_marts = {
        "mrr_extension": lambda _: spark.range(1).selectExpr("assert_true(id > 0)::int")
    }
    with mock.patch.dict(marts.MARTS, failing_marts):
        with pytest.raises(marts.PublishError, match=f"{schema}.mrr_extension"):
            publishing.publish_marts(spark, messy_tables, schema=schema)
    assert catalog.table_names(spark, schema) == ["assumptions", "date_spine"]

    summary_df = publishing.publish_marts(spark, messy_tables, schema=schema)

    assert_matches_sql(summary_df, messy_tables, publishing_sql.PUBLISH_MARTS)
    assert catalog.table_names(spark, schema) == sorted(marts.MARTS)
    for table in marts.MARTS:
        mart_df = spark.table(f"{schema}.{table}")
        if partition_col := marts.PARTITION_COLUMNS.get(table):
            mart_df = mart_df.select(
                partition_col, *mart_df.drop(partition_col).columns
            )
        assert_matches_sql(mart_df, messy_tables, SQL[table.upper()])
    january_df = spark.table(f"{schema}.mrr_extension").where(
        "month_start = '2024-01-01'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_start#\d+ = 2024-01-01",
        get_physical_plan(january_df),
    )


def test_mrr_extension_write_limits_rows_per_task(spark, schema):
    subscriptions = [
        (n if n % 2 else None, n, "team", "2021-07-01", None, 1) for n in range(200)
    ]
    sources = Sources.of(
        customers=create_dataframe(spark, "customers", []),
        subscriptions=create_dataframe(spark, "subscriptions", subscriptions),
        mrr_events=create_dataframe(spark, "mrr_events", []),
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "600"}):
        mart_df = marts.publish_marts(spark, sources, schema, ASSUMPTIONS)[
            "mrr_extension"
        ]
    file_names = tuples(mart_df.select("_metadata.file_name"))
    rows_by_task = Counter(name.split("-")[1] for (name,) in file_names)
    assert rows_by_task.total() == 200 * 36
    assert max(rows_by_task.values()) <= 2 * 600


def test_segments_and_channels_computed_jointly_count_each_account_once(spark):
    dimensions = [
        ("SMB", "paid"),
        ("SMB", "paid"),
        ("SMB", None),
        (None, "paid"),
        (None, None),
    ]
    customers = [(1, "2024-01-05", *pair, 10) for pair in dimensions]
    subscriptions = [
        (7, customer_id, "team", "2024-03-01", None, 5) for customer_id in (1, 2, None)
    ]
    sources = Sources.of(
        customers=create_dataframe(spark, "customers", customers),
        subscriptions=create_dataframe(spark, "subscriptions", subscriptions),
    )
    model = RevenueModel(sources, ASSUMPTIONS)
    assert_rows_equal(model.segment_kpi(jointly=True), model.segment_kpi())
    assert_rows_equal(model.channel_kpi(jointly=True), model.channel_kpi())


def test_export_replaces_previous_export_and_sorts_by_month(
    spark, small_tables, messy_tables, tmp_path
):
    target = str(tmp_path)
    small_sources = Sources.at(spark, small_tables)
    csv_export = marts.export_dashboard(
        spark, small_sources, target, ASSUMPTIONS, "csv"
    )
    april_df = csv_export["kpi_health"].where("month_start = '2024-04-01'")
    assert_rows_equal(april_df.select("arr", "nrr_ok"), [(None, None)])

    summary_df = publishing.export_dashboard(spark, messy_tables, target=target)

    assert_matches_sql(summary_df, messy_tables, publishing_sql.EXPORT_DASHBOARD)
    for panel in marts.PANELS:
        folder = published_path(spark, target, panel)
        assert_matches_sql(spark.read.parquet(folder), messy_tables, SQL[panel.upper()])
        (parquet_file,) = Path(folder).glob("*.parquet")
        months = pq.read_table(parquet_file)["month_start"].to_pylist()
        assert months == sorted(months)


@pytest.mark.parametrize("view", marts.MARTS)
def test_view_matches_report_sql(spark, messy_tables, live_schema, view):
    df = spark.sql(f"SELECT * FROM {live_schema}.{view}")
    assert_matches_sql(df, messy_tables, SQL[view.upper()])
    if view != "mrr_extension":
        sort_keys = [
            [(value is None, value) for value in row[:2]] for row in tuples(df)
        ]
        assert sort_keys == sorted(sort_keys)


def test_mrr_extension_view_spreads_hot_key_across_partitions(
    spark, messy_tables, schema, as_if_huge
):
    publishing.install_views(spark, messy_tables, schema=schema)
    df = spark.table(f"{schema}.mrr_extension")
    assert_matches_sql(df, messy_tables, revenue_sql.MRR_EXTENSION)
    rows = tuples(df.selectExpr("customer_id", "spark_partition_id()"))
    assert (
        len(
            {
                partition_id
                for customer_id, partition_id in rows
                if customer_id == HOT_CUSTOMER
            }
        )
        > 2
    )


def test_only_last_query_is_checkpointed_and_survives_view_drop(spark, schema):
    catalog.create_schema(spark, schema)
    scripts = {
        "1.sql": "CREATE VIEW numbers AS SELECT * FROM range(3); SELECT * FROM numbers",
        "2.sql": "-- the answer\nSELECT sum(id) FROM numbers; DROP VIEW numbers",
    }
    with mock.patch.object(
        views, "checkpoint", wraps=views.checkpoint
    ) as checkpoint_spy:
        assert_rows_equal(views.run_sql_files(spark, scripts, schema), [(3,)])
    assert checkpoint_spy.call_count == 1


def test_views_can_be_reinstalled_and_reflect_reloaded_table(spark, schema):
    catalog.create_schema(spark, schema)
    for name, rows in small_business.TABLES.items():
        create_dataframe(spark, name, rows).write.saveAsTable(
            f"{schema}.{name.removeprefix('mrr_')}"
        )
    views.install_views(spark, schema, schema, follow_clock=True)
    assert spark.table(f"{schema}.date_spine").count() > 6
    views.install_views(spark, schema, schema, ASSUMPTIONS)
    assert spark.table(f"{schema}.mrr").count() == 5

    reloaded_df = create_dataframe(
        spark, "subscriptions", [(1, 1, "pro", JUN, None, 7)]
    )
    catalog.replace_table(spark, f"{schema}.subscriptions", reloaded_df)

    assert_rows_equal(spark.table(f"{schema}.mrr"), [(JUN, 7)])


def test_sql_files_run_in_name_order_until_one_fails(spark, schema, tmp_path):
    catalog.create_schema(spark, schema)
    scripts = {
        "3_never.sql": "CREATE VIEW third AS SELECT 3",
        "2_fails_when_run.sql": "SELECT assert_true(id > 0) FROM second",
        "1_two_views.sql": "CREATE VIEW first AS SELECT id FROM range(1); "
        "CREATE VIEW second AS SELECT id FROM first;",
        "0_notes.txt": "not SQL",
    }
    for name, script in scripts.items():
        (tmp_path / name).write_text(script)

    with pytest.raises(views.SqlFileError, match="2_fails_when_run.sql"):
        views.run_sql_files(spark, views.read_sql_files(spark, str(tmp_path)), schema)

    assert catalog.table_names(spark, schema) == ["first", "second"]
    assert spark.catalog.currentDatabase() == "default"


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "-- it's; fine\nSELECT ';', `a;b` /* ; */;\nSELECT 'it\\'s;'; -- done;"
    assert views.split_statements(script) == [
        "-- it's; fine\nSELECT ';', `a;b` /* ; */",
        "SELECT 'it\\'s;'",
    ]
