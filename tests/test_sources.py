from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from runrate import RevenueModel, Sources
from runrate.plans import accounts
from runrate.sources import catalog, files
from runrate.sources.releases import (
    PartedTable,
    new_release,
    publish,
    read_published,
    list_superseded_releases,
)
from runrate.sources.schemas import SchemaError, conform_to_schema
from runrate.sources.scratch import materialize, materialize_with_cleanup, scratch_scope
from tests import small_business
from tests.support import Stopped, assert_rows_equal, create_dataframe, write_tables


@pytest.fixture
def customers(spark):
    return create_dataframe(spark, "customers", small_business.CUSTOMERS)


def test_missing_column_error_names_table_and_column(customers):
    with pytest.raises(SchemaError, match="customers lacks column cac"):
        conform_to_schema(customers.drop("cac"), "customers")


@pytest.mark.parametrize("column", ["signup_date", "cac"])
def test_incompatible_type_error_names_table_and_column(customers, column):
    with pytest.raises(SchemaError, match=f"{column} of table customers is string"):
        conform_to_schema(
            customers.withColumn(column, col(column).cast("string")), "customers"
        )


def test_compatible_types_are_cast_and_extra_columns_dropped(customers):
    raw_df = customers.selectExpr(
        "1 AS extra",
        "cac::double AS CAC",
        "customer_id::int",
        "signup_date::timestamp_ntz",
        "segment",
        "acquisition_channel",
    )
    assert conform_to_schema(raw_df, "customers").dtypes == customers.dtypes
    assert_rows_equal(conform_to_schema(raw_df, "customers"), customers)


def test_supports_string_customer_ids(spark):
    string_id_tables = {
        name: create_dataframe(spark, name, rows).withColumn(
            "customer_id", expr("'C-' || customer_id")
        )
        for name, rows in small_business.TABLES.items()
    }
    kpi_df = RevenueModel(
        Sources.of(**string_id_tables), small_business.ASSUMPTIONS
    ).kpi()
    assert_rows_equal(
        kpi_df.where("month_start = '2024-01-01'").select("arr", "arpu"), [(6000, 250)]
    )


def test_customers_without_an_id_are_quarantined(spark, tmp_path):
    folder = write_tables(
        tmp_path / "raw", customers=[(1, None, "SMB"), (None, None, "lost")]
    )
    accounts.dedupe_customers(spark, folder, str(tmp_path))
    assert_rows_equal(
        read_published(spark, str(tmp_path), "customers").select("segment"), [("SMB",)]
    )
    assert_rows_equal(
        read_published(spark, str(tmp_path), "quarantine").select("segment"),
        [("lost",)],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []
    result_df = materialize_with_cleanup(
        spark,
        lambda: intermediates.append(materialize(spark.range(3))) or intermediates[0],
    )
    assert result_df.count() == 3
    assert not any(files.exists(spark, path) for path in intermediates[0].inputFiles())


def test_release_is_visible_only_when_complete(spark, tmp_path):
    root = str(tmp_path)
    publish(root, numbers=spark.range(1))
    with pytest.raises(Stopped), new_release(spark, root) as folder:
        spark.range(2).write.parquet(f"{folder}/numbers")
        raise Stopped
    assert read_published(spark, root, "numbers").count() == 1
    assert list_superseded_releases(spark, root) == []

    publish(root, numbers=spark.range(3))

    assert read_published(spark, root, "numbers").count() == 3
    assert len(list_superseded_releases(spark, root)) == 2


def test_partitioned_table_overwrites_and_drops_individual_partitions(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path))
    partition_expr = expr("id div 10")
    table.commit(spark.range(0, 30, 10), partition_expr, notes={"step": 1})
    snapshot_df = table.read()
    table.commit(spark.range(11, 12), partition_expr)
    table.commit(spark.range(12, 13), partition_expr, replacing=[2])

    assert_rows_equal(table.read(), [(0,), (12,)])
    assert_rows_equal(table.read([2]), [])
    assert_rows_equal(snapshot_df, [(0,), (10,), (20,)])
    assert table.manifest().notes == {"step": 1}
    assert [
        Path(path).name for path in list_superseded_releases(spark, table.root)
    ] == ["release-000002"]


def test_table_replacement_recovers_from_interrupted_final_step(spark, schema):
    catalog.create_schema(spark, schema)
    catalog.replace_table(spark, f"{schema}.numbers__next", spark.range(2))
    assert catalog.table_exists(spark, f"{schema}.numbers")
    assert spark.table(f"{schema}.numbers").count() == 2


def test_replaced_table_stays_readable_until_its_folder_is_deleted(
    spark, schema, tmp_path
):
    catalog.create_schema(spark, schema, str(tmp_path / "it's home"))
    catalog.replace_table(spark, f"{schema}.numbers", spark.range(1))
    snapshot_df = spark.table(f"{schema}.numbers")
    catalog.replace_table(spark, f"{schema}.numbers", snapshot_df.union(snapshot_df))

    assert (snapshot_df.count(), spark.table(f"{schema}.numbers").count()) == (1, 2)
    (superseded_folder,) = catalog.list_superseded_folders(spark, schema)
    assert spark.read.parquet(superseded_folder).count() == 1


def test_replacing_managed_table_keeps_backup_table(spark, schema):
    catalog.create_schema(spark, schema)
    spark.range(3).write.saveAsTable(f"{schema}.numbers")
    catalog.replace_table(spark, f"{schema}.numbers", spark.range(1))
    tables = catalog.table_names(spark, schema)
    assert [spark.table(f"{schema}.{table}").count() for table in tables] == [1, 3]
