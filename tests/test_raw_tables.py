from datetime import datetime

import pytest

from runrate.jobs.raw_tables import ROW_NO, UPLOAD_LOG, WORKBOOK_ID, RawTables
from runrate.operators.sheets import NoDataError
from runrate.plans import streams
from runrate.sources import catalog
from tests.spreadsheets import uploads, xlsx
from tests.support import (
    Stopped,
    assert_rows_equal,
    append_stream_file,
    create_dataframe,
    stopped_at,
)


@pytest.fixture
def tables(spark, schema) -> RawTables:
    return RawTables(spark, schema)


def files(spark, *workbooks: dict, first_id: int = 1):
    return create_dataframe(
        spark, "workbooks", uploads(*map(xlsx, workbooks), first_id=first_id)
    )


def test_unions_sheets_by_column_name_and_infers_types_from_all_values(spark, tables):
    workbook_1 = {
        "Order!": [["id"], [99]],
        "Order": [
            ["ID", "Due Date", "Width", "Code"],
            [1, "01/31/2024", 10, "007"],
            [],
            [1],
        ],
        "ORDER": [["header only"]],
    }
    workbook_2 = {
        "Sales": [
            ["width", "Paid", "due-date", "id"],
            [2.5, True, datetime(2024, 2, 1), 2],
        ]
    }
    workbooks_df = files(spark, workbook_1, workbook_2)

    for _ in range(2):
        report = tables.replace(workbooks_df, overrides={"Sales": "order_t"})

    orders_df = tables.contents("order_t").select(
        "id", "due_date", "width", "code", "paid"
    )
    assert (report.written, report.failed) == (["order_t"], {})
    assert [dtype for _, dtype in orders_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "double",
        "string",
        "boolean",
    ]
    assert_rows_equal(
        orders_df,
        [
            (1, "2024-01-31 00:00:00", 10, "007", None),
            (None, None, None, None, None),
            (1, None, None, None, None),
            (2, "2024-02-01 00:00:00", 2.5, None, True),
        ],
    )


def test_replace_raises_when_files_have_no_data(spark, tables):
    with pytest.raises(NoDataError):
        tables.replace(files(spark, {"Template": [["id"]]}))


def test_table_failure_is_isolated_and_backfilled_on_rerun(spark, tables):
    workbooks_df = files(spark, {"A": [["x"], [1]], "B": [["x"], [2]]})
    with stopped_at(
        catalog, "register_table", lambda _, name, staged: name.endswith(".a")
    ):
        report = tables.replace(workbooks_df)
    assert (report.written, list(report.failed)) == (["b"], ["a"])
    assert_rows_equal(
        tables.problems().select("problem", "name"), [("failed_table", "a")]
    )

    assert not tables.append(workbooks_df).failed

    assert_rows_equal(tables.contents("a").union(tables.contents("b")), [(1,), (2,)])
    assert_rows_equal(
        tables.upload_log().select("workbook_id", "status"), [(1, "loaded")]
    )


def test_appending_adds_columns_and_widens_types_without_losing_values(spark, tables):
    int_above_double_precision = 2**53 + 1
    header = ["amount", "big", "code", "flag"]
    tables.append(
        files(
            spark,
            {
                "T": [header, [1, int_above_double_precision, 7, True]],
                "U": [["x"], [1]],
            },
        )
    )
    new_workbook = {
        "T": [[*header, "note"], [1.5, 0.5, "A7", None, "new"]],
        "U": [["y"], ["new"]],
    }
    tables.append(files(spark, new_workbook, first_id=2))

    assert_rows_equal(
        tables.contents("t"),
        [
            (1.0, str(int_above_double_precision), "7", True, None),
            (1.5, "0.5", "A7", None, "new"),
        ],
    )
    assert_rows_equal(tables.contents("u"), [(1, None), (None, "new")])


def test_append_is_idempotent_after_failure_before_log_write(spark, tables):
    workbook = {"T": [["x"], [1], [1]]}
    with stopped_at(
        catalog, "stage_table", lambda _, name, *args: name.endswith(UPLOAD_LOG)
    ):
        with pytest.raises(Stopped):
            tables.append(files(spark, workbook))

    tables.append(files(spark, workbook, workbook))

    assert tables.append(files(spark, workbook, workbook)).written == []
    assert_rows_equal(
        tables.table("t").select(WORKBOOK_ID, ROW_NO), [(1, 2), (1, 3), (2, 2), (2, 3)]
    )


def test_changed_file_is_reported_unless_previous_version_had_no_rows(spark, tables):
    tables.append(files(spark, {"T": [["x"], [1]]}, {"T": [["x"]]}))
    assert tables.problems() is None

    tables.append(files(spark, {"T": [["x"], [10]]}, {"T": [["x"], [20]]}))

    assert_rows_equal(tables.contents("t"), [(1,), (20,)])
    assert_rows_equal(
        tables.problems().select("problem", "name"), [("changed_file", "file_1.xlsx")]
    )


def test_stream_logs_every_upload_and_resumes_interrupted_batch(
    spark, tmp_path, schema
):
    workbook = xlsx({"T": [["x"], [1], [], [2]]})
    target = str(tmp_path / "job")
    # The second file is deliberately not a valid workbook.
    folder = append_stream_file(
        tmp_path, "workbooks", uploads(workbook, b"a,b", xlsx({"T": [["x"]]}))
    )
    streams.stream_workbook_load(spark, folder, target, schema)
    append_stream_file(
        tmp_path, "workbooks", uploads(workbook, first_id=4), days_old=365
    )
    with stopped_at(
        catalog, "add_partition", lambda _, name, *args: name.endswith(UPLOAD_LOG)
    ):
        with pytest.raises(Exception, match="stopped at"):
            streams.stream_workbook_load(spark, folder, target, schema)

    log_df = streams.stream_workbook_load(spark, folder, target, schema)

    assert_rows_equal(
        log_df.drop("file_name"),
        [
            (1, "loaded", 1, 3),
            (2, "unreadable", 0, 0),
            (3, "empty", 0, 0),
            (4, "loaded", 1, 3),
        ],
    )
    assert_rows_equal(spark.table(f"{schema}.t").select("x"), [(1,), (None,), (2,)] * 2)
