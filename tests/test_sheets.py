"""Compare the sheet reports with a pure-Python reference on sample and edge-case sheets."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runrate.functions.names import slugify, unique_column_names
from runrate.operators.sheets import NoDataError
from runrate.plans import sheets, sheets_sql
from tests import spreadsheets as plain
from tests.support import assert_matches_sql, assert_rows_equal, read_rows, write_tables


def number(text: str) -> tuple[str, str]:
    return "number", text


ERROR, BLANK = ("error", "#N/A"), ("blank", None)

BAD_DATES = [
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05 10:00",
    "13/01/2024",
    "0000-01-01",
    number("45000"),
]

EDGE_CASE_SHEETS = {
    "Subscriptions": [
        ["Price (MRR)", "price-mrr", "Subscription ID", None, "End\xa0Date", "Plan"],
        [
            number("1.005"),
            number("2"),
            number("7E3"),
            "x",
            "02/29/2024",
            number("30.0"),
        ],
        [BLANK, ERROR, ""],
        [
            number("-2.675"),
            None,
            number("9223372036854775807"),
            None,
            "2024-03-01T23:59:59",
        ],
        [
            "12",
            None,
            number("9223372036854775808"),
            None,
            ("date", "2024-03-01 08:00:00"),
        ],
        [number("5E+20"), None, number("1.5")],
        [None, None, None, " "],
        [ERROR],
    ],
    " SUBSCRIPTIONS!": [[], ["no header at all"]],
    "subscriptions": [["only", "a header"]],
    "Order": [
        ["a", "a", None, "A", "%%", "%%", "a 2", "ﬁnal m²", ERROR],
        [*[None] * 10, "007"],
    ],
    "2025 Plan": [
        ["Date"] * len(BAD_DATES),
        ["2024-01-05"] * len(BAD_DATES),
        BAD_DATES,
    ],
    "売上": [
        ["Bandwidth", "Ok"],
        [number("30.0"), ("boolean", "true")],
        [number("-9E18")],
    ],
    "Ads Daily": [["Spend"], [number("1E-30")]],
    "ads daily": [["Spend"], [number("1")], ["n/a"]],
    "Errors": [["x"], [ERROR]],
    "Untouched": [],
}


@pytest.fixture(scope="module")
def folder(sample_tables, tmp_path_factory) -> str:
    sheet_rows = [
        (sheet_no, 1, sheet_no, name)
        for sheet_no, name in enumerate(EDGE_CASE_SHEETS, start=1)
    ]
    cells = [
        (sheet_id, row_no, col_no, *(("text", cell) if isinstance(cell, str) else cell))
        for sheet_id, rows in enumerate(
            [*EDGE_CASE_SHEETS.values(), [["of no"], ["known sheet"]]], 1
        )
        for row_no, row in enumerate(rows, 1)
        for col_no, cell in enumerate(row, 1)
        if cell is not None
    ]
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        sheets=sheet_rows + read_rows(sample_tables, "sheets"),
        sheet_cells=cells + read_rows(sample_tables, "sheet_cells"),
    )


class SheetValues:
    """Headers and data cells of one sheet, keyed by column number."""

    def __init__(self) -> None:
        self.headers: dict[int, str] = {}
        self.columns: dict[int, dict[int, tuple[str, str]]] = {}


@pytest.fixture(scope="module")
def grids(folder) -> dict[int, SheetValues]:
    values_by_sheet = defaultdict(SheetValues)
    for sheet_id, row_no, col_no, cell_type, value in read_rows(folder, "sheet_cells"):
        if cell_type in ("error", "blank") or not value:
            continue
        if row_no == 1:
            values_by_sheet[sheet_id].headers[col_no] = value
        else:
            values_by_sheet[sheet_id].columns.setdefault(col_no, {})[row_no] = (
                cell_type,
                value,
            )
    return dict(values_by_sheet)


@pytest.fixture(scope="module")
def tabs_with_data(folder, grids) -> list[tuple]:
    return [
        tab
        for tab in read_rows(folder, "sheets")
        if tab[0] in grids and grids[tab[0]].columns
    ]


def test_slugify():
    names = ["Prévisions Été", "Price / MRR", "ﬁnal m²", "__x__", "売上"]
    assert list(map(slugify, names)) == [
        "previsions_ete",
        "price_mrr",
        "final_m2",
        "x",
        "",
    ]


def test_column_names():
    assert unique_column_names(["a", "a", None, "A", "%%"]) == [
        "a",
        "a_1",
        "unnamed_2",
        "a_2",
        "col_5",
    ]


@given(
    st.lists(
        st.sampled_from(["a", "A", "a 2", "a_1", "a.1", "a_2_2", "%", "col 2", None])
    )
)
def test_column_names_are_unique_and_use_first_available_suffix(headers):
    names = unique_column_names(headers)
    assert len(set(names)) == len(headers)
    assert names == plain.column_names(headers)


def test_nonempty_sheets(spark, folder):
    assert_matches_sql(
        sheets.nonempty_sheets(spark, folder), folder, sheets_sql.NONEMPTY_SHEETS
    )


def test_raises_when_no_sheet_has_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, sheets=[(1, 1, 1, "A")], sheet_cells=[(1, 1, 1, "text", "id")]
    )
    with pytest.raises(NoDataError):
        sheets.nonempty_sheets(spark, folder)


def test_infer_types(spark, folder):
    assert_matches_sql(
        sheets.infer_types(spark, folder), folder, sheets_sql.INFER_TYPES
    )


def test_route_sheets(spark, folder, tabs_with_data):
    sheets_by_target = defaultdict(dict)
    for sheet_id, workbook_id, sheet_no, name in tabs_with_data:
        table = "ad_spend" if name == "Ads Daily" else plain.table_name(name)
        sheets_by_target[workbook_id, table][sheet_id] = sheet_no
    expected = [
        (sheet_id, workbook_id, table, sheet_no == max(sheet_numbers.values()))
        for (workbook_id, table), sheet_numbers in sheets_by_target.items()
        for sheet_id, sheet_no in sheet_numbers.items()
    ]
    assert_rows_equal(sheets.route_sheets(spark, folder), expected)


def test_normalize_columns(spark, folder, grids):
    expected = []
    for sheet_id, grid in grids.items():
        col_numbers = range(1, max([*grid.headers, *grid.columns]) + 1)
        headers = [grid.headers.get(col_no) for col_no in col_numbers]
        expected += [
            (sheet_id, *row)
            for row in zip(col_numbers, headers, plain.column_names(headers))
        ]
    assert_rows_equal(sheets.normalize_columns(spark, folder), expected)


def test_coerce_temporal(spark, folder, grids, any_size):
    expected = []
    for sheet_id, grid in grids.items():
        for col_no, cells in grid.columns.items():
            name = plain.slug(grid.headers.get(col_no, ""))
            if "date" in name or "dt" in name or "time" in name:
                parsed = {
                    row_no: plain.parse_timestamp(*cell)
                    for row_no, cell in cells.items()
                }
                all_parsed = all(parsed.values())
                expected += [
                    (
                        sheet_id,
                        row_no,
                        col_no,
                        value,
                        all_parsed,
                        parsed[row_no] if all_parsed else None,
                    )
                    for row_no, (_, value) in cells.items()
                ]
    assert_rows_equal(sheets.coerce_temporal(spark, folder), expected)


def test_stack_sheets(spark, folder, grids, tabs_with_data, any_size):
    parsers = {
        "subscription_id": plain.whole,
        "customer_id": plain.whole,
        "plan": plain.text,
        "start_date": plain.day,
        "end_date": plain.day,
        "price_mrr": plain.cents,
    }
    expected = []
    for sheet_id in [
        tab[0] for tab in tabs_with_data if plain.slug(tab[3]) == "subscriptions"
    ]:
        grid = grids[sheet_id]
        first_col_by_name = {
            plain.slug(grid.headers[col_no]): col_no
            for col_no in sorted(grid.headers, reverse=True)
        }
        for row_no in set().union(*grid.columns.values()):
            cells = [
                grid.columns.get(first_col_by_name.get(name), {}).get(row_no)
                for name in parsers
            ]
            values = [
                cell and parse(*cell) for cell, parse in zip(cells, parsers.values())
            ]
            expected.append((sheet_id, row_no, *values))
    assert_rows_equal(sheets.stack_sheets(spark, folder), expected)


def test_schema_drift(spark, folder, grids, tabs_with_data):
    sheet_counts = Counter(plain.slug(tab[3]) for tab in tabs_with_data)
    occurrences_by_column = defaultdict(list)
    cell_types = defaultdict(set)
    for sheet_id, _, _, name in tabs_with_data:
        for col_no, header in grids[sheet_id].headers.items():
            key = plain.slug(name), plain.slug(header)
            occurrences_by_column[key].append((sheet_id, header, col_no))
            cell_types[key] |= {
                cell_type
                for cell_type, _ in grids[sheet_id].columns.get(col_no, {}).values()
            }
    expected = []
    for key, occurrences in occurrences_by_column.items():
        distinct_counts = [len(set(values)) for values in zip(*occurrences)]
        expected.append(
            (
                *key,
                sheet_counts[key[0]],
                *distinct_counts,
                ",".join(sorted(cell_types[key])),
            )
        )
    assert_rows_equal(sheets.schema_drift(spark, folder), expected)
