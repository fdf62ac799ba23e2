import io
import zipfile
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runrate import Sources
from runrate.sources import workbooks
from runrate.sources.workbooks import DecodedWorkbooks, read_workbook_folder
from runrate.sources.xlsx import Workbook, is_date_format
from tests.spreadsheets import uploads, xlsx
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    written_frames,
)


def read_cell_values(cells_xml: str, **options) -> list[tuple[str, str]]:
    content = xlsx({"Sheet": f"<row>{cells_xml}</row>"}, **options)
    return [cell[4:] for cell in Workbook(content).cells()]


def test_strings_preserve_whitespace_and_concatenate_rich_text_runs():
    shared_strings = (
        '<si><t xml:space="preserve"> padded </t></si>'
        "<si><r><rPr><b/></rPr><t>bold</t></r><r><t> plain</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c t="inlineStr"><is><t>a_x000D_b _x005F_x000D_</t></is></c>'
    )
    texts = [value for _, value in read_cell_values(cells, shared=shared_strings)]
    assert texts == [" padded ", "bold plain", "a\rb _x000D_"]


def test_formula_cells_return_cached_values():
    cells = '<c><f>1+2</f><v>3</v></c><c t="str"><f>A1</f><v>007</v></c><c t="b"><v>0</v></c>'
    assert read_cell_values(cells) == [
        ("number", "3"),
        ("text", "007"),
        ("boolean", "false"),
    ]


def test_skips_error_empty_and_style_only_cells():
    cells = '<c t="e"><v>#N/A</v></c><c t="s"><v>0</v></c><c s="1"/><c><f>A1</f></c>'
    assert read_cell_values(cells, shared="<si><t/></si>") == []


def test_infers_date_type_from_number_format():
    cells = "".join(f'<c s="{style}"><v>45000.5</v></c>' for style in range(4))
    number_cell = ("number", "45000.5")
    date_cell = ("date", "2023-03-15 12:00:00")
    assert read_cell_values(cells) == [number_cell, date_cell, date_cell, number_cell]


def test_dates_use_workbook_date_system_and_round_to_nearest_second():
    assert read_cell_values('<c s="1"><v>0.999999</v></c>', date1904=True) == [
        ("date", "1904-01-02 00:00:00")
    ]
    assert read_cell_values(
        '<c t="d"><v>2024-02-29T10:00:00.6</v></c><c s="1"><v>1E+20</v></c>'
    ) == [
        ("date", "2024-02-29 10:00:01"),
        ("number", "1E+20"),
    ]


@pytest.mark.parametrize(
    "code", ["d-mmm-yy", "[h]:mm", "[$-409]YYYY", '"on "dd', "[ss]"]
)
def test_date_formats(code):
    assert is_date_format(code)


@pytest.mark.parametrize(
    "code", ["General", "0.00E+00", '0 "days"', "[Red]0", r"0\m", "0_s"]
)
def test_number_formats(code):
    assert not is_date_format(code)


def test_preserves_cell_coordinates_and_sheet_order():
    sparse_rows = '<row r="7"><c r="AB7"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    cells = Workbook(xlsx({"Empty": [], "Q&A": sparse_rows})).cells()
    assert [cell[:4] for cell in cells] == [
        (2, "Q&A", 7, 28),
        (2, "Q&A", 7, 29),
        (2, "Q&A", 8, 1),
    ]


@pytest.mark.parametrize(
    "rows",
    ['<row r="2"/><row r="2"/>', '<row r="2000000000"/>', '<row><c r="ZZZZ1"/></row>'],
)
def test_rejects_duplicate_or_out_of_range_coordinates(rows):
    with pytest.raises(ValueError, match="repeated or off the grid"):
        list(Workbook(xlsx({"Sheet": rows})).cells())


CELL_VALUES = st.one_of(
    st.text(
        st.characters(categories=["L", "N", "P", "Zs"], exclude_characters="_"),
        min_size=1,
    ),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)).map(
        lambda ts: ts.replace(microsecond=0)
    ),
)


@given(st.lists(st.lists(CELL_VALUES | st.none(), max_size=5), max_size=5))
def test_cell_values_round_trip(rows):
    actual = {cell[2:4]: cell[5] for cell in Workbook(xlsx({"Sheet": rows})).cells()}
    assert actual == {
        (row_no, col_no): str(value)
        for row_no, row in enumerate(rows, 1)
        for col_no, value in enumerate(row, 1)
        if value is not None
    }


def test_reads_folder_as_workbooks_dataframe(spark, tmp_path):
    (tmp_path / "office 1").mkdir()
    (tmp_path / "office 1" / "Clôture 100%.XLSX").write_bytes(
        xlsx({"Data": [["id"], [1]]})
    )
    (tmp_path / "no bytes.xlsx").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not a spreadsheet")

    decoded = DecodedWorkbooks.of(read_workbook_folder(spark, str(tmp_path)))

    assert_rows_equal(decoded.cells.select("cell_value"), [("id",), ("1",)])
    assert_rows_equal(
        decoded.unreadable.select("file_name"), [(f"file:{tmp_path}/no bytes.xlsx",)]
    )


def test_decodes_large_input_without_shuffle(spark, sample_tables, as_if_huge):
    with written_frames() as written_dfs:
        DecodedWorkbooks.of(Sources.at(spark, sample_tables).workbooks)
    assert "MapInArrow" in get_physical_plan(written_dfs[0])
    assert "Exchange" not in get_physical_plan(written_dfs[0])


def test_excludes_already_emitted_batches_when_decoding_fails(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "CELLS_PER_BATCH", 2)
    # Synthetic workbook with intentionally malformed XML in its second sheet.
    corrupt_file = xlsx({"Fine": [[1, 2, 3, 4]], "Torn": "<row>"})
    decoded = DecodedWorkbooks.of(
        create_dataframe(spark, "workbooks", uploads(corrupt_file))
    )
    assert decoded.records.where("kind = 'number'").count() == 4
    assert decoded.cells.isEmpty()


def test_rejects_workbook_part_exceeding_size_limit(monkeypatch):
    monkeypatch.setattr("runrate.sources.xlsx.MAX_HELD_PART_BYTES", 10)
    with pytest.raises(ValueError, match="unpacks to more than"):
        Workbook(xlsx({"Sheet": [[1]]}))
