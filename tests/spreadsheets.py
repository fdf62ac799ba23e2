"""XLSX test file builders and a pure-Python reference implementation of the loading rules."""

import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import count
from xml.sax.saxutils import escape, quoteattr

from runrate.sources.xlsx import Workbook

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 1 is a built-in date format, 2 a custom date format and 3 a number format with quoted text.
STYLES = f"""<styleSheet xmlns="{SPREADSHEET_NS}">
<numFmts>
  <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
  <numFmt numFmtId="165" formatCode="0.00 &quot;usd&quot;"/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def _links(*targets: tuple[str, str]) -> str:
    relationships = [
        f'<Relationship Id="r{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in enumerate(targets)
    ]
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def _cell_xml(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
    if isinstance(value, datetime):
        serial_date = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return f'<c r="{address}" s="1"><v>{serial_date}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _rows(rows: Iterable[Sequence]) -> str:
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            _cell_xml(f"{chr(65 + i)}{row_no}", value) for i, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )


def xlsx(
    sheets: dict[str, list | str], shared: str = "", date1904: bool = False
) -> bytes:
    """Build an XLSX file from row lists or row XML, numbering sheet parts in reverse tab order."""
    parts = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    tabs = "".join(
        f'<sheet name={quoteattr(tab)} r:id="r{i}"/>' for i, tab in enumerate(sheets)
    )
    members = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{date1904:d}"/><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            *[("worksheet", part) for part in parts],
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": STYLES,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for part, rows in zip(parts, sheets.values()):
        data = (
            f"<sheetData>{rows if isinstance(rows, str) else _rows(rows)}</sheetData>"
        )
        members[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{data}</worksheet>'
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return content.getvalue()


def uploads(*files: bytes, first_id: int = 1) -> list[tuple]:
    """Build one workbooks table row per file."""
    return [
        (file_id, f"file_{file_id}.xlsx", "2025-04-01", content)
        for file_id, content in enumerate(files, start=first_id)
    ]


def slug(text: str) -> str:
    unaccented = "".join(
        c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)
    )
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_")


def table_name(sheet_name: str) -> str:
    name = slug(sheet_name) or "t_sheet"
    if name in "user order select table group where".split():
        return f"{name}_t"
    return f"t_{name}" if name[0].isdigit() else name


def column_names(headers: Sequence[str | None]) -> list[str]:
    labels = [
        f"Unnamed: {i}" if header is None else header
        for i, header in enumerate(headers)
    ]
    names = []
    for i, label in enumerate(labels):
        n_duplicates = labels[:i].count(label)
        stem = (
            slug(f"{label}.{n_duplicates}" if n_duplicates else label) or f"col_{i + 1}"
        )
        candidates = (
            stem if suffix == 1 else f"{stem}_{suffix}" for suffix in count(1)
        )
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names


def parse_timestamp(kind: str, text: str) -> datetime | None:
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y"):
        try:
            parsed = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if kind in ("date", "text") and parsed.strftime(fmt) == text:
            return parsed
    return None


def day(kind: str, text: str):
    parsed = parse_timestamp(kind, text)
    return parsed and parsed.date()


def whole(kind: str, text: str) -> int | None:
    if kind != "number" or Decimal(text) != int(Decimal(text)):
        return None
    return int(Decimal(text)) if -(2**63) <= Decimal(text) < 2**63 else None


def cents(kind: str, text: str) -> Decimal | None:
    if kind != "number":
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=38))


def text(kind: str, value: str) -> str:
    return value


def load_sheet_rows(
    content: bytes,
) -> dict[str, list[dict[str, tuple[str, str]]]] | None:
    """Return each table's rows as {column: (kind, text)}, or None if the file is unreadable."""
    try:
        cells = list(Workbook(content).cells())
    except zipfile.BadZipFile:
        return None
    grids = defaultdict(dict)
    for sheet_no, sheet_name, row_no, col_no, *cell in cells:
        grids[sheet_no, sheet_name][row_no, col_no] = tuple(cell)
    tables = {}
    for (_, sheet_name), grid in sorted(grids.items()):
        n_rows, n_cols = map(max, zip(*grid))
        names = column_names(
            [grid.get((1, col + 1), (None, None))[1] for col in range(n_cols)]
        )
        if n_rows > 1:
            tables[table_name(sheet_name)] = [
                {
                    name: grid[row, col]
                    for col, name in enumerate(names, 1)
                    if (row, col) in grid
                }
                for row in range(2, n_rows + 1)
            ]
    return tables
