"""Parse the cell values of an XLSX file inside a Spark task, using the standard library.

An XLSX file is a zip archive of XML parts (ECMA-376). Only stored values are read: formulas are
not evaluated, and formatting is used only to distinguish dates from numbers.
"""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from runrate.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum worksheet dimensions.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Maximum uncompressed size of a part loaded into memory. Sheets are streamed and have no limit.
MAX_HELD_PART_BYTES = 2**29

# Epochs of the 1900 and 1904 date systems.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

# Built-in number format IDs for dates and times, including East Asian and Thai formats.
BUILT_IN_DATE_FORMATS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59), *range(71, 82)]
)

# Format code tokens ignored when detecting dates: quoted text, escaped and padding characters,
# and bracketed colours, conditions and locales. Elapsed time tokens such as [h] are not ignored.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)

# Escape sequences for control characters (invalid in XML) and the underscore that starts an escape.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")

# sheet_no, sheet_name, row_no, col_no, kind and the value as text.
Cell = tuple[int, str, int, int, str, str]


def is_date_format(format_code: str) -> bool:
    """Return whether a custom number format represents a date or time."""
    return bool(
        re.search("[dmyhs]", _FORMAT_LITERALS.sub("", format_code), re.IGNORECASE)
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


class Workbook:
    """An XLSX file reader. Invalid files raise an error on construction or while reading."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._relationships("").values())["officeDocument"]
        root = ElementTree.fromstring(self._archive.read(self._held(main_part)))
        if not root.tag.endswith("workbook"):
            raise ValueError("the archive holds no workbook")
        self._namespace = root.tag.removesuffix("workbook")
        self._links = self._relationships(main_part)
        self._tabs = root.findall("{*}sheets/{*}sheet")
        uses_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.findall("{*}workbookPr")
        )
        self._epoch = EPOCH_1904 if uses_1904 else EPOCH_1900
        parts = dict(self._links.values())
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        strings_part = parts.get("sharedStrings")
        string_items = (
            self._elements(self._held(strings_part), "si") if strings_part else ()
        )
        self._strings = [self._joined_text(item) for item in string_items]

    def cells(self) -> Iterator[Cell]:
        """Yield every cell with a value, sheet by sheet, skipping errors and empty strings."""
        for sheet_no, sheet in enumerate(self._tabs, start=1):
            rel_id = next(
                value for key, value in sheet.attrib.items() if key.endswith("}id")
            )
            sheet_name = sheet.attrib["name"]
            for row_no, row in self._rows(self._links[rel_id][1]):
                for col_no, element in row.items():
                    kind, value = self._value(element)
                    if value:
                        yield sheet_no, sheet_name, row_no, col_no, kind, value

    def _held(self, part: str) -> str:
        """Return ``part``, raising if it is large enough to exhaust task memory on every retry."""
        if self._archive.getinfo(part).file_size > MAX_HELD_PART_BYTES:
            raise ValueError(f"{part} unpacks to more than {MAX_HELD_PART_BYTES} bytes")
        return part

    def _rows(self, part: str) -> Iterator[tuple[int, dict[int, Element]]]:
        """Yield each row's number and its cells, keyed by column number.

        A row or cell without an explicit reference is positioned after the previous one.
        """
        row_no, seen = 0, set()
        for row in self._elements(part, "row"):
            row_no, col_no, cells = int(row.get("r", row_no + 1)), 0, {}
            for element in row:
                letters = element.get("r", "").rstrip("0123456789")
                col_no = _column_number(letters) if letters else col_no + 1
                cells[col_no] = element
            in_bounds = 1 <= row_no <= MAX_ROWS and all(
                1 <= col <= MAX_COLUMNS for col in cells
            )
            if row_no in seen or not in_bounds:
                raise ValueError(f"row {row_no} of {part} is repeated or off the grid")
            seen.add(row_no)
            yield row_no, cells

    def _relationships(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path in the archive."""
        folder, name = posixpath.split(part)
        rels_xml = self._archive.read(
            self._held(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in ElementTree.fromstring(rels_xml)
        }

    def _elements(self, part: str, tag_name: str) -> Iterator[Element]:
        """Stream elements matching ``tag_name`` without loading the whole XML tree into memory."""
        tag = self._namespace + tag_name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _read_date_styles(self, part: str) -> set[str]:
        styles = ElementTree.fromstring(self._archive.read(self._held(part)))
        is_date_by_id = dict.fromkeys(BUILT_IN_DATE_FORMATS, True)
        for fmt in styles.findall("{*}numFmts/{*}numFmt"):
            is_date_by_id[int(fmt.attrib["numFmtId"])] = is_date_format(
                fmt.attrib["formatCode"]
            )
        return {
            str(index)
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
            if is_date_by_id.get(int(style.get("numFmtId", 0)))
        }

    def _joined_text(self, item: Element) -> str:
        """Return the text of a plain or rich text string, excluding phonetic hints."""
        runs = [item, *item.findall(f"{self._namespace}r")]
        return _unescape(
            "".join(run.findtext(f"{self._namespace}t", "") for run in runs)
        )

    def _value(self, element: Element) -> tuple[str, str]:
        """Return a cell's kind and its value as a string, which is empty if it has no value."""
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            return "text", "".join(
                map(self._joined_text, element.findall(f"{self._namespace}is"))
            )
        raw_value = element.findtext(f"{self._namespace}v")
        if not raw_value or cell_type == "e":
            return "blank", ""
        if cell_type == "s":
            return "text", self._strings[int(raw_value)]
        if cell_type == "str":
            return "text", _unescape(raw_value)
        if cell_type == "b":
            return "boolean", "true" if raw_value in ("1", "true") else "false"
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
            return self._date((timestamp - self._epoch) / timedelta(days=1), raw_value)
        number = float(raw_value)
        if element.get("s", "0") in self._date_styles:
            return self._date(number, raw_value)
        return "number", raw_value

    def _date(self, days: float, raw_value: str) -> tuple[str, str]:
        """Convert a serial date, rounding to the second. Out-of-range values remain numbers."""
        try:
            return "date", str(
                self._epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
            )
        except OverflowError:
            return "number", raw_value
