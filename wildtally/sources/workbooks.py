"""Read the trait and nest sheets from XLSX workbooks, parsing files in parallel."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from wildtally.rules import NEST_SITES, NEST_TYPES
from wildtally.sources.folders import decode_files

UNREADABLE_FILE = "unreadable_file"
MISSING_SHEET = "missing_sheet"
MISSING_HEADER = "missing_header"

# Exceptions raised by the zip, deflate and XML layers on corrupt input.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class SheetLayout:
    """Location and columns of a workbook table. ``texts`` and ``numbers`` map column names to sheet headers."""

    sheet_name: str | None
    header_row: int
    texts: Mapping[str, str]
    numbers: Mapping[str, str]
    numbers_required: bool = True
    null_texts: tuple[str, ...] = ()


TRAIT_SHEET = SheetLayout(
    sheet_name=None,
    header_row=2,
    texts={
        "latin_name": "Latin (BirdLife > IOC > Clements>AviList)",
        "iucn_status": "2024 IUCN Red List category",
        "primary_habitat": "Primary Habitat",
        "primary_diet": "Primary Diet",
    },
    numbers={"average_mass_g": "Average Mass", "migratory": "Mig"},
    null_texts=("NA",),
)
NEST_SHEET = SheetLayout(
    sheet_name="Nest Details",
    header_row=1,
    texts={"latin_name": "Latin.Name"},
    numbers={
        **{f"nest_type_{code.lower()}": f"NestType_{code}" for code in NEST_TYPES},
        **{f"nest_sbs_{code.lower()}": f"NestSBS_{code}" for code in NEST_SITES},
    },
    numbers_required=False,
)


def scan_sheet(raw_files: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return ``workbook_id``, ``row_no`` and the layout's columns for each non-empty row below the header.

    Reads the first sheet if the layout has no sheet name. An invalid workbook produces a single row with
    a ``reason`` and no data.
    """
    schema = ["row_no int", "reason string"]
    schema += [f"{name} string" for name in layout.texts] + [
        f"{name} double" for name in layout.numbers
    ]
    parsed = decode_files(
        raw_files,
        lambda content, _: _parse_workbook(content, layout),
        ", ".join(schema),
    )
    return parsed.withColumnRenamed("file_id", "workbook_id")


def _parse_workbook(content: bytes, layout: SheetLayout) -> Iterator[tuple]:
    null_values = (None,) * (len(layout.texts) + len(layout.numbers))
    try:
        sheet = _read_sheet(zipfile.ZipFile(io.BytesIO(content)), layout.sheet_name)
    except _CORRUPT_WORKBOOK_ERRORS:
        yield None, UNREADABLE_FILE, *null_values
        return
    if sheet is None:
        yield None, MISSING_SHEET, *null_values
        return

    column_by_header = {
        header: column
        for column, header in reversed(sheet.get(layout.header_row, {}).items())
    }
    required_headers = [
        *layout.texts.values(),
        *(layout.numbers.values() if layout.numbers_required else ()),
    ]
    if missing_headers := [
        header for header in required_headers if header not in column_by_header
    ]:
        yield None, f"{MISSING_HEADER}: {', '.join(missing_headers)}", *null_values
        return

    for row_no, cells in sheet.items():
        if row_no > layout.header_row and cells:
            text_values = (
                cells.get(column_by_header[header]) for header in layout.texts.values()
            )
            numeric_values = (
                cells.get(column_by_header.get(header))
                for header in layout.numbers.values()
            )
            yield (
                row_no,
                None,
                *(
                    None if value in layout.null_texts else _as_text(value)
                    for value in text_values
                ),
                *(
                    value if isinstance(value, float) else None
                    for value in numeric_values
                ),
            )


def _as_text(value: str | float | None) -> str | None:
    return repr(value).removesuffix(".0") if isinstance(value, float) else value


def _read_sheet(
    workbook: zipfile.ZipFile, sheet_name: str | None
) -> dict[int, dict[int, str | float]] | None:
    """Return a sheet's non-empty cells keyed by row and column number, or ``None`` if the sheet is missing."""
    sheet_elements = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    )
    sheet_element = next(
        (
            element
            for element in sheet_elements
            if sheet_name in (None, element.get("name"))
        ),
        None,
    )
    if sheet_element is None:
        return None
    relationship_id = {
        key.rpartition("}")[2]: value for key, value in sheet_element.items()
    }["id"]

    part_paths, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        workbook.read("xl/_rels/workbook.xml.rels")
    ):
        part_path = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target", ""))
        ).lstrip("/")
        part_paths[relationship.get("Id")] = part_path
        if relationship.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _flatten_rich_text(item)
                for item in ElementTree.fromstring(workbook.read(part_path))
            ]

    sheet, row_no = {}, 0
    for _, element in ElementTree.iterparse(workbook.open(part_paths[relationship_id])):
        if element.tag.rpartition("}")[2] == "row":
            row_no = int(element.get("r", row_no + 1))
            sheet[row_no] = dict(_iter_non_empty_cells(element, shared_strings))
            element.clear()
    return sheet


def _iter_non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, str | float]]:
    column = 0
    for cell in row.iterfind("{*}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            value = "".join(map(_flatten_rich_text, cell.iterfind("{*}is")))
        elif cell_type == "s" and raw_value:
            value = shared_strings[int(raw_value)]
        elif cell_type == "n" and raw_value:
            value = float(raw_value)
        else:
            value = "" if cell_type == "e" else raw_value
        if value != "":
            yield column, value


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _flatten_rich_text(item: ElementTree.Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(run.text or "" for run in runs)
