"""Helpers for building synthetic test data and comparing results regardless of row order."""

import io
import math
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildtally.sources.tables import TABLE_SCHEMAS

LOADED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def with_record_ids(rows: Iterable[dict], start: int = 1) -> list[dict]:
    return [
        {"record_id": record_id, "loaded_at": LOADED_AT, **row}
        for record_id, row in enumerate(rows, start)
    ]


def make_sightings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a sightings DataFrame with record IDs assigned from 1 in input order."""
    return table(spark, "occurrences", with_record_ids(rows))


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def ring(*points: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in points]


def square(west: float, south: float, side: float) -> list[dict]:
    return ring(
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    )


def workbook(
    sheets: dict[str, Sequence[Sequence]], shared_strings: bool = False
) -> bytes:
    """Build a minimal XLSX file whose worksheet files are numbered in reverse tab order."""
    strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        strings.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        tabs = []
        relationships = [
            '<Relationship Id="s" Type="x/sharedStrings" Target="/xl/strings.xml"/>'
        ]
        for index, (name, rows) in enumerate(sheets.items()):
            sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
            tabs.append(f'<sheet name="{name}" sheetId="{index}" r:id="r{index}"/>')
            relationships.append(
                f'<Relationship Id="r{index}" Type="x/worksheet" Target="{sheet_path}"/>'
            )
            xml_rows = (
                f'<row r="{row_num}">{"".join(render_cell(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
                for row_num, row in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/{sheet_path}",
                f'<worksheet xmlns="m"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>',
            )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="m" xmlns:r="r"><sheets>{"".join(tabs)}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        archive.writestr("xl/strings.xml", f'<sst xmlns="m">{"".join(strings)}</sst>')
    return buffer.getvalue()


def haversine_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    a, b = math.radians(lat1), math.radians(lat2)
    haversine = (
        math.sin((a - b) / 2) ** 2
        + math.cos(a) * math.cos(b) * math.sin(math.radians(lon1 - lon2) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def point_in_polygon(vertices: Sequence[dict], lon: float, lat: float) -> bool:
    crossings = sum(
        (a["lat"] > lat) != (b["lat"] > lat)
        and lon
        < a["lon"] + (lat - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"])
        for a, b in zip(vertices, [*vertices[1:], vertices[0]], strict=True)
    )
    return crossings % 2 == 1


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        frontier = {unvisited.pop()}
        components.append(set(frontier))
        while (
            frontier := set().union(*(neighbours[node] for node in frontier))
            & unvisited
        ):
            unvisited -= frontier
            components[-1] |= frontier
    return components


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to tuples, casting timestamp columns to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    columns = (
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in result.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            repr(a) == repr(b)
            or both_floats
            and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
        )

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def read_csv_text(folder: Path) -> str:
    """Concatenate the CSV part files in ``folder``, keeping only the first header."""
    parts = [part.read_bytes().decode() for part in sorted(folder.glob("part-*.csv"))]
    return parts[0] + "".join(part.partition("\n")[2] for part in parts[1:])


def file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
