"""Parse polygons from KML documents, in parallel across files.

Spark's XML reader finds records by scanning for a row tag, so it would accept part of a truncated file and
could not number placemarks. Each task therefore parses whole documents.
"""

import math
import re
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from wildtally.sources.folders import decode_files

MALFORMED_FILE = "malformed_xml"
NO_OUTER_RING = "no_outer_ring"
NOT_NUMERIC = "non_numeric_coordinates"
TOO_FEW_POINTS = "fewer_than_three_points"

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_POINT_PATTERN = re.compile(
    rf"({_NUMBER_PATTERN}),({_NUMBER_PATTERN})(?:,{_NUMBER_PATTERN})?", re.ASCII
)
_SCAN_SCHEMA = (
    "placemark_no int, polygon_no int, placemark_name string, reason string, "
    "rings array<array<struct<lon: double, lat: double>>>"
)


class _InvalidPolygonError(Exception):
    pass


def scan_polygons(raw_files_df: DataFrame) -> DataFrame:
    """Return one row per polygon, numbered in document order, with its closed ``rings`` (outer ring, then holes).

    Invalid polygons and malformed XML files produce a row with a rejection ``reason`` and null ``rings``.
    """
    return decode_files(raw_files_df, _parse_kml, _SCAN_SCHEMA)


def _parse_kml(content: bytes, encoding: str | None) -> Iterator[tuple]:
    try:
        root = ElementTree.fromstring(content.decode(encoding) if encoding else content)
    except (ElementTree.ParseError, LookupError, ValueError):
        yield None, None, None, MALFORMED_FILE, None
        return
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    for placemark_no, placemark in enumerate(root.iter("Placemark"), start=1):
        name_element = placemark.find("name")
        name = (
            None if name_element is None else "".join(name_element.itertext()).strip()
        )
        for polygon_no, polygon in enumerate(placemark.iter("Polygon"), start=1):
            try:
                yield placemark_no, polygon_no, name, None, _parse_rings(polygon)
            except _InvalidPolygonError as error:
                yield placemark_no, polygon_no, name, str(error), None


def _parse_rings(polygon: ElementTree.Element) -> list[list[tuple[float, float]]]:
    outer_ring = polygon.find("outerBoundaryIs/LinearRing")
    if outer_ring is None:
        raise _InvalidPolygonError(NO_OUTER_RING)
    inner_rings = polygon.findall("innerBoundaryIs/LinearRing")
    return [
        _parse_closed_ring(ring.findtext("coordinates", ""))
        for ring in (outer_ring, *inner_rings)
    ]


def _parse_closed_ring(coordinates: str) -> list[tuple[float, float]]:
    matches = [_POINT_PATTERN.fullmatch(point) for point in coordinates.split()]
    points = [(float(match[1]), float(match[2])) for match in matches if match]
    if len(points) < len(matches) or not all(
        math.isfinite(lon + lat) for lon, lat in points
    ):
        raise _InvalidPolygonError(NOT_NUMERIC)
    if len(set(points)) < 3:
        raise _InvalidPolygonError(TOO_FEW_POINTS)
    return points if points[-1] == points[0] else [*points, points[0]]
