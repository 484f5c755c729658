"""Tests for raw file ingestion. The malformed files used here are synthetic."""

import csv
import html
import io
import random
import re
import zipfile
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    read_csv_text,
    point_in_polygon,
    with_record_ids,
    to_tuples,
    workbook,
    write_data_folder,
)
from wildtally.plans.ingest import exports, per_export, study_areas, workbooks
from wildtally.plans.upkeep.traits import run_upsert_bird_traits
from wildtally.rules import NEST_SITES, NEST_TYPES
from wildtally.schema import (
    NUMERIC_COLUMNS,
    SIGHTING_HEADERS,
    TRAIT_COLUMNS,
    MissingTraitsError,
)
from wildtally.session import temporary_settings
from wildtally.sources.exports import (
    NULL_TOKENS,
    WHOLE_FILE_BYTES,
    get_accepted_records,
    scan_exports,
)
from wildtally.sources.folders import read_folder
from wildtally.sources.workbooks import TRAIT_SHEET

MAX_FILE_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"
TRAIT_HEADERS = [*TRAIT_SHEET.texts.values(), *TRAIT_SHEET.numbers.values()]


def _make_archive_rows(
    id_column: str, contents: list[bytes], **columns: list
) -> list[dict]:
    defaults = {
        "file_name": "_odd name/1%.dat",
        "file_encoding": "utf-8",
        "received_at": datetime(2026, 1, 1, tzinfo=UTC),
    }
    return [
        {
            **defaults,
            id_column: i + 1,
            "file_bytes": content,
            **{name: values[i] for name, values in columns.items()},
        }
        for i, content in enumerate(contents)
    ]


def _write_exports(tmp_path, *csv_texts: str, **tables) -> str:
    archive = _make_archive_rows("export_id", [text.encode() for text in csv_texts])
    return write_data_folder(tmp_path / "data", occurrence_exports=archive, **tables)


def _polygon_kml(exterior: str, *holes: str) -> str:
    boundaries = [("outer", exterior), *(("inner", hole) for hole in holes)]
    rings = (
        f"<{kind}BoundaryIs><LinearRing><coordinates>{coords}</coordinates></LinearRing></{kind}BoundaryIs>"
        for kind, coords in boundaries
    )
    return f"<Polygon>{''.join(rings)}</Polygon>"


def test_ingested_sample_exports_match_stdlib_csv_reader(spark, data_dir):
    expected = []
    for export in pq.read_table(f"{data_dir}/occurrence_exports.parquet").to_pylist():
        text = (
            export["file_bytes"]
            .decode(export["file_encoding"], errors="replace")
            .removeprefix("\ufeff")
        )
        records = csv.DictReader(
            io.StringIO("" if "\ufffd" in text else text, newline="")
        )
        for record_no, record in enumerate(records, 1):
            values = {
                name: record.get(header) or ""
                for name, header in SIGHTING_HEADERS.items()
            }
            values |= {
                name: (
                    float(values[name])
                    if re.fullmatch(r"-?[\d.]+", values[name])
                    else ""
                )
                for name in NUMERIC_COLUMNS
            }
            if None not in record:
                expected.append(
                    (
                        export["export_id"],
                        record_no,
                        *(None if v in NULL_TOKENS else v for v in values.values()),
                    )
                )
    assert_same_rows(exports.run_ingest_occurrence_exports(spark, data_dir), expected)


def test_ingest_quarantines_bad_records_and_files_and_is_idempotent(spark, tmp_path):
    contents = [
        '\ufeff"locality",extra,year\r\n" a,""b""\r\nc\\",x,19.5\r\n\r\n"NA"\r\n1,2,3,4\r\nlast,,1e'.encode(),
        "year,locality\n2001,Zoë – é\n".encode("cp1252"),
        b"locality\nfine\nbroken \xe9\n",
        b"",
        b"locality\n",
    ]
    archive = _make_archive_rows(
        "export_id",
        contents,
        file_encoding=["utf-8", "cp1252", "utf-8", "utf-8", "latin-1"],
    )
    input_dir = write_data_folder(tmp_path / "data", occurrence_exports=archive)
    for _ in range(2):
        ingested_df = exports.run_ingest_occurrence_exports(
            spark, input_dir, str(tmp_path)
        )
    assert_same_rows(
        ingested_df.select(
            "export_id", "record_no", "locality", "event_year", "species"
        ),
        [
            (1, 1, ' a,"b"\r\nc\\', 19.5, None),
            (1, 2, None, None, None),
            (1, 4, "last", None, None),
            (2, 1, "Zoë – é", 2001.0, None),
        ],
    )
    assert_same_rows(
        exports.read_exported_sightings(spark, str(tmp_path)).rejected,
        [
            (1, 3, "too_many_fields", ["1", "2", "3", "4"]),
            (3, None, "undecodable_file", None),
            (4, None, "empty_file", None),
        ],
    )


@pytest.mark.parametrize("piece_bytes", [2, 37])
def test_chunked_export_scan_matches_whole_file_scan(piece_bytes, spark, tmp_path):
    rng = random.Random(0)
    # Fuzz the parser with malformed CSV full of stray quotes and line breaks.
    headers = ["locality,habitat\n", '\ufeff\n\n"a\nb",locality\r\n']
    texts = [
        rng.choice(headers) + "".join(rng.choices('aé,""\n\r', k=size))
        for size in range(0, 400, 7)
    ]
    for i, content in enumerate(
        [text.encode() for text in texts] + [b"\n" * 50, b"locality\n" * 9 + b"\xff"]
    ):
        (tmp_path / f"{i}.csv").write_bytes(content)
    raw_files = read_folder(spark, str(tmp_path))
    expected = to_tuples(scan_exports(raw_files))
    with temporary_settings(
        spark, {WHOLE_FILE_BYTES.key: piece_bytes, MAX_FILE_LENGTH_KEY: piece_bytes}
    ):
        assert_same_rows(scan_exports(raw_files), expected)


def test_large_export_is_parsed_across_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "locality,habitat\n" + "".join(f'{i},"two\nlines"\n' for i in range(1, 2001))
    )
    with temporary_settings(spark, {WHOLE_FILE_BYTES.key: 1000}):
        records_df = get_accepted_records(
            scan_exports(read_folder(spark, str(tmp_path / "a.csv")))
        )
    rows = records_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.record_no, row.locality) for row in rows) == [
        (i, str(i)) for i in range(1, 2001)
    ]
    assert len({row.task for row in rows}) > 4


def test_same_file_name_in_different_subfolders_gets_distinct_ids(spark, tmp_path):
    texts = {
        "a.csv": "x",
        "2026/a.csv": "yy",
        "2026/b/a.csv": "",
        "2026/.a.csv": "",
        "_old/a.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    assert sorted(
        dict(
            to_tuples(read_folder(spark, str(tmp_path)).select("file_id", "file_size"))
        ).values()
    ) == [0, 1, 2]


def test_date_recovery_preserves_verbatim_event_date(spark, tmp_path):
    input_dir = _write_exports(
        tmp_path,
        "eventDate,locality\n18/07/2019,a\n1,2,3\n2019-07-18T01:00+11:00,b\n2019,c\n",
    )
    assert_same_rows(
        exports.run_recover_export_dates(spark, input_dir, str(tmp_path)),
        [
            (1, 1, "18/07/2019", "DD/MM/YYYY", datetime(2019, 7, 18)),
            (1, 3, "2019-07-18T01:00+11:00", "iso", datetime(2019, 7, 17, 14)),
            (1, 4, "2019", "none", None),
        ],
    )
    stored_row = (
        spark.read.parquet(f"{tmp_path}/{exports.EXPORT_TABLE}/zone=accepted")
        .where("record_no = 1")
        .first()
    )
    assert (stored_row.event_date, stored_row.verbatim_event_date) == (
        "2019-07-18T00:00:00Z",
        "18/07/2019",
    )
    assert stored_row.locality == "a"


def test_schema_audit_reads_only_headers(spark, tmp_path):
    contents = [
        b'\xef\xbb\xbf"class",scientificName,establishmentMeans,Order\n\xff',
        b"",
    ]
    input_dir = write_data_folder(
        tmp_path, occurrence_exports=_make_archive_rows("export_id", contents)
    )
    audit = {
        row[:2]: row[2:]
        for row in to_tuples(exports.run_export_schema_audit(spark, input_dir))
    }
    assert len(audit) == 16
    assert audit[1, "class_summary"] == audit[2, "survey_map"] == (True, "")
    assert audit[1, "species_timeline"] == (
        False,
        "eventDate,family,order,taxonRank,vernacularName,year",
    )
    assert {
        report: missing
        for (export_id, report), (_, missing) in audit.items()
        if export_id == 2
    } == {
        "order_summary": "class,order,scientificName,vernacularName",
        "class_summary": "class,scientificName",
        "species_summary": "class,eventDate,order,scientificName,vernacularName",
        "key_species": "eventDate,scientificName,vernacularName",
        "at_risk_species": "class,decimalLatitude,decimalLongitude,eventDate,order,scientificName,vernacularName",
        "bird_trait_report": "class,eventDate,species,vernacularName",
        "survey_map": "",
        "species_timeline": "class,eventDate,family,genus,order,scientificName,taxonRank,vernacularName,year",
    }


def test_writes_sorted_survey_map_per_export(spark, tmp_path):
    header = "eventDate,decimalLatitude,decimalLongitude"
    input_dir = _write_exports(
        tmp_path,
        f"{header},locality\n2026-05-02,1,2,\n2026-05-01T01:00,1,2,\n2026-05-01T02:00,1,2,\n2026-02-27,1,2,\n",
        f"{header}\n2026-05-01,1,2\n2026-05-01,?,2\n",
        "eventDate\n2026-05-01\n",
    )
    maps_df = per_export.run_survey_map_from_exports(spark, input_dir, str(tmp_path))
    assert_same_rows(
        maps_df.select("export_id", "event_date", "locality", "event_year"),
        [
            (1, "2026-05-01", None, None),
            (1, "2026-05-02", None, None),
            (2, "2026-05-01", "", None),
        ],
    )
    assert sorted(path.name for path in tmp_path.glob("survey_maps/export*")) == [
        "export_id=1",
        "export_id=2",
    ]
    assert re.findall(
        r"2026-\S{5}", read_csv_text(tmp_path / "survey_maps/export_id=1")
    ) == ["2026-05-01", "2026-05-02"]


def test_native_rule_is_selected_per_export(spark, tmp_path):
    header = "scientificName,genus,taxonRank,year,eventDate"
    common_fields = "species,2001,2001-02-03"
    input_dir = _write_exports(
        tmp_path,
        f"{header},establishmentMeans\nRare,,{common_fields},\n"
        + f"Fox,Vulpes,{common_fields},\nOwl,Ninox,{common_fields},introduced\n" * 2,
        f"{header}\n"
        + f"Fox,Vulpes,{common_fields}\nOwl,,{common_fields}\n" * 2
        + f"Rare,,{common_fields}\n",
        species_lists=[{"list_name": "introduced_genera", "taxon_name": "Vulpes"}],
    )
    timelines_df = per_export.run_species_timeline_from_exports(
        spark, input_dir, str(tmp_path)
    )
    expected = [
        (1, "means", "Fox", None, None, None, None, "2001-02-03"),
        (2, "genus", "Owl", None, None, None, None, "2001-02-03"),
    ]
    assert_same_rows(timelines_df, expected * 2)
    assert (
        read_csv_text(tmp_path / "species_timelines/export_id=2").splitlines()[1:]
        == ["Owl,,,,,2001-02-03"] * 2
    )


def test_sensitivity_rule_is_selected_per_export(spark, tmp_path):
    input_dir = _write_exports(
        tmp_path,
        "scientificName,sensitive,dataGeneralizations\nA (x) b, AlreadyGeneralised ,\nA  b,,coarse\nC,,coarse\n",
        "scientificName,dataGeneralizations\n,coarse\nD, \n",
        "habitat\nBURROW by a hollow\nhollow\nheath\n",
    )
    assert_same_rows(
        per_export.run_risk_flags_from_exports(spark, input_dir),
        [
            (1, "A b", "sensitive", 2, 1, 0, 0),
            (2, "", "generalizations", 1, 1, 0, 0),
            (3, "", "none", 3, 0, 1, 2),
        ],
    )


def test_ingests_trait_and_nest_sheets_and_quarantines_invalid_workbooks(
    spark, tmp_path
):
    traits = [
        ["Banner"],
        ["Unused", *TRAIT_HEADERS[::-1]],
        [7, 2, "heavy", "Seed", "", "NA", " Aus & cus"],
        [],
        [8],
    ]
    nests = [
        ["NestSBS_T", "NestSBS_B", "Latin.Name", "NestType_O"],
        [1, 1, "Aus cus", 2],
        [],
        [0, "1", None, 1],
    ]
    valid_workbook = workbook(
        {"Traits": traits, "Notes": [["x"]], "Nest Details": nests}, shared_strings=True
    )
    contents = [
        valid_workbook,
        valid_workbook[:100],
        workbook({"Traits": [[], TRAIT_HEADERS[1:], ["LC"]]}),
    ]
    input_dir = write_data_folder(
        tmp_path / "data", trait_workbooks=_make_archive_rows("workbook_id", contents)
    )
    assert_same_rows(
        workbooks.run_ingest_trait_workbooks(spark, input_dir, str(tmp_path)),
        [
            (1, 3, " Aus & cus", None, None, None, "Seed", 2.0),
            (1, 5, None, None, None, None, None, None),
        ],
    )
    assert_same_rows(
        workbooks.run_ingest_nest_workbooks(spark, input_dir, str(tmp_path)),
        [
            (1, 2, "Aus cus", None, "Building, Tree"),
            (1, 4, None, "Other bird's nest", None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(
            f"{tmp_path}/workbook_traits_quarantine",
            f"{tmp_path}/workbook_nests_quarantine",
        ),
        [
            (2, "unreadable_file"),
            (2, "unreadable_file"),
            (3, "missing_sheet"),
            (3, f"missing_header: {TRAIT_HEADERS[0]}"),
        ],
    )


def _parse_sheets_with_regex(
    content: bytes,
) -> dict[str, dict[int, dict[str, str | float]]]:
    """Return cell values keyed by sheet, row number and column letters, using regexes instead of an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }

    def find_tag_attributes(name: str, part: str) -> list[dict]:
        return [
            dict(re.findall(r'([\w:]+)="([^"]*)"', tag))
            for tag in re.findall(f"<{name} [^>]*>", parts[part])
        ]

    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", markup))

    shared_strings = [
        extract_text(item)
        for item in re.findall("(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", ""))
    ]
    targets = {
        rel["Id"]: rel["Target"].rpartition("/")[2]
        for rel in find_tag_attributes("Relationship", "workbook.xml.rels")
    }
    sheets = {}
    for sheet in find_tag_attributes("sheet", "workbook.xml"):
        rows = sheets[sheet["name"]] = {}
        markup = parts[targets[sheet["r:id"]]]
        for column, row, attrs, body in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', markup
        ):
            text = extract_text(body)
            value = (
                shared_strings[int(text)]
                if 't="s"' in attrs
                else text if "Str" in attrs else float(text)
            )
            if value != "":
                rows.setdefault(int(row), {})[column] = value
    return sheets


def test_ingested_sample_workbooks_match_reference_parser(spark, learning_dir):
    def to_records(sheet: dict, header_row: int) -> list[tuple[int, dict]]:
        data_rows = (
            (row_no, cells) for row_no, cells in sheet.items() if row_no > header_row
        )
        return [
            (row_no, {sheet[header_row].get(column): cells[column] for column in cells})
            for row_no, cells in data_rows
        ]

    def get_trait_value(record: dict, name: str) -> str | float | None:
        value = record.get({**TRAIT_SHEET.texts, **TRAIT_SHEET.numbers}[name])
        return (
            None
            if value == "NA" or name in TRAIT_SHEET.numbers and isinstance(value, str)
            else value
        )

    def decode_flags(record: dict, prefix: str, labels: dict[str, str]) -> str | None:
        return (
            ", ".join(
                label
                for code, label in labels.items()
                if record.get(prefix + code) == 1
            )
            or None
        )

    expected_traits, expected_nests = [], []
    for archive_row in pq.read_table(
        f"{learning_dir}/trait_workbooks.parquet"
    ).to_pylist():
        if zipfile.is_zipfile(io.BytesIO(archive_row["file_bytes"])):
            sheets = _parse_sheets_with_regex(archive_row["file_bytes"])
            for row_no, record in to_records(next(iter(sheets.values())), header_row=2):
                values = (
                    get_trait_value(record, name)
                    for name in ("latin_name", *TRAIT_COLUMNS)
                )
                expected_traits.append((archive_row["workbook_id"], row_no, *values))
            for row_no, record in to_records(
                sheets.get("Nest Details", {}), header_row=1
            ):
                decoded = decode_flags(record, "NestType_", NEST_TYPES), decode_flags(
                    record, "NestSBS_", NEST_SITES
                )
                expected_nests.append(
                    (
                        archive_row["workbook_id"],
                        row_no,
                        record.get("Latin.Name"),
                        *decoded,
                    )
                )
    assert expected_traits and expected_nests
    assert_same_rows(
        workbooks.run_ingest_trait_workbooks(spark, learning_dir), expected_traits
    )
    assert_same_rows(
        workbooks.run_ingest_nest_workbooks(spark, learning_dir), expected_nests
    )


def test_bird_report_uses_latest_workbook_per_sheet_and_species(spark, tmp_path):
    def make_workbook(traits: list, nests: list | None = None) -> bytes:
        nest_sheet = (
            {"Nest Details": [["Latin.Name", "NestType_BU"], *nests]} if nests else {}
        )
        return workbook({"Traits": [[], TRAIT_HEADERS, *traits], **nest_sheet})

    workbook_with_nests = make_workbook(
        [["A", "LC"], ["B", "VU"]], [["A", 1], ["C ", 1]]
    )
    contents = [
        make_workbook([["A", "EN"], ["A"]]),
        workbook_with_nests,
        make_workbook([["B", "NT"]]),
    ]
    timestamps = [datetime(2026, 1, day, tzinfo=UTC) for day in (2, 1, 1, 3)]
    archive = _make_archive_rows(
        "workbook_id", [*contents, b"not a workbook"], received_at=timestamps
    )
    birds_csv = (
        "class,species,eventDate\n"
        + "".join(f"Aves,{name},2020-01-02\n" for name in "ABC")
        + "Aves,D,1901-01-01\n"
    )

    with pytest.raises(MissingTraitsError, match="nest sheet"):
        input_dir = _write_exports(tmp_path, birds_csv, trait_workbooks=archive[:1])
        workbooks.run_bird_report_from_workbooks(spark, input_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()

    input_dir = _write_exports(tmp_path, birds_csv, trait_workbooks=archive)
    report_df = workbooks.run_bird_report_from_workbooks(
        spark, input_dir, f"{tmp_path}/out"
    )
    assert_same_rows(
        report_df.select(
            "scientific_name",
            "iucn_status",
            "nest_type",
            "trait_workbook_id",
            "nest_workbook_id",
        ),
        [
            ("A", "EN", "Burrow", 1, 2),
            ("A", None, "Burrow", 1, 2),
            ("B", "NT", None, 3, None),
            ("C", *[None] * 4),
        ],
    )
    assert read_csv_text(tmp_path / "out/bird_trait_report").endswith(
        "B,,2020-01-02,NT,,,,,,\nC,,2020-01-02,,,,,,,\n"
    )
    assert len(pq.read_table(tmp_path / "out/workbook_quarantine")) == 4


def test_upsert_keeps_last_row_of_latest_workbook_regardless_of_batch_order(
    spark, tmp_path
):
    def make_workbook(*rows):
        return workbook({"Traits": [[], TRAIT_HEADERS, *rows]})

    contents = [
        make_workbook(["A", "EN"], ["A", "CR"], ["N", "NT"]),
        make_workbook(["A", "VU"], ["N", "LC"], [None, "EX"]),
    ]
    archive = _make_archive_rows(
        "workbook_id",
        contents,
        received_at=[datetime(2026, 1, day, tzinfo=UTC) for day in (2, 1)],
    )
    entries = enumerate([("A", 1.0), ("B", 2.0), ("B", 3.0), (None, 4.0)])
    traits = [
        {"bird_species_id": species_id, "latin_name": name, "average_mass_g": mass}
        for species_id, (name, mass) in entries
    ]
    for i, batch in enumerate([archive[1:], archive[:1], archive[1:]]):
        input_dir = write_data_folder(
            tmp_path / f"data{i}", bird_traits=traits, trait_workbooks=batch
        )
        merged_df = run_upsert_bird_traits(spark, input_dir, str(tmp_path))
    assert_same_rows(
        merged_df,
        [
            ("A", "CR", None, None, None, None, 1, "updated"),
            ("B", None, 3.0, None, None, None, None, "unchanged"),
            ("N", "NT", None, None, None, None, 1, "inserted"),
        ],
    )


def test_study_areas_handle_holes_overlaps_and_invalid_kml(spark, tmp_path):
    polygon_with_holes = _polygon_kml(
        "0,0,9 4,0,9 4,4,9 0,4,9", "1,1 3,1 3,3 1,3 1,1", "1,1 2,1 2,2 1,2"
    )
    document = f"""<?xml version="1.0" encoding="UTF-8"?><kml xmlns="urn:any"><Document><name>Layer</name>
        <Placemark><Point><coordinates>1,1</coordinates></Point></Placemark>
        <Folder><Placemark><description><![CDATA[<name>no</name><Placemark>]]></description><name> Ä &amp; B </name>
        <MultiGeometry>{_polygon_kml("0,0 1,1 0,0")}{polygon_with_holes}
        {_polygon_kml("2.5,2.5 5,2.5 5,5 2.5,5")}</MultiGeometry></Placemark></Folder>
        <Placemark>{_polygon_kml("7,7 8,7 8,8 7,7")}</Placemark><Placemark>{_polygon_kml("0,0 n/a,1 1,1 1,0")}</Placemark>
        </Document></kml>"""
    points = [(0.5, 0.5), (1.5, 1.5), (2.2, 2.2), (2.8, 2.8), (3.5, 3.5), (None, 0.5)]
    input_dir = write_data_folder(
        tmp_path / "data",
        boundary_files=[
            {"file_id": -1, "file_name": "a", "kml": document},
            {"file_id": 2, "file_name": "a", "kml": document[:-9]},
        ],
        occurrences=with_record_ids(
            {
                "longitude": x,
                "latitude": y,
                "scientific_name": "A",
                "event_date": "2020-01-02",
            }
            for x, y in points
        ),
    )
    assert_same_rows(
        study_areas.run_ingest_boundary_files(spark, input_dir, str(tmp_path)),
        [
            (-1, 2, 2, "Ä & B", 5, 2, 0.0, 4.0, 0.0, 4.0),
            (-1, 2, 3, "Ä & B", 5, 0, 2.5, 5.0, 2.5, 5.0),
            (-1, 3, 1, None, 4, 0, 7.0, 8.0, 7.0, 8.0),
        ],
    )
    reasons_df = spark.read.parquet(
        f"{tmp_path}/study_area_polygons_quarantine"
    ).select("reason")
    assert_same_rows(
        reasons_df,
        [
            ("fewer_than_three_points",),
            ("non_numeric_coordinates",),
            ("malformed_xml",),
        ],
    )
    assert_same_rows(
        study_areas.run_study_area_extracts(spark, input_dir, str(tmp_path)),
        [(-1, 2, 3, 1, date(2020, 1, 2), date(2020, 1, 2)), (-1, 3, 0, 0, None, None)],
    )
    extract_df = study_areas.read_study_area(spark, str(tmp_path), -1, 2)
    assert len(extract_df.columns) == 30
    assert_same_rows(extract_df.select("record_id"), [(1,), (4,), (5,)])


def test_sample_study_area_counts_match_reference_without_broadcasts(
    spark, data_dir, ask, tmp_path, no_broadcasts
):
    study_areas.run_ingest_boundary_files(spark, data_dir, str(tmp_path))
    points = ask(
        "SELECT record_id, longitude, latitude FROM sightings WHERE located"
    ).to_pandas()
    matches = set()
    for polygon in pq.read_table(tmp_path / "study_area_polygons").to_pylist():
        exterior, *holes = polygon["rings"]
        candidates = points[
            points.longitude.between(polygon["min_lon"], polygon["max_lon"])
        ]
        for _, record_id, *coords in candidates.itertuples():
            if point_in_polygon(exterior, *coords) and not any(
                point_in_polygon(hole, *coords) for hole in holes
            ):
                matches.add((polygon["file_id"], polygon["placemark_no"], record_id))
    expected = [
        (*area, count)
        for area, count in Counter(match[:2] for match in matches).items()
    ]
    extracts_df = study_areas.run_study_area_extracts(spark, data_dir).where(
        "sightings > 0"
    )
    assert expected
    assert_same_rows(
        extracts_df.select("file_id", "placemark_no", "sightings"), expected
    )
