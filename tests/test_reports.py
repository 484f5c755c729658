"""End-to-end tests for the standard reports, from CSV input to CSV output. All sightings are synthetic."""

import codecs
from datetime import date

import pytest

from tests.support import (
    read_csv_text,
    file_mtimes,
    to_tuples,
    make_sightings_df,
    workbook,
)
from wildtally import cli
from wildtally.functions.dates import recover_dates
from wildtally.operators.checkpoints import MeasuredFrame
from wildtally.plans.reports import suite
from wildtally.plans.reports.publish import (
    REPORTS,
    SUMMARY_FILENAME,
    ReportInput,
    publish_report,
)
from wildtally.plans.reports.risk import at_risk_species
from wildtally.plans.reports.survey_map import survey_map
from wildtally.plans.reports.taxa import key_species, order_summary
from wildtally.plans.reports.timeline import species_timeline
from wildtally.schema import InputError, MissingColumnsError, MissingTraitsError
from wildtally.session import temporary_settings
from wildtally.sinks.csv_files import SINGLE_FILE_BYTES
from wildtally.sources.exports import WHOLE_FILE_BYTES
from wildtally.sources.sightings import read_sighting_csv
from wildtally.sources.tables import Lookups, read_table
from wildtally.sources.workbooks import TRAIT_SHEET

AS_OF = date(2026, 8, 31)
SIGHTINGS = """\
scientificName,vernacularName,class,order,family,genus,species,taxonRank,eventDate,year,\
decimalLatitude,decimalLongitude,habitat
Ninox (Rhabdoglaux) strenua,Powerful Owl,Aves,Strigiformes,Strigidae,Ninox,Ninox strenua,species,\
2026-03-01T05:00:00+11:00,2026,-36.5,149.25,"hollow, ""old""
tree"
Ninox strenua,Big Owl,Aves,Strigiformes,Strigidae,Ninox,Ninox strenua,species,1992-04-12,1992,-36.0,NA,
Ninox strenua,Powerful Owl,Aves,Strigiformes,Strigidae,Ninox,Ninox strenua,species,1991-01-02,1991,,,
Vulpes vulpes,Fox,Mammalia,Carnivora,Canidae,Vulpes,Vulpes vulpes,species,2001-01-01,2001,,,
Vulpes vulpes,Fox,Mammalia,Carnivora,Canidae,Vulpes,Vulpes vulpes,species,2001-01-01,2001,,,
Vombatus ursinus,"Wombat, common",Mammalia,Diprotodontia,,Vombatus,Vombatus ursinus,species,1994,1994,,,Burrow
Scaptia,,Insecta,Diptera,,Scaptia,,genus,2026-05-05,2026,-36.75,149.5,
"""
EXPECTED = {
    "order_summary": """\
order,class,total_species,total_observations,proportion,order_description
Strigiformes,Aves,2,3,42.9,Powerful Owl
Carnivora,Mammalia,1,2,28.6,Fox
Diprotodontia,Mammalia,1,1,14.3,"Wombat, common"
Diptera,Insecta,1,1,14.3,Other Species
""",
    "class_summary": """\
class_display,num_observations,num_species,class_description
Aves,3,2,birds
Insecta,1,1,insects
Mammalia_other,1,1,other mammals
Grand Total,5,4,
""",
    "species_summary": """\
class_display,order,scientificName_clean,vernacularName,native_status,num_observations,most_recent_date
Aves,Strigiformes,Ninox strenua,Big Owl,Native,1,1992-04-12
Aves,Strigiformes,Ninox strenua,Powerful Owl,Native,2,2026-02-28
Mammalia_other,Carnivora,Vulpes vulpes,Fox,Introduced,2,2001-01-01
Mammalia_other,Diprotodontia,Vombatus ursinus,"Wombat, common",Native,1,1994-06-15
""",
    "key_species": """\
class,common_name,scientific_name,num_observations,most_recent_date
Aves,Big Owl,Ninox strenua,1,1992-04-12
Aves,Powerful Owl,Ninox strenua,2,2026-02-28
Mammalia – other,"Wombat, common",Vombatus ursinus,1,
""",
    "at_risk_species": """\
class,order,scientificName,vernacularName,number_of_observations,most_recent_observation,aus_status,nsw_status,\
sensitive_generalised_gps,habitat_flag,at_risk_status,decimalLatitude,decimalLongitude
Aves,Strigiformes,Ninox strenua,Powerful Owl,3,2026-02-28,Not listed,Vulnerable,No,tree hollow,\
NSW: Vulnerable; Habitat: tree hollow,-36.25,149.25
Mammalia,Diprotodontia,Vombatus ursinus,"Wombat, common",1,,,,No,burrow,Habitat: burrow,,
""",
    "bird_trait_report": """\
scientific_name,common_name,most_recent_date,iucn_status,average_mass_g,primary_habitat,primary_diet,migratory,\
nest_type,nest_site
Ninox strenua,Powerful Owl,2026-02-28,LC,1463.75,Forest,Vertebrate,,"Sphere / globular, Mound",
""",
    "survey_map": """\
scientificName,vernacularName,class,order,family,eventDate,year,month,day,dataResourceName,recordedBy,\
samplingProtocol,decimalLatitude,decimalLongitude,dataGeneralizations,locality,verbatimLocality
Ninox (Rhabdoglaux) strenua,Powerful Owl,Aves,Strigiformes,Strigidae,2026-02-28,2026.0,,,,,,-36.5,149.25,,,
Scaptia,,Insecta,Diptera,,2026-05-05,2026.0,,,,,,-36.75,149.5,,,
""",
    "species_timeline": """\
scientificName,vernacularName,class,order,family,eventDate
Ninox strenua,Powerful Owl,Aves,Strigiformes,Strigidae,1991-01-02
Ninox strenua,Big Owl,Aves,Strigiformes,Strigidae,1992-04-12
""",
}
REMARKS = {
    "at_risk_species": [
        "Species at risk: 2",
        "Aves Strigiformes Ninox strenua Powerful Owl 3",
        "Wombat, common",
    ],
    "survey_map": [
        "2 rows from 2026-02-28 to 2026-05-05",
        "As of 2026-08-31, with a cutoff of 2026-02-28",
    ],
    "species_timeline": [
        "loaded 7 0",
        "species_rank 6 1",
        "native 4 2",
        "dated_named 3 1",
        "repeated_species 2 1",
    ],
}
TRAIT_WORKBOOK = {
    "Birds": [
        ["Banner"],
        [*TRAIT_SHEET.texts.values(), *TRAIT_SHEET.numbers.values()],
        ["Ninox strenua", "LC", "Forest", "Vertebrate", 1463.75, "NA"],
    ],
    "Nest Details": [
        ["Latin.Name", "NestType_M", "NestType_SP", "NestType_BU"],
        ["Ninox strenua", 1, 1, 2],
    ],
}


@pytest.fixture
def download(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "sightings.csv").write_text(SIGHTINGS)
    return tmp_path / "in" / "sightings.csv"


@pytest.mark.parametrize("name", REPORTS)
def test_cli_writes_report_and_summary(name, spark, download, tmp_path, capsys):
    args = [
        "report",
        name,
        "--input",
        str(download),
        "--output",
        str(tmp_path),
        "--as-of",
        str(AS_OF),
    ]
    if name == "bird_trait_report":
        (tmp_path / "traits.xlsx").write_bytes(workbook(TRAIT_WORKBOOK))
        args += ["--workbook", str(tmp_path / "traits.xlsx")]
    cli.run(spark, cli.parse_args(args))
    assert read_csv_text(tmp_path / name) == EXPECTED[name]
    assert f"{EXPECTED[name].count('\n') - 1} rows" in (
        stdout := capsys.readouterr().out
    )
    assert (tmp_path / name / SUMMARY_FILENAME).read_text() == stdout
    assert all(remark in " ".join(stdout.split()) for remark in REMARKS.get(name, []))


def test_large_csv_with_bom_and_malformed_record_produces_same_report(
    spark, download, tmp_path, capsys
):
    malformed_row = "Bus dus,Wombat, common,Mammalia" + ",burrow" * 10
    download.write_bytes(codecs.BOM_UTF8 + f"{SIGHTINGS}{malformed_row}\n".encode())
    with temporary_settings(spark, {WHOLE_FILE_BYTES.key: 100}):
        publish_report(spark, "at_risk_species", str(download), str(tmp_path))
    assert read_csv_text(tmp_path / "at_risk_species") == EXPECTED["at_risk_species"]
    rejected_df = spark.read.parquet(f"{tmp_path}/at_risk_species_quarantine")
    assert to_tuples(rejected_df.drop("export_id")) == [
        (8, "too_many_fields", malformed_row.split(","))
    ]
    assert "Rejected records and files: 1" in capsys.readouterr().out


def test_publishes_nothing_on_invalid_encoding_or_missing_traits(
    spark, download, tmp_path
):
    output_dir = str(tmp_path / "out")
    with pytest.raises(MissingTraitsError):
        publish_report(
            spark, "bird_trait_report", make_sightings_df(spark, [{}]), output_dir
        )
    with pytest.raises(MissingTraitsError):
        suite.publish_report_suite(spark, str(download.parent), output_dir, AS_OF)
    download.write_bytes(SIGHTINGS.encode() + b"\xff")
    with pytest.raises(InputError, match="cannot be read as utf-8"):
        publish_report(spark, "survey_map", str(download), output_dir)
    assert not (tmp_path / "out").exists()


def test_missing_column_leaves_existing_report_unchanged(spark, download, tmp_path):
    publish_report(spark, "class_summary", str(download), str(tmp_path))
    mtimes_before = file_mtimes(tmp_path)
    with pytest.raises(MissingColumnsError, match="taxon_class"):
        publish_report(
            spark,
            "class_summary",
            make_sightings_df(spark, [{}]).drop("taxon_class"),
            str(tmp_path),
        )
    assert file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("encoding", "text"),
    [("utf-8", "Zoë – 🐾"), ("latin-1", "Zoë \x96"), ("cp1252", "Zoë – “€”")],
)
def test_csv_encodings(encoding, text, spark, tmp_path):
    content = f"locality,year,other\r\n{text},c. 5,x\r\nN/A,2e3\r\n".encode(encoding)
    (tmp_path / "a.csv").write_bytes(codecs.BOM_UTF8 + content)
    sightings_df = read_sighting_csv(spark, str(tmp_path), encoding).sightings.drop(
        "record_id"
    )
    assert to_tuples(sightings_df.select("locality", "event_year")) == [
        (text, None),
        (None, 2000.0),
    ]
    assert len(sightings_df.columns) == 2


def test_converts_declared_date_formats_to_iso_8601(spark):
    formats = ["YYYY-MM-DD hh:mm:ss", "DD/MM/YYYY", "MM/DD/YYYY", "D.M.YYYY h:mm"]
    parsed_rows = [
        ("2025-10-05 02:30:59", "2025-10-05T02:30:59Z", formats[0]),
        ("01/07/2019", "2019-07-01T00:00:00Z", formats[1]),
        ("07/18/2019", "2019-07-18T00:00:00Z", formats[2]),
        ("5.10.2025 2:30", "2025-10-05T02:30:00Z", formats[3]),
        ("2020-01-02", "2020-01-02", "iso"),
    ]
    unparseable = [
        None,
        "2019",
        "30/02/2019",
        "1/07/2019",
        " 01/07/2019",
        "01/07/2019\n",
        "2025-10-05 24:00:00",
    ]
    expected = parsed_rows + [
        (text, text, "none") for text in [*unparseable, "5x10x2025 2:30"]
    ]
    dates_df = recover_dates(
        make_sightings_df(spark, ({"event_date": row[0]} for row in expected)), formats
    )
    assert (
        to_tuples(dates_df.select("verbatim_event_date", "event_date", "date_format"))
        == expected
    )
    with pytest.raises(ValueError, match="date format"):
        recover_dates(dates_df, ["d/M/yyyy"])


def test_suite_supports_workbooks_date_formats_and_subdirectories(
    spark, download, tmp_path
):
    (download.parent / "2026").mkdir()
    extra_csv = "class,species,eventDate\nAves,Ninox strenua,18/07/2026\nAves,Tyto alba,2026-01-02 03:04:05\n"
    (download.parent / "2026" / download.name).write_text(extra_csv)
    (tmp_path / "traits.xlsx").write_bytes(workbook(TRAIT_WORKBOOK))
    options = [
        "--input",
        str(download.parent),
        "--output",
        f"{tmp_path}/out",
        "--workbook",
        f"{tmp_path}/traits.xlsx",
    ]
    options += ["--date-format", "DD/MM/YYYY", "--date-format", "YYYY-MM-DD hh:mm:ss"]
    cli.run(spark, cli.parse_args(["suite", *options]))
    expected = (
        EXPECTED["bird_trait_report"].replace("2026-02-28", "2026-07-18")
        + "Tyto alba,,2026-01-02,,,,,,,\n"
    )
    assert read_csv_text(tmp_path / "out" / "bird_trait_report") == expected


def test_proportions_round_half_to_even(spark):
    rows = [
        {"taxon_order": order, "taxon_class": "C", "scientific_name": "N"}
        for order in "a" + "b" * 15
    ]
    assert sorted(
        to_tuples(order_summary(make_sightings_df(spark, rows)).select("proportion"))
    ) == [(6.2,), (93.8,)]


def test_report_rules_adapt_to_missing_optional_columns(spark):
    lookups = Lookups(spark)
    fox = {
        "scientific_name": "Vulpes vulpes",
        "genus": "Vulpes",
        "taxon_rank": "species",
        "event_year": 2026.0,
    }
    fox |= {
        "event_date": "2026-06-01",
        "data_generalizations": "coarsened",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    sightings_df = make_sightings_df(
        spark,
        [fox, fox, {"scientific_name": "Ninox strenua", "vernacular_name": "Owl"}],
    )

    def count_sensitive(df):
        return (
            at_risk_species(df, lookups.statuses())
            .filter("sensitive_generalised_gps = 'Yes'")
            .count()
        )

    assert [
        count_sensitive(sightings_df),
        count_sensitive(sightings_df.drop("sensitivity", "habitat")),
    ] == [0, 1]
    genera = lookups.listed("introduced_genera")
    assert species_timeline(sightings_df, genera).rows.count() == 2
    assert (
        species_timeline(sightings_df.drop("establishment_means"), genera).rows.count()
        == 0
    )
    assert to_tuples(
        survey_map(sightings_df.drop("locality"), AS_OF).select(
            "locality", "recorded_by"
        )
    ) == [("", None)]
    unclassified_df = key_species(
        sightings_df.drop("taxon_class"), lookups.listed("watch")
    )
    assert to_tuples(unclassified_df) == [("", "Owl", "Ninox strenua", 1, None)]


def test_large_report_preserves_row_order_across_part_files(spark, data_dir, tmp_path):
    sightings_df = read_table(spark, data_dir, "occurrences")
    publish_report(spark, "species_timeline", sightings_df, str(tmp_path))
    single_file_csv = read_csv_text(tmp_path / "species_timeline")
    with temporary_settings(
        spark,
        {
            SINGLE_FILE_BYTES.key: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        publish_report(spark, "species_timeline", sightings_df, str(tmp_path))
    assert len(list(tmp_path.glob("species_timeline/part-*"))) > 1
    assert read_csv_text(tmp_path / "species_timeline") == single_file_csv


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_python_udfs_and_prune_columns(
    name, spark, data_dir, capsys
):
    report_input = ReportInput(
        read_table(spark, data_dir, "occurrences"), Lookups(spark, data_dir), AS_OF
    )
    report = REPORTS[name].build(report_input)
    (report.rows if isinstance(report, MeasuredFrame) else report).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        word in plan
        for word in (
            "Python",
            "Cartesian",
            "NestedLoop",
            "Window",
            "occurrence_remarks",
        )
    )
    assert name != "survey_map" or "GreaterThanOrEqual(event_date,2026-02-27)" in plan


def test_restarted_suite_skips_completed_reports(
    spark, download, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    workbook_path = tmp_path / "traits.xlsx"
    workbook_path.write_bytes(workbook(TRAIT_WORKBOOK))

    def run_suite(as_of=AS_OF):
        manifest_df = suite.publish_report_suite(
            spark,
            str(download.parent),
            str(output_dir),
            as_of,
            workbooks=str(workbook_path),
        )
        return {row[0]: row[1:] for row in to_tuples(manifest_df)}

    def fail_after_survey_map(spark, name, *args):
        result = publish_report(spark, name, *args)
        if name == "survey_map":
            raise InterruptedError
        return result

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(suite, "publish_report", fail_after_survey_map)
        run_suite()
    assert (
        not (output_dir / "survey_map" / suite.COMPLETION_MARKER).exists()
        and not (output_dir / "manifest").exists()
    )
    completed_mtimes = {
        path: mtime
        for path, mtime in file_mtimes(output_dir).items()
        if path.parent.name != "survey_map"
    }

    manifest = run_suite()
    assert completed_mtimes.items() <= file_mtimes(output_dir).items()
    assert manifest == {
        "order_summary": (4, 6, None),
        "class_summary": (4, 4, None),
        "species_summary": (4, 7, "2026-02-28"),
        "key_species": (3, 5, "2026-02-28"),
        "at_risk_species": (2, 13, "2026-02-28"),
        "bird_trait_report": (1, 10, "2026-02-28"),
        "survey_map": (2, 17, "2026-05-05"),
        "species_timeline": (4, 6, "2001-01-01"),
    }
    for name in ("at_risk_species", "bird_trait_report", "survey_map"):
        assert read_csv_text(output_dir / name) == EXPECTED[name]
    assert read_csv_text(output_dir / "manifest").count("\n") == 9
    assert run_suite(date(2030, 1, 1))["survey_map"] == (0, 17, None)
