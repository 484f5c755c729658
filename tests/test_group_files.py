"""Tests for CSV writers that partition output by high-cardinality keys."""

from pyspark.sql.functions import asc_nulls_last, lit

from tests.support import read_csv_text
from wildtally.operators.checkpoints import checkpoint_with_stats
from wildtally.sinks.csv_files import (
    write_csv,
    write_csv_per_group,
    write_csv_per_source,
)
from wildtally.sources.tables import create_small_dataframe

TEXTS = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines\r\n",
    "back\\slash",
    "#1",
    "🦉\t",
]
NUMBERS = [None, float("nan"), 1e-7, -0.5]


def test_write_csv_per_group_matches_write_csv_without_sidecar_files(spark, tmp_path):
    rows = [
        (area, 1, text, number, text)
        for area in (-1, 2, None)
        for text in TEXTS
        for number in NUMBERS
    ]
    reports_df = create_small_dataframe(
        spark, rows, "area long, part int, name string, share double, note string"
    )
    partition_cols = ["area", "part"]
    headers = {"name": 'Name, "as given"', "share": "share.of"}
    actual_dir = tmp_path / "own reports"
    expected_dir = tmp_path / "usual"
    write_csv_per_group(
        checkpoint_with_stats(reports_df.withColumn("part", lit(9))),
        str(actual_dir),
        partition_cols,
        [],
        headers,
    )
    write_csv_per_group(
        checkpoint_with_stats(reports_df), str(actual_dir), partition_cols, [], headers
    )
    sorted_df = reports_df.coalesce(1).sortWithinPartitions(
        *partition_cols, *map(asc_nulls_last, reports_df.columns[2:])
    )
    write_csv(sorted_df, str(expected_dir), headers, partition_cols)

    def read_partitions(root):
        return {
            folder.relative_to(root): read_csv_text(folder)
            for folder in root.glob("*/*")
        }

    assert len(read_partitions(actual_dir)) == 3 and read_partitions(
        actual_dir
    ) == read_partitions(expected_dir)
    assert {path.suffix for path in actual_dir.glob("*/*/*")} == {".csv"} and (
        actual_dir / "_SUCCESS"
    ).exists()


def test_write_csv_per_source_matches_write_csv_with_one_file_per_partition(
    spark, tmp_path
):
    rows = [
        (text, source, number)
        for source in (-1, 2**63 - 1, None)
        for text in TEXTS
        for number in NUMBERS
    ] * 2
    reports_df = create_small_dataframe(
        spark, rows, "name string, source long, share double"
    )
    headers = {"name": "Name"}
    actual_dir = tmp_path / "own reports"
    expected_dir = tmp_path / "usual"
    write_csv_per_source(
        checkpoint_with_stats(reports_df), str(actual_dir), "source", ["share"], headers
    )
    sorted_df = reports_df.coalesce(1).sortWithinPartitions(
        "source", *map(asc_nulls_last, ["share", "name"])
    )
    write_csv(sorted_df, str(expected_dir), headers, ["source"])

    def read_partitions(root):
        return {folder.name: read_csv_text(folder) for folder in root.glob("source=*")}

    assert len(read_partitions(actual_dir)) == 3 and read_partitions(
        actual_dir
    ) == read_partitions(expected_dir)
    assert [path.suffix for path in actual_dir.glob("*/*")] == [".csv"] * 3


def test_write_csv_per_source_removes_stale_partitions_on_rerun(spark, tmp_path):
    for sources in ([1, 2], [2], []):
        reports_df = create_small_dataframe(
            spark, [(source, "Owl") for source in sources], "source long, name string"
        )
        write_csv_per_source(
            checkpoint_with_stats(reports_df), str(tmp_path), "source", ["name"]
        )
        assert sorted(path.parent.name for path in tmp_path.glob("*/*.csv")) == [
            f"source={source}" for source in sources
        ]
        assert (tmp_path / "_SUCCESS").exists()
