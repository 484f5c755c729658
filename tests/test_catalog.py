import inspect
from pathlib import Path

from wildtally import cli
from wildtally.catalog import jobs


def test_docs_list_every_job():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in jobs().items()
        if f"`{name}` | {inspect.getdoc(job)}" not in docs
    ] == []


def test_cli_passes_only_supported_options_to_job(spark, data_dir, tmp_path):
    for name in ("survey_map_tiles", "name_cleaning_variants"):
        options = [
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
            "--as-of",
            "2099-01-01",
        ]
        cli.run(spark, cli.parse_args(["run", name, *options]))
    assert (tmp_path / "survey_map_tiles" / "_SUCCESS").exists()
    assert spark.read.parquet(f"{tmp_path}/results/survey_map_tiles").isEmpty()
    assert not spark.read.parquet(
        f"{tmp_path}/results/name_cleaning_variants"
    ).isEmpty()
