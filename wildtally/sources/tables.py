"""Schemas and readers for a data folder's Parquet tables and for the lookup tables joined to sightings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildtally.rules import DEFAULT_SPECIES_LISTS, DEFAULT_STATUSES
from wildtally.schema import (
    NEST_SITE_COLUMNS,
    NEST_TYPE_COLUMNS,
    MissingTraitsError,
    sighting_schema,
)

TABLE_SCHEMAS = {
    "occurrences": f"record_id bigint, {sighting_schema()}, loaded_at timestamp",
    "occurrence_revisions": (
        f"revision_id bigint, record_id bigint, change_type string, revised_at timestamp, {sighting_schema()}"
    ),
    "identification_reviews": (
        "review_id bigint, record_id bigint, reviewed_at timestamp, reviewer string, verdict string, new_name string"
    ),
    "occurrence_exports": (
        "export_id bigint, file_name string, file_encoding string, received_at timestamp, file_bytes binary"
    ),
    "trait_workbooks": "workbook_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "boundary_files": "file_id bigint, file_name string, kml string",
    "reserves": "reserve_id bigint, reserve_name string, ring array<struct<lon: double, lat: double>>",
    "bird_traits": (
        "bird_species_id bigint, latin_name string, common_name string, taxon_order string, "
        "taxon_family string, iucn_status string, average_mass_g double, primary_habitat string, "
        "primary_diet string, migratory double, esi double, realms string"
    ),
    "bird_nests": ", ".join(
        [
            "latin_name string",
            *(f"{name} double" for name in NEST_TYPE_COLUMNS | NEST_SITE_COLUMNS),
        ]
    ),
    "species_statuses": "scientific_name string, aus_status string, nsw_status string",
    "species_lists": "list_name string, taxon_name string",
}

_DEFAULT_LOOKUP_ROWS = {
    "species_lists": [
        (name, taxon) for name, taxa in DEFAULT_SPECIES_LISTS.items() for taxon in taxa
    ],
    "species_statuses": list(DEFAULT_STATUSES),
}
LOOKUP_TABLES = (*_DEFAULT_LOOKUP_ROWS, "bird_traits", "bird_nests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that Spark has an accurate size estimate."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class Lookups:
    """Species lists, statuses and bird traits from ``data_dir``, or the built-in lists and statuses if it is unset."""

    spark: SparkSession
    data_dir: str | None = None
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)

    def using(self, **overrides: DataFrame) -> "Lookups":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(self, supplied={**self.supplied, **overrides})

    def table(self, name: str) -> DataFrame:
        if name in self.supplied:
            return self.supplied[name]
        if self.data_dir:
            return read_table(self.spark, self.data_dir, name)
        if name not in _DEFAULT_LOOKUP_ROWS:
            raise MissingTraitsError(
                "The bird report needs trait workbooks, or a data folder with traits and nests"
            )
        return create_small_dataframe(
            self.spark, _DEFAULT_LOOKUP_ROWS[name], TABLE_SCHEMAS[name]
        )

    def listed(self, list_name: str) -> DataFrame:
        """Return the taxon names on a species list as a single-column DataFrame, which may contain duplicates."""
        return (
            self.table("species_lists")
            .where(col("list_name") == list_name)
            .select("taxon_name")
        )

    def statuses(self) -> DataFrame:
        """Return ``scientific_name``, ``aus_status`` and ``nsw_status`` for each threatened species."""
        return self.table("species_statuses").select(
            "scientific_name", "aus_status", "nsw_status"
        )

    def threatened(self) -> DataFrame:
        """Return the scientific names of threatened species as a single-column DataFrame."""
        return self.table("species_statuses").select("scientific_name")
