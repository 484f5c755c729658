"""The sighting schema, its CSV headers, and the columns required by each report."""

from collections.abc import Collection, Iterable

from wildtally.rules import NEST_SITES, NEST_TYPES

# Maps each table column name to its Darwin Core CSV header.
SIGHTING_HEADERS = {
    "scientific_name": "scientificName",
    "vernacular_name": "vernacularName",
    "kingdom": "kingdom",
    "phylum": "phylum",
    "taxon_class": "class",
    "taxon_order": "order",
    "taxon_family": "family",
    "genus": "genus",
    "species": "species",
    "taxon_rank": "taxonRank",
    "establishment_means": "establishmentMeans",
    "event_date": "eventDate",
    "event_year": "year",
    "event_month": "month",
    "event_day": "day",
    "latitude": "decimalLatitude",
    "longitude": "decimalLongitude",
    "sensitivity": "sensitive",
    "data_generalizations": "dataGeneralizations",
    "habitat": "habitat",
    "data_resource_name": "dataResourceName",
    "recorded_by": "recordedBy",
    "sampling_protocol": "samplingProtocol",
    "locality": "locality",
    "verbatim_locality": "verbatimLocality",
    "occurrence_remarks": "occurrenceRemarks",
    "basis_of_record": "basisOfRecord",
    "individual_count": "individualCount",
}
SIGHTING_COLUMNS = tuple(SIGHTING_HEADERS)
NUMERIC_COLUMNS = (
    "event_year",
    "event_month",
    "event_day",
    "latitude",
    "longitude",
    "individual_count",
)

TRAIT_COLUMNS = (
    "iucn_status",
    "average_mass_g",
    "primary_habitat",
    "primary_diet",
    "migratory",
)
NEST_TYPE_COLUMNS = {
    f"nest_type_{code.lower()}": label for code, label in NEST_TYPES.items()
}
NEST_SITE_COLUMNS = {
    f"nest_sbs_{code.lower()}": label for code, label in NEST_SITES.items()
}

_TAXON_COLUMNS = ("taxon_class", "taxon_order", "scientific_name", "vernacular_name")
REQUIRED_COLUMNS = {
    "order_summary": _TAXON_COLUMNS,
    "class_summary": ("taxon_class", "scientific_name"),
    "species_summary": (*_TAXON_COLUMNS, "event_date"),
    "key_species": ("scientific_name", "vernacular_name", "event_date"),
    "at_risk_species": (*_TAXON_COLUMNS, "event_date", "latitude", "longitude"),
    "bird_trait_report": ("taxon_class", "species", "vernacular_name", "event_date"),
    "survey_map": (),
    "species_timeline": (
        *_TAXON_COLUMNS,
        "taxon_family",
        "genus",
        "taxon_rank",
        "event_date",
        "event_year",
    ),
}
# A required column may be missing if its fallback column is present.
FALLBACK_COLUMNS = {"genus": "establishment_means"}


class InputError(ValueError):
    """Raised when a report's input is invalid, before any output is written."""


class MissingColumnsError(InputError):
    """Raised when the input is missing columns that a report requires."""


class MissingTraitsError(InputError):
    """Raised when the bird report is missing its trait or nest data source."""


def require_columns(report: str, available_columns: Collection[str]) -> None:
    """Raise ``MissingColumnsError`` if a column required by ``report`` is missing and no fallback is available."""
    missing = [
        f"{name} ({SIGHTING_HEADERS[name]})"
        for name in REQUIRED_COLUMNS[report]
        if name not in available_columns
        and FALLBACK_COLUMNS.get(name) not in available_columns
    ]
    if missing:
        raise MissingColumnsError(f"{report} cannot run without: {', '.join(missing)}")


def sighting_schema(columns: Iterable[str] = SIGHTING_COLUMNS) -> str:
    """Return the schema of the given sighting columns as a DDL string."""
    return ", ".join(
        f"{name} {'double' if name in NUMERIC_COLUMNS else 'string'}"
        for name in columns
    )
