"""Resolve WARC revisits to the responses that a crawler did not store again because they were not modified.

Captures are sorted by canonical URL and time, without their payloads. Each revisit is then matched to the last
full response before it in that order. The sorted rows are partitioned evenly regardless of URL boundaries, and the
last response from earlier partitions is carried forward, so even a URL with a third of all captures causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    lower,
    split,
    transform,
    when,
)

from wildtally.llm.tables import with_unique_key, save, save_sorted
from wildtally.llm.text import bind
from wildtally.llm.warc import header_fields, header_value, with_canonical_url
from wildtally.operators.joins import salted_join

# Headers of a 304 that do not update a stored response (RFC 9111, 3.1 and 3.2): hop-by-hop headers
# and those that describe the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_REVISIT = "coalesce(warc_type = 'revisit' OR warc_type = 'response' AND http_status = 304, false)"
_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND http_status = 200 AND truncated IS NOT TRUE"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in the parsed WARC ``records``, with the response it refers to.

    A revisit is a ``revisit`` record or a stored 304. Its source is the latest strictly earlier, untruncated 200
    response with the same canonical URL. Timestamp ties go to the greatest ``record_id``, with null treated as
    greatest. The ``outcome`` is one of:

    - ``resolved``: the first validator present in both (ETag, Last-Modified, then payload digest) matches. The
      row has the source's ``payload``, and its ``headers`` merged with the revisit's updatable headers.
    - ``validator_mismatch``: that validator differs, so the server referred to a version other than the source.
    - ``unverified``: they have no validator in common.
    - ``no_earlier_response``, or ``unplaced`` for a revisit without a valid URL or timestamp.

    Only resolved rows have headers and a payload, which may be empty or of any length. Duplicate revisits each
    get a row, and duplicate responses do not cause join fan-out. Other records and columns are ignored, and input
    without revisits gives empty output.
    """
    metadata_columns = ["record_id", "captured_at", "payload_digest", "http_headers"]
    # Checkpoint because archives are expensive to parse, and column pruning lets later reads skip the payloads.
    parsed = save(
        records.select(
            *metadata_columns,
            "target_uri",
            "payload",
            "warc_type",
            "http_status",
            "truncated",
        )
    ).rows
    table = with_unique_key(parsed, "record_id", "payload")
    type_flags = [
        expr(f"{_IS_REVISIT} AS is_revisit"),
        expr(f"{_IS_FULL_RESPONSE} AS is_full"),
    ]
    captures = table.select(
        *metadata_columns, "target_uri", "payload", *type_flags
    ).filter("is_revisit OR is_full")
    capture_metadata = save(
        with_canonical_url(captures.drop("payload"), "target_uri")
    ).rows

    sources = _as_of_join_sources(
        capture_metadata.select("row", "canonical_url", "captured_at", "is_revisit")
    )
    revisits = save(
        capture_metadata.filter("is_revisit").join(sources, "row", "left")
    ).rows
    source_columns = (
        col(name).alias(f"source_{name}") for name in ["row", *metadata_columns]
    )
    responses = captures.filter("is_full").select("payload", *source_columns)
    joined = salted_join(revisits, responses, ["source_row"], "left")

    outcome = (
        when(expr("canonical_url IS NULL OR captured_at IS NULL"), "unplaced")
        .when(col("source_row").isNull(), "no_earlier_response")
        .otherwise(bind(_validators_match(), _validation_outcome))
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "captured_at",
        "outcome",
        "source_record_id",
        "source_captured_at",
        when(
            is_resolved,
            _merged(
                header_fields("source_http_headers"), header_fields("http_headers")
            ),
        ).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _as_of_join_sources(captures: DataFrame) -> DataFrame:
    """Find the ``source_row`` of each revisit ``row`` with an as-of join on URL, omitting unmatched revisits."""
    valid_captures = captures.filter(
        "canonical_url IS NOT NULL AND captured_at IS NOT NULL"
    )
    sorted_df = save_sorted(
        valid_captures, ["canonical_url", "captured_at", desc("is_revisit"), "row"]
    ).rows
    sorted_df = sorted_df.withColumn(
        "response", expr("if(is_revisit, NULL, struct(seat, canonical_url, row))")
    )
    last_responses = sorted_df.groupBy("part").agg(F.max("response").alias("closing"))
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover = last_responses.selectExpr(
        "part", f"last(closing, true) OVER (ORDER BY part {frame}) AS inherited"
    )
    latest_sql = "coalesce(last(response, true) OVER (PARTITION BY part ORDER BY seat), inherited)"
    forward_filled = sorted_df.join(broadcast(carryover), "part").withColumn(
        "latest", expr(latest_sql)
    )
    matched = forward_filled.filter(
        "is_revisit AND latest.canonical_url = canonical_url"
    )
    return matched.selectExpr("row", "latest.row AS source_row")


def _validators_match() -> Column:
    """Compare the first shared validator, or return null if there is none.

    A revisit's weak ETag matches a weak or strong source ETag; a strong ETag requires an exact match.
    """
    (etag, source_etag), (modified, source_modified) = (
        [
            header_value(headers, name)
            for headers in ("http_headers", "source_http_headers")
        ]
        for name in ("ETag", "Last-Modified")
    )
    etag_matches = bind(
        source_etag, lambda stored: etag.isin(stored, concat(lit("W/"), stored))
    )
    return coalesce(
        etag_matches,
        modified == source_modified,
        col("payload_digest") == col("source_payload_digest"),
    )


def _validation_outcome(agree: Column) -> Column:
    return (
        when(agree, "resolved")
        .when(~agree, "validator_mismatch")
        .otherwise("unverified")
    )


def _merged(stored: Column, incoming: Column) -> Column:
    """Append the updatable ``incoming`` headers to ``stored``, dropping stored headers with the same names."""

    def get_names(fields: Column) -> Column:
        return transform(fields, lambda field: lower(field["name"]))

    def filter_updatable(fields: Column) -> Column:
        # The Connection header lists additional hop-by-hop headers.
        hop_by_hop = array_join(
            F.filter(fields, lambda field: lower(field["name"]) == "connection").value,
            ",",
        )
        excluded = concat(
            lit(list(NON_UPDATABLE_HEADERS)), split(lower(hop_by_hop), r"\s*,\s*")
        )
        return _drop_headers(fields, excluded)

    return bind(
        bind(incoming, filter_updatable),
        lambda updates: concat(_drop_headers(stored, get_names(updates)), updates),
    )


def _drop_headers(fields: Column, names: Column) -> Column:
    return bind(
        names,
        lambda excluded: F.filter(
            fields, lambda field: ~array_contains(excluded, lower(field["name"]))
        ),
    )
