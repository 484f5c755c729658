"""Jobs that run the operators on a data directory with production settings and return digests of their outputs."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, lit, sha2, size, to_json

from wildtally.files import output_folder
from wildtally.llm.byte_bpe import encode_texts, load_tokenizer
from wildtally.llm.exact_dedup import mark_exact_duplicates, normalise_whitespace
from wildtally.llm.html_text import extract_main_text
from wildtally.llm.jaccard_join import jaccard_join
from wildtally.llm.katz import fit_and_score
from wildtally.llm.licenses import scan_licenses
from wildtally.llm.mixing import MixSettings, mix_sources
from wildtally.llm.quality import evaluate_quality
from wildtally.llm.sharding import assign_shards, write_shards
from wildtally.llm.tables import read_corpus

SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(scale=1.5, max_epochs=2)


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_join(read_corpus(spark, data_dir))


def run_katz_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    held_out = expr("crc32(cast(doc_id AS string)) % 5 <=> 1")
    model, scores = fit_and_score(
        read_corpus(spark, data_dir), ~held_out, folder=output_dir
    )
    train_tokens = lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        (~scores.trained).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    return mix_sources(
        read_corpus(spark, data_dir), SOURCE_WEIGHTS, MIX_SETTINGS
    ).usage()


def run_ring_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards balanced by row count and return a manifest of the written rows."""
    sharded = assign_shards(read_corpus(spark, data_dir), SHARDS)
    return write_shards(
        sharded, f"{output_folder(spark, output_dir)}/shards"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def run_byte_bpe(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of the token ids and decoded bytes."""
    return encode_texts(
        read_corpus(spark, data_dir), load_tokenizer(ranks_file), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -1), 0)) AS chars_covered",
    )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning the retained copy's id and a digest of each document's normalised text."""
    docs = read_corpus(spark, data_dir).withColumn(
        "text_sha256", sha2(normalise_whitespace("text"), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rule and the cutoffs calibrated on the labels for its language."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, and all its matches as JSON."""
    scanned = scan_licenses(read_corpus(spark, data_dir))
    return scanned.withColumns(
        {"n_matches": size("matches"), "matches": to_json("matches")}
    )


def sql_definition(name: str) -> str:
    """Read the named DuckDB reference query from this directory. It specifies the output of a job or job step."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
