"""Pipeline from raw documents to token ids: quality filtering, exact and near deduplication, mixing and encoding.

Each stage consumes the full output of the previous stage. Null, empty and very long texts, null and duplicate ids
and empty tables are handled as documented by the stage's operator. Extra columns pass through all stages except
the last unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from wildtally.files import output_folder
from wildtally.llm.byte_bpe import encode_texts, load_tokenizer, save_encoded
from wildtally.llm.exact_dedup import drop_exact_duplicates
from wildtally.llm.jaccard_join import drop_near_duplicates
from wildtally.llm.mixing import mix_sources
from wildtally.llm.quality import drop_low_quality
from wildtally.llm.queries import MIX_SETTINGS, SOURCE_WEIGHTS
from wildtally.llm.tables import read_corpus


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using thresholds certified on the ``labels`` table in ``sf_dir``."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning a row with the sampled text for each epoch that includes a document."""
    mixed_df = mix_sources(docs, SOURCE_WEIGHTS, MIX_SETTINGS).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether they decode back to the original text."""
    hashed_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        expr("sha2(coalesce(text, ''), 256) AS digest"),
    )
    passthrough_cols = ["doc_id", "lang", "source", "digest"]
    encoded_df = encode_texts(
        hashed_df, load_tokenizer(), passthrough_cols, offsets=False, round_trip=True
    )
    output_exprs = [
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) = digest AS round_trips",
    ]
    return save_encoded(
        encoded_df.selectExpr("doc_id", "lang", "source", *output_exprs)
    )


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_first_near_copies),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each writes a new Parquet table that the next stage reads."""
    output_root = output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs
