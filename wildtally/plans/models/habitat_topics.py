"""Extract topics from free-text habitat notes and assign each species its dominant topic.

Single notes are a few words long, so they are pooled by species. A species-word association measures how far the
observed count exceeds the count expected from the word's overall frequency. Topics come from a non-negative matrix
factorisation of those associations with MLlib's ALS. Both factors stay distributed, so the vocabulary is not capped.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, broadcast, explode, expr, lit

from wildtally.files import output_folder
from wildtally.functions.text import words
from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.clustering import SEED
from wildtally.operators.joins import join_lookup
from wildtally.operators.numbering import top_k_per_group, add_global_row_number
from wildtally.session import run_concurrently
from wildtally.sinks.tables import write_table
from wildtally.sources.tables import read_table

WORDS_PER_LABEL = 6
FACTORISATION_STEPS = 9
ENTRIES_PER_BLOCK = 2_000_000
# Function words that carry no habitat information.
STOP_WORDS = ("after", "along", "and", "beside", "from", "near", "the", "under", "with")


def extract_habitat_topics(
    sightings: DataFrame, topics: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return the dominant topic of each species with habitat notes, and each word's weight in each topic.

    ``topic_share`` is the dominant topic's fraction of the total topic weight in the species' notes. A species
    whose words belong to no topic has a null ``topic_no``.
    """
    word_counts = checkpoint_with_stats(
        sightings.filter("species IS NOT NULL AND habitat IS NOT NULL")
        .groupBy("species", "habitat")
        .count()
        .withColumn(
            "word", explode(array_except(words("habitat"), lit(list(STOP_WORDS))))
        )
        .groupBy("species", "word")
        .agg(F.sum("count").alias("uses")),
        total=expr("coalesce(sum(uses), 1)"),
    )
    word_factors = checkpoint_with_stats(_factorise(word_counts, topics))
    topic_weights = word_factors.rows.selectExpr(
        "word", "posexplode(weights) AS (topic_no, weight)"
    ).filter("weight > 0")
    candidates = topic_weights.selectExpr(
        "topic_no", "word", "weight AS score", f"{WORDS_PER_LABEL} AS depth"
    )
    labels = (
        top_k_per_group(
            candidates, ["topic_no"], "word", WORDS_PER_LABEL, word_factors.count
        )
        .groupBy("topic_no")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ', ') AS topic_words"
            )
        )
    )

    topic_score_exprs = [
        f"round(sum(uses * weights[{topic}]), 3)" for topic in range(topics)
    ]
    max_score_sql = f"nullif(array_max(array({', '.join(topic_score_exprs)})), 0)"
    species_topics = (
        join_lookup(word_counts.rows, word_factors, ["word"], "left")
        .groupBy("species")
        .agg(
            F.sum("uses").alias("words_read"),
            expr(
                f"int(array_position(array({', '.join(topic_score_exprs)}), {max_score_sql})) - 1 AS topic_no"
            ),
            expr(
                f"try_divide({max_score_sql}, {' + '.join(topic_score_exprs)}) AS topic_share"
            ),
        )
    )
    return (
        species_topics.join(broadcast(labels), "topic_no", "left").select(
            *species_topics.columns, "topic_words"
        ),
        topic_weights,
    )


def _factorise(word_counts: MeasuredFrame, topics: int) -> DataFrame:
    """Fit ALS and return the topic ``weights`` of every ``word`` positively associated with at least one species."""

    def compute_indexed_totals(column: str) -> MeasuredFrame:
        return add_global_row_number(
            word_counts.rows.groupBy(column).agg(F.sum("uses").alias(f"of_{column}")),
            [column],
            f"{column}_no",
        )

    species, vocabulary = run_concurrently(
        word_counts.rows.sparkSession,
        [
            lambda: compute_indexed_totals("species"),
            lambda: compute_indexed_totals("word"),
        ],
    )
    rating_sql = f"sqrt(uses) - sqrt(of_species / {word_counts.figures['total']}D * of_word) AS rating"
    indexed_counts = join_lookup(
        join_lookup(word_counts.rows, species, ["species"]), vocabulary, ["word"]
    )
    ratings = checkpoint_with_stats(
        indexed_counts.selectExpr(
            "species_no AS user", "word_no AS item", rating_sql
        ).filter("rating > 0")
    )
    if not ratings.count:
        return vocabulary.rows.selectExpr(
            "word", f"array_repeat(0D, {topics}) AS weights"
        )
    # Block counts affect the random initialisation, so derive them from the data size only.
    block_params = dict.fromkeys(
        ["numUserBlocks", "numItemBlocks"], ratings.count // ENTRIES_PER_BLOCK + 2
    )
    als = ALS(
        rank=topics,
        maxIter=FACTORISATION_STEPS,
        implicitPrefs=True,
        nonnegative=True,
        seed=SEED,
        **block_params,
    )
    weights_sql = "transform(features, weight -> round(double(weight), 3)) AS weights"
    factors = als.fit(ratings.rows).itemFactors.selectExpr(
        "bigint(id) AS word_no", weights_sql
    )
    return factors.join(vocabulary.rows, "word_no").select("word", "weights")


def run_habitat_text_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and write habitat topics, and tag each species with its dominant topic."""
    species_topics, topic_weights = extract_habitat_topics(
        read_table(spark, data_dir, "occurrences")
    )
    write_table(topic_weights, f"{output_folder(spark, output_dir)}/habitat_topics")
    return species_topics
