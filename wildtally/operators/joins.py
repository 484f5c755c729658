"""Skew-resistant joins between a large fact table and a lookup table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from wildtally.functions.columns import fill_null
from wildtally.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with_stats,
)
from wildtally.session import BROADCAST_BYTES, TASK_ROWS

# Cap the number of salted keys to bound their broadcast size. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# A stream's keys cannot be counted in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16
_LIST_BLOCK_SIZE = 1_000
# The Bloom filter's false positive rate is about 1 in 30, and rises once the filter reaches its maximum size.
_KEYS_PER_BLOOM_WORD = 8
_MAX_BLOOM_WORDS = 2_000_000


def is_small(table: MeasuredFrame) -> bool:
    """Return whether a table is small enough to broadcast."""
    return table.size_bytes <= BROADCAST_BYTES.of(table.rows.sparkSession)


def broadcast_if_small(table: MeasuredFrame) -> DataFrame:
    """Return the rows with a broadcast hint if their measured size allows. Intended for joins without key skew."""
    return broadcast(table.rows) if is_small(table) else table.rows


def split_by_bloom_filter(
    facts: DataFrame, lookup: MeasuredFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows that may match ``lookup`` and rows that definitely do not, without shuffling them."""
    return build_bloom_splitter(lookup, on)(facts)


def build_bloom_splitter(
    lookup: MeasuredFrame, on: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function like ``split_by_bloom_filter`` that reuses one filter across several tables.

    The Bloom filter is stored as a table of bounded size: each lookup key sets four bits of one word.
    """
    num_words = min(lookup.count // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    dtypes = dict(lookup.rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in on)})"
    )
    word_index = expr(f"shiftrightunsigned({key_hash}, 24) % {num_words}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    bloom_filter = checkpoint(
        lookup.rows.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
    )
    might_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")

    def split(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined = facts.withColumn("_word", word_index).join(
            broadcast(bloom_filter), "_word", "left"
        )
        return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
            ~might_match
        ).drop("_word", "_bits")

    return split


def build_semi_join_filter(
    lookup_keys: MeasuredFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter that keeps rows matching ``lookup_keys``. Most unmatched rows are never shuffled."""
    on = lookup_keys.rows.columns
    keys_df = broadcast_if_small(lookup_keys)
    split = None if is_small(lookup_keys) else build_bloom_splitter(lookup_keys, on)
    return (
        lambda df: (split(df)[0] if split else df)
        .join(keys_df, on, "left_semi")
        .select(*df.columns)
    )


def bloom_filtered_join(
    facts: DataFrame, lookup: MeasuredFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join in which most unmatched facts skip the shuffle. Assumes no key skew."""
    if is_small(lookup):
        return facts.join(broadcast(lookup.rows), list(on), how)
    candidates, unmatched = split_by_bloom_filter(facts, lookup, on)
    joined = candidates.join(lookup.rows, list(on), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a computed lookup table whose size Spark cannot know at planning time.

    The lookup is checkpointed and measured. If it is small it is broadcast and ``facts`` is not shuffled at all;
    otherwise the join is salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    measured_lookup = (
        lookup if isinstance(lookup, MeasuredFrame) else checkpoint_with_stats(lookup)
    )
    return join_with_size_bound(
        facts, measured_lookup.rows, measured_lookup.size_bytes, on, how
    )


def join_with_size_bound(
    facts: DataFrame,
    lookup: DataFrame,
    max_bytes: int,
    on: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, given a lookup of at most ``max_bytes``. See ``salted_join`` for ``counted``."""
    if max_bytes <= BROADCAST_BYTES.of(facts.sparkSession):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, counted)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``facts`` in proportion to its row count.

    The lookup rows of a hot key are replicated once per salt. A fact row's salt is derived from its source
    partition ID, which also spreads out identical rows. Hot keys are detected in a pass over ``facts``,
    or over ``counted``, a table with the same keys that is cheaper to read.
    """
    on = list(on)
    if facts.isStreaming:
        salted_facts = facts.withColumn(
            "_salt", spark_partition_id() % STREAM_SALT_BUCKETS
        )
        salted_lookup = lookup.withColumn(
            "_salt", explode(lit(list(range(STREAM_SALT_BUCKETS))))
        )
        return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")
    task_rows = TASK_ROWS.of(facts.sparkSession)
    counted = facts if counted is None else counted
    salt_counts = counted.groupBy(*on).agg(
        expr(f"int(ceil(count(*) / {task_rows})) AS _salts")
    )
    hot_keys = broadcast(
        checkpoint(
            salt_counts.filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    # Null join keys never match, so these rows can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salt = expr(
        f"if({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_salts, 1))"
    )
    all_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    salted_facts = (
        facts.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    )
    salted_lookup = (
        lookup.join(hot_keys, on, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def filter_in_list(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in the single-column table ``names``.

    Lists are stored tables, so Spark knows their size and broadcasts them when they are small.
    """
    return df.join(names.toDF(column), column, "left_semi")


def flag_in_list(
    df: DataFrame, column: str, names: DataFrame, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether ``column`` is in the single-column table ``names``."""
    flagged_names = names.toDF(column).distinct().withColumn(flag_col, lit(True))
    return df.join(flagged_names, column, "left").withColumn(
        flag_col, fill_null(flag_col, False)
    )


def cross_join_names(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct non-null values of the single-column table ``names``, of any length.

    The names are grouped into blocks of bounded size, which are joined to each row by block ID.
    """
    distinct_names = checkpoint_with_stats(names.toDF(column).dropna().distinct())
    num_blocks = distinct_names.count // _LIST_BLOCK_SIZE + 1
    block_id = pmod(F.hash(column), num_blocks).alias("_block")
    name_blocks = distinct_names.rows.groupBy(block_id).agg(
        collect_list(column).alias(column)
    )
    replicated = df.withColumn(
        "_block", expr(f"explode(sequence(0, {num_blocks - 1}))")
    )
    joined = join_with_size_bound(
        replicated, name_blocks, distinct_names.size_bytes, ["_block"]
    )
    return joined.select(*df.columns, explode(column).alias(column))
