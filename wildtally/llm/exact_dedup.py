"""Exact deduplication using deterministic block ids and only DataFrame operations.

Each text is split into fixed-size blocks. Sorting groups identical blocks, and each gets the rank of its first
occurrence as its id (the ``name`` column). Adjacent ids are then paired and assigned new ids in the same way,
halving each sequence until one id remains. Two texts end with the same level and id if and only if their bytes
are equal: hashes are used only for partitioning, never to test equality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from wildtally.functions.columns import ColumnOrName, fill_null
from wildtally.llm.tables import KeyedTable, prepare_join_side, with_unique_key, save
from wildtally.llm.text import SPACE, bind
from wildtally.operators.joins import join_lookup
from wildtally.session import get_shuffle_partitions

BLOCK_BYTES = 2048
# Blocks with at most this many occurrences are not worth salting.
_SMALL_GROUP_SIZE = 100


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. The regex skips single spaces."""
    return regexp_replace(fill_null(text, ""), rf"{SPACE}(?:{SPACE}+|(?<! ))", " ")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing existing columns with those names.

    Texts of any length are compared after ``normalise_whitespace``, so null equals empty. Each duplicate group
    keeps the row with the smallest ``doc_id``, with nulls last. If that row is repeated, exactly one copy is kept.
    Empty input produces an empty result.
    """
    table = with_unique_key(docs)
    defaults = {"keep_id": col("doc_id"), "group_size": lit(1), "kept": lit(True)}
    marked_df = table.extended(
        prepare_join_side(_find_duplicates(table, block_bytes)), "left"
    )
    return marked_df.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their original columns unchanged."""
    table = with_unique_key(docs)
    return table.without(_find_duplicates(table, block_bytes).filter("NOT kept"))


def _find_duplicates(table: KeyedTable, block_bytes: int) -> DataFrame:
    """Return ``keep_id``, ``group_size`` and ``kept`` for each ``row`` whose text occurs more than once."""
    text_ids_df = save(
        _assign_text_ids(table.select("doc_id", "text"), block_bytes)
    ).rows
    groups_df = text_ids_df.groupBy("level", "name").agg(
        expr("min(row) AS keep_row"),
        expr("min(doc_id) AS keep_id"),
        expr("count(*) AS group_size"),
    )
    duplicates_df = join_lookup(
        text_ids_df, groups_df.filter("group_size > 1"), ["level", "name"]
    )
    return duplicates_df.selectExpr(
        "row", "keep_id", "group_size", "row = keep_row AS kept"
    )


def _assign_text_ids(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each text to one symbol, returning the ``level`` reached and that symbol's id as ``name``."""
    symbols_df = _flag_hot_blocks(_split_into_blocks(texts_df, block_bytes))
    level_dfs = []
    while True:
        ids_df, max_width = _assign_symbol_ids(symbols_df)
        level_dfs.append(
            ids_df.filter("width = 1").select(
                "row", "doc_id", lit(len(level_dfs)).alias("level"), "name"
            )
        )
        if max_width <= 1:
            return reduce(DataFrame.unionByName, level_dfs)
        symbols_df = _pair_symbols(ids_df.filter("width > 1"))


def _split_into_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with ``value``, ``position`` and ``width`` (block count). Empty text has one block."""

    def split_bytes(text_bytes: Column) -> Column:
        num_blocks = greatest(ceil(length(text_bytes) / block_bytes), lit(1)).cast(
            "int"
        )

        def build_block(position: Column) -> Column:
            value = substring(text_bytes, position * block_bytes + 1, block_bytes)
            return struct(
                position.alias("position"),
                num_blocks.alias("width"),
                value.alias("value"),
            )

        return transform(sequence(lit(0), num_blocks - 1), build_block)

    return texts_df.select(
        "row",
        "doc_id",
        inline(bind(normalise_whitespace("text").cast("binary"), split_bytes)),
    )


def _flag_hot_blocks(blocks_df: DataFrame) -> DataFrame:
    """Flag the most frequent blocks as hot keys (``busy``). Any other has under half an average partition's rows."""
    hashed_df = blocks_df.withColumn("hash", xxhash64("value"))
    frequent_df = (
        hashed_df.groupBy("hash").count().filter(f"count > {_SMALL_GROUP_SIZE}")
    )
    hot_keys_df = frequent_df.orderBy(desc("count")).limit(
        2 * get_shuffle_partitions(blocks_df.sparkSession)
    )
    flagged_df = hashed_df.join(broadcast(save(hot_keys_df).rows), "hash", "left")
    return flagged_df.withColumn("busy", col("count").isNotNull()).drop("hash", "count")


def _assign_symbol_ids(symbols_df: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with an integer id (``name``), shuffling values once. Also return the maximum width.

    Hot values are salted across partitions and get one id per salt. One representative (``witness``) per salt is
    then grouped by value, so that all copies resolve to the smallest id.
    """
    salt_expr = f"if(busy, pmod(xxhash64(row, position), {get_shuffle_partitions(symbols_df.sparkSession)}), 0)"
    salted_df = symbols_df.withColumn("salt", expr(salt_expr)).repartition(
        "value", "salt"
    )
    sorted_df = salted_df.sortWithinPartitions("value", "salt", "row", "position")
    ranked_df = sorted_df.withColumn("rank", monotonically_increasing_id())
    local_ids_df = ranked_df.withColumn(
        "name", expr("min(rank) OVER (PARTITION BY value, salt)")
    )
    local_ids_df = local_ids_df.withColumn(
        "witness", expr("if(busy AND rank = name, value, NULL)")
    ).drop("value", "salt", "rank")
    saved = save(
        local_ids_df, widest=fill_null(F.max("width"), 0), witnesses=count("witness")
    )

    ids_df = saved.rows.drop("witness")
    if saved.figures["witnesses"]:
        hot_ids_df = (
            saved.rows.filter("witness IS NOT NULL")
            .groupBy("witness")
            .agg(expr("collect_list(name) AS names"))
        )
        id_map_df = hot_ids_df.withColumn("agreed", array_min("names")).selectExpr(
            "explode(names) AS name", "agreed"
        )
        mapped_df = join_lookup(
            ids_df, id_map_df.filter("name != agreed"), ["name"], "left"
        )
        ids_df = mapped_df.withColumn("name", coalesce("agreed", "name")).drop("agreed")
    return ids_df, saved.figures["widest"]


def _pair_symbols(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent symbols for the next level. A pair inherits ``busy`` from its left id, which bounds its count."""
    left_id, right_id = (
        f"max(name) FILTER (WHERE position % 2 = {parity})" for parity in (0, 1)
    )
    pair_keys = [
        expr("int(position DIV 2) AS pair"),
        expr("int((width + 1) DIV 2) AS pairs"),
    ]
    paired_df = ids_df.groupBy("row", "doc_id", *pair_keys).agg(
        expr(f"struct({left_id} AS head, {right_id} AS tail) AS value"),
        expr("bool_or(busy AND position % 2 = 0) AS busy"),
    )
    return paired_df.withColumnsRenamed({"pair": "position", "pairs": "width"})
