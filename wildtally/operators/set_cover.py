"""Greedy set cover."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.functions import col, desc

from wildtally.operators.checkpoints import MeasuredFrame, checkpoint_with_stats
from wildtally.operators.joins import join_lookup
from wildtally.session import TASK_ROWS


def greedy_set_cover(
    memberships: MeasuredFrame, set_col: str, item_col: str
) -> Iterator[tuple[int, int]]:
    """Yield each selected set's id and number of newly covered items, given distinct (integer set id, item) pairs.

    Each iteration selects the set with the most uncovered items, breaking ties by smallest id. Iterations run
    as Spark jobs while many pairs remain. Early selections remove the most frequent items, and once the remaining
    row count is small enough, the pairs are collected and processed on the driver.
    """
    while memberships.count > TASK_ROWS.of(memberships.rows.sparkSession):
        best_set, num_covered = (
            memberships.rows.groupBy(set_col)
            .count()
            .orderBy(desc("count"), set_col)
            .first()
        )
        yield best_set, num_covered
        covered_items = memberships.rows.where(col(set_col) == best_set).select(
            item_col
        )
        memberships = checkpoint_with_stats(
            join_lookup(memberships.rows, covered_items, [item_col], "left_anti")
        )
    yield from _finish_cover_locally(
        memberships.rows.toArrow().to_pandas(), set_col, item_col
    )


def _finish_cover_locally(
    uncovered: pd.DataFrame, set_col: str, item_col: str
) -> Iterator[tuple[int, int]]:
    uncovered[item_col] = uncovered[item_col].factorize()[0]
    while len(uncovered):
        set_sizes = uncovered.groupby(set_col).size()
        best_set = set_sizes.idxmax()
        yield int(best_set), int(set_sizes[best_set])
        uncovered = uncovered[
            ~uncovered[item_col].isin(
                uncovered.loc[uncovered[set_col] == best_set, item_col]
            )
        ]
