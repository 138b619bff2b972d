"""Top-k with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as TakeOrderedAndProject: every task keeps its own k best rows and
    only those reach the final merge, so memory is O(k) per task.
    """
    return df.orderBy(*order).limit(k)
