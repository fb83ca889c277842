"""Top-k per group.

``row_number() <= k`` over a window lets Spark place a partial
``WindowGroupLimit`` before the shuffle, so each task sends at most ``k`` rows
per group and a hot group never moves all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``order`` must end with enough columns to make the result deterministic;
    exact duplicates still take separate ranks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
