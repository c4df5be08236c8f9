"""A predicate pushdown barrier that prevents expensive columns from being evaluated twice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from re-evaluating them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into it.
    It cannot do that through a generator, so the columns are routed through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )
