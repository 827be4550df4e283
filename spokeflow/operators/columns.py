"""Helpers for building and projecting DataFrame columns."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Columns = TypeVar("Columns")


def built_once(build: Callable[[], Columns]) -> Callable[[], Columns]:
    """Cache an expression builder's result for the lifetime of the SparkContext.

    Large expressions take thousands of JVM calls, which a stream would repeat every micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown for expensive expressions.

    Catalyst inlines an expression into every filter it pushes below a projection, which would parse
    the same text repeatedly. It never pushes a filter below the generator that produces its column.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )
