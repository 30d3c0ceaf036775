"""Projection and aggregation with named SQL expressions, and lineage truncation."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortlake.session import get_shared_folder

# Parquet write options for rows that each hold many records. Writers and readers buffer an entire
# row group in memory, and a row group cannot be split across tasks.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 8,
}


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS `{name}`" for name, expr in expressions.items()]


def _to_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(expr) for expr in _alias_expressions(expressions)]


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` expressions unchanged and the ``derived`` ones aliased by keyword."""
    return df.selectExpr(*kept, *_alias_expressions(derived))


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single row."""
    return df.groupBy(*keys).agg(*_to_columns(agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(df: DataFrame, /, **derived: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, which would
    parse a document once per reference. It does not inline the output of a generator.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(derived))})))"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has at most half as many partitions as cores.

    Use before expensive per-row work: payloads compress so well that even one small file can be
    slow to parse. A large scan is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def observe_metrics(
    df: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected during the next action on the DataFrame."""
    observation = Observation()
    return df.observe(observation, *_to_columns(metric_exprs)), observation


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`checkpoint` a DataFrame and return it with metrics computed in the same pass."""
    observed_df, observation = observe_metrics(df, **metric_exprs)
    return checkpoint(observed_df), observation.get


def rewritten(
    df: DataFrame, partition_by: str | None = None, **options: Any
) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Use this instead of a checkpoint in loops. A checkpoint keeps the plan's size estimate, which
    every join multiplies. After a dozen iterations the estimate has millions of digits and query
    planning stalls. Reading from files resets it to their actual size.
    """
    path = f"{get_shared_folder(df.sparkSession)}/pass-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
