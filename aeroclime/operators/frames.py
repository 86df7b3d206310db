"""Helpers for using SQL expressions with DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroclime.functions.numbers import last_by
from aeroclime.functions.text import identifier, comma_join
from aeroclime.session import materialize

TASK_ROWS_SETTING = "spark.aeroclime.task.rows"
DEFAULT_TASK_ROWS = 500_000


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for an in-memory stage, scaling with `n_rows` to keep partition size bounded."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        -(-n_rows // rows_per_task),
        min(spark.sparkContext.defaultParallelism, 100 * n_rows // rows_per_task + 1),
    )


def summarize(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by the `keys` expressions and compute the `aggregates`."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def with_column_exprs(rows: DataFrame, **expressions: str) -> DataFrame:
    """Replace existing columns in place and append new ones in a single projection."""
    aliased_exprs = {
        name: f"{expression} AS {name}" for name, expression in expressions.items()
    }
    if aliased_exprs.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *aliased_exprs.values())
    return rows.selectExpr(
        *({name: identifier(name) for name in rows.columns} | aliased_exprs).values()
    )


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without computing them twice.

    Predicate pushdown moves a plain filter below the projection and duplicates its expressions. Spark cannot push a
    filter below the generator that produces its input.
    """
    return (
        rows.selectExpr("*", f"explode(array({condition})) AS _passes")
        .filter("_passes")
        .drop("_passes")
    )


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in `order_by` order. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    last_rows = summarize(rows, keys, f"{last_by(order_by, value_columns)} AS winner")
    return last_rows.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in rows.columns)
    )


def with_row_number(rows: DataFrame, column_name: str = "position") -> DataFrame:
    """Add consecutive row numbers starting at 1, following and preserving the current row order.

    Rows are numbered within each partition; only each partition's first ID and size are collected to compute offsets.
    """
    with_ids = materialize(
        rows.selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    offsets, next_position = {}, 1
    for partition_id, first_id, n_rows in sorted(
        summarize(with_ids, ["_part"], "min(_id)", "count(*)").collect()
    ):
        offsets[partition_id] = next_position - first_id
        next_position += n_rows
    offset_literals = comma_join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return with_ids.selectExpr(
        f"_id + array({offset_literals})[_part] AS {column_name}",
        *map(identifier, rows.columns),
    )


def sorted_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys`, nulls last."""
    return rows.orderBy(*map(F.asc_nulls_last, keys))


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys`, nulls last, and prepend the row number as `position`."""
    return with_row_number(sorted_by(rows, *keys))
