"""Join a large, skewed fact table to a dimension table whose size is not known in advance."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from aeroclime.session import materialize

SALTS_SETTING = "spark.aeroclime.join.salts"
DEFAULT_SALTS = 32
SLOT_BYTES = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit_prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit_prefix)


def _estimate_field_bytes(field: StructField) -> str:
    """Return a SQL expression that estimates the field's size in bytes per row."""
    if isinstance(field.dataType, ArrayType | StructType):
        return f"{SLOT_BYTES} + coalesce(octet_length(to_json({field.name})), 0)"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{SLOT_BYTES} + coalesce(octet_length({field.name}), 0)"
    return str(
        3 * SLOT_BYTES if isinstance(field.dataType, DecimalType) else SLOT_BYTES
    )


class Lookup:
    """A dimension table that is materialized and sized once, then reused across joins to fact tables.

    Station lists grow with the network, and Spark cannot estimate their size through the joins that build them, so
    it would shuffle the facts before discovering that a broadcast was possible. A lookup within the broadcast
    threshold is broadcast. A larger one uses a salted join, which spreads a hot key over many tasks. Salting
    replicates the dimension, so pass `salted=False` if it has about as many keys as the fact table.
    """

    def __init__(self, rows: DataFrame, salted: bool = True):
        row_bytes_expr = " + ".join(
            [f"{SLOT_BYTES}L", *map(_estimate_field_bytes, rows.schema)]
        )
        self.rows = materialize(rows)
        self.is_salted = salted
        # coalesce(1) tells Spark that there is a single partition, so it aggregates without a shuffle.
        sizing_df = (
            self.rows.coalesce(1)
            if self.rows.rdd.getNumPartitions() == 1
            else self.rows
        )
        (self.n_bytes,) = sizing_df.selectExpr(
            f"coalesce(sum({row_bytes_expr}), 0)"
        ).first()
        self.is_empty = self.n_bytes == 0

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` (the left side) to the dimension using null-safe equality on `keys`.

        `how` is "inner", "left", "left_semi" or "left_anti". `facts` may be a streaming DataFrame.
        """
        spark = self.rows.sparkSession
        if self.n_bytes <= get_broadcast_threshold(spark):
            return join_null_safe(facts, F.broadcast(self.rows), keys, how)
        if not self.is_salted:
            return join_null_safe(facts, self.rows.hint("merge"), keys, how)
        n_salts = int(spark.conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))
        # Salt by partition ID because, unlike a random salt, it is deterministic across task retries.
        salted = facts.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt")
        replicated = self.rows.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS _salt"
        )
        return join_null_safe(
            salted, replicated.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
