"""DataFrame transformations shared by several operators. None of them runs Python on the executors.

Input columns are temporarily packed into a struct to avoid name collisions with intermediate columns.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows, overridden

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into the ``row`` struct and add the given intermediate columns."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`pack_rows` and add result columns, replacing any with the same name."""
    replaced_names = {name.lower() for name in columns}
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    result_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(
        *[col("row")[name].alias(name) for name in retained_names], *result_columns
    )


def complex_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, passing it to the JVM in one call regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files, which are no longer needed.

    Otherwise the files remain until the next garbage collection, and disk usage accumulates across a long pipeline.
    """
    with overridden(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        # Spark reads this setting when a DataFrame is created, so create a new one with select("*").
        return checkpoint_rows(df.select("*"))


def anti_join_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` matches a ``key`` in ``excluded_df``. Avoids shuffling ``df`` if the key set is small."""
    keys_df = checkpoint_rows(excluded_df.select("key").distinct())
    return unpack_rows(
        lookup_join(pack_rows(df, key=key), keys_df, ["key"], "left_anti")
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_by: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a running total of ``amount`` per group, excluding the current row. Null keys form their own group.

    A plain window would process each group in one task. Instead, rows are range-partitioned evenly regardless of group,
    and each partition is offset by the total of the preceding ones. Rows tied on ``order_by`` accumulate one at a time.
    """
    packed_df = pack_rows(
        df, group=struct(group_by), order=struct(*order_by), amount=amount
    )
    partitioned_df = checkpoint_rows(
        packed_df.repartitionByRange("group", "order").withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("range", "group")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this leaves at most one row per partition.
    offsets_df = (
        partitioned_df.groupBy("range", "group")
        .agg(F.sum(F.sum("amount")).over(preceding_partitions).alias("carried"))
        .where(col("carried").isNotNull())
    )
    local_totals_df = partitioned_df.withColumn(
        "local", F.sum("amount").over(preceding_rows)
    )
    running_total = zeroifnull("carried") + zeroifnull("local")
    return unpack_rows(
        local_totals_df.join(broadcast(offsets_df), ["range", "group"], "left"),
        **{output_col: running_total}
    )
