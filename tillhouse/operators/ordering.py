"""Ranks and running sums over a whole table or large groups, without a single-partition sort."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.workspace import checkpointed

# Limits the size of the broadcast offsets table. Spark also numbers part files with five digits, so file name
# order matches block order up to this limit.
MAX_BLOCKS = 100_000


@dataclass(frozen=True)
class RunningSum:
    """A cumulative sum of column `of`, including the current row, or a row number if `of` is omitted.

    The sum resets for each `within` group. Those columns must be a prefix of the sort order.
    """

    of: str | None = None
    within: tuple[str, ...] = ()


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column], **sums: RunningSum
) -> DataFrame:
    """Add one column per running sum. The result is globally sorted by `order_by` across its partitions.

    The input is range-partitioned into blocks and checkpointed, because range boundaries are sampled and must not
    change on retry. Each block then computes its local running sums, offset by the total of the preceding blocks.
    """
    # Without an explicit partition count, AQE adapts the number of blocks to the data size.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_count_args = [MAX_BLOCKS] if shuffle_partitions > MAX_BLOCKS else []
    # Break ties by source partition ID, which is stable across retries, so that many rows with the same sort key
    # can span blocks. Each row then gets a unique tiebreaker within its block.
    total_order = [*order_by, col("_tie")]
    blocks = checkpointed(
        df.withColumn("_tie", spark_partition_id())
        .repartitionByRange(*partition_count_args, *total_order)
        .withColumns(
            {"_block": spark_partition_id(), "_tie": monotonically_increasing_id()}
        )
    )

    result = blocks.repartitionById(max(blocks.rdd.getNumPartitions(), 1), "_block")
    for name, spec in sums.items():
        amount = col(spec.of) if spec.of else lit(1)
        running_window = (
            Window.partitionBy("_block", *spec.within)
            .orderBy(*total_order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        result = (
            result.withColumns(
                {
                    name: F.sum(amount).over(running_window),
                    "_group": struct("_block", *spec.within),
                }
            )
            .join(
                broadcast(_compute_block_offsets(blocks, amount, spec.within)),
                "_group",
                "left",
            )
            .withColumn(name, zeroifnull(name) + zeroifnull("_offset"))
            .drop("_group", "_offset")
        )
    return result.sortWithinPartitions(*total_order).select(*df.columns, *sums)


def _compute_block_offsets(
    blocks: DataFrame, amount: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's starting offset in a block: its total over the preceding blocks.

    Only a block's first group can have an offset, so there is at most one row per block. The window runs over
    block totals, so even without `group_cols` it contains at most `MAX_BLOCKS` rows.
    """
    prior_blocks_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.groupBy("_block", *group_cols)
        .agg(F.sum(amount).alias("_total"))
        .select(
            struct("_block", *group_cols).alias("_group"),
            F.sum("_total").over(prior_blocks_window).alias("_offset"),
        )
        .filter(col("_offset").isNotNull())
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a skewed group sends few rows to its final task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
