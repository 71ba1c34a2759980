"""Global row numbers and prefix sums without a single-partition sort.

Rows are range-partitioned and sorted within partitions, then each partition is offset by the total
of the preceding ones. Only one value per partition is collected to the driver.

Range partitioning samples the input and then reads it again, so materialize expensive inputs. The
sort key should be unique; ties are ordered nondeterministically.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from ledgerlake.execution import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row offset in a partition.
ROW_OFFSET_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows globally and add a zero-based row number as ``output_col``."""
    sorted_df = _range_partition_and_sort(df, order_by, output_col)
    local_index = col(output_col).bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, output_col, lit(1)) + local_index
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``value_col`` over all preceding rows."""
    sorted_df = _range_partition_and_sort(df, order_by, output_col)
    partition_window = Window.partitionBy(
        shiftright(output_col, ROW_OFFSET_BITS)
    ).orderBy(output_col)
    local_sum = F.sum(value_col).over(partition_window) - col(value_col)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, output_col, col(value_col)) + local_sum
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(id_col, monotonically_increasing_id()))


def _partition_offset(sorted_df: DataFrame, id_col: str, value: Column) -> Column:
    partition_id = shiftright(id_col, ROW_OFFSET_BITS).cast("int")
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(value)).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = json.dumps(list(accumulate(preceding_totals, initial=0)))
    return from_json(lit(offsets), "array<bigint>")[partition_id]
