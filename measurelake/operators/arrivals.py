"""Message ordering for multi-partition topics.

Offsets only order messages within a partition. Across partitions, the broker timestamp is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, unix_micros

from measurelake.model import READING_KEY, PARTITION_COLUMN
from measurelake.operators.dedup import first_per_key


def cross_partition_order() -> Column:
    return struct("broker_ts", PARTITION_COLUMN)


def first_arrivals(readings: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Return each key's first message, by offset within partitions and broker time across them."""
    if PARTITION_COLUMN not in readings.columns:
        return first_per_key(readings, "msg_offset", key)
    first_per_partition = first_per_key(
        readings, "msg_offset", [*key, PARTITION_COLUMN]
    )
    return first_per_key(first_per_partition, cross_partition_order(), key)


def arrival_sequence(messages: DataFrame) -> Column:
    """Return a global sequence number, for jobs that need more than the first message per key.

    Without a partition column this is the offset. Otherwise it orders messages by broker timestamp,
    then partition, then offset.
    """
    offset = col("msg_offset")
    if PARTITION_COLUMN not in messages.columns:
        return offset
    sort_prefix = unix_micros("broker_ts").cast("decimal(38)") * 10**5 + col(
        PARTITION_COLUMN
    )
    return coalesce(sort_prefix * 10**16 + offset, offset)
