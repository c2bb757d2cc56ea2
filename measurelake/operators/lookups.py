"""Skew-aware joins between a large DataFrame and a lookup table with unique keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    xxhash64,
)

from measurelake.functions.times import (
    HOURS_PER_DAY,
    epoch_hour_to_timestamp,
    to_utc_date,
    in_time_ranges,
)
from measurelake.operators.sizing import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    broadcast_if_small,
    find_hot_keys,
    is_small,
)
from measurelake.storage.workspace import checkpoint_reliably

_LANE, _LANES = "join_lane", "join_lanes"

_WORD, _BITS = "filter_word", "filter_bits"
_KEYS_PER_WORD = 4
_MAX_WORDS = MAX_BROADCAST_BYTES // 16


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Run an inner, left or left semi join without sending all rows of a hot key to one task.

    The lookup table is broadcast if its measured size is small. Otherwise only its hot-key entries
    are broadcast, so the matching rows avoid a shuffle, and the rest use a shuffle join. Both sides
    may be read more than once, so pass scans or checkpoints.
    """
    key = list(key)
    if is_small(table):
        return rows.join(broadcast(table), key, how)
    hot_keys = find_hot_keys(rows, key, max_group_rows)
    if hot_keys is None:
        return rows.join(table, key, how)
    hot_entries = broadcast_if_small(
        checkpoint_reliably(table.join(hot_keys, key, "left_semi"))
    )
    hot_joined = rows.join(hot_keys, key, "left_semi").join(hot_entries, key, how)
    return (
        rows.join(hot_keys, key, "left_anti")
        .join(table, key, how)
        .unionByName(hot_joined)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Inner join with a table that is too expensive to measure, evaluating it only once.

    Hot-key rows are hashed on their ``salt`` column into as many buckets as there are shuffle
    partitions, and the matching table entry is replicated to each bucket. ``rows`` is read twice.
    """
    key = list(key)
    hot_keys = find_hot_keys(rows, key, max_group_rows)
    if hot_keys is None:
        return rows.join(table, key)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys, num_buckets = hot_keys.withColumn(_LANES, lit(num_partitions)), coalesce(
        _LANES, lit(1)
    )

    def with_salt_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn(_LANE, bucket).drop(_LANES)

    salted = with_salt_bucket(rows, pmod(F.hash(salt), num_buckets))
    replicated = with_salt_bucket(table, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*key, _LANE]).drop(_LANE)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that can't match ``keys`` before a join, without shuffling ``rows``.

    A key set too large to broadcast is sent as a Bloom filter of bounded size. It has no false
    negatives and a false positive rate below 1%, which rises beyond eight million keys.
    """
    if is_small(keys):
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    digest = xxhash64(*(col(c).try_cast(rows.schema[c].dataType) for c in keys.columns))
    word_index = pmod(shiftright(digest, 24), lit(num_words))
    mask = _bloom_mask(digest)
    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
    might_contain = (word_index == col(_WORD)) & (col(_BITS).bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def prefilter_by_dates(readings: DataFrame, other_df: DataFrame) -> DataFrame:
    """Restrict readings to the UTC dates in ``other_df`` before a join, using a pushdown filter."""

    def start_of_day(day: int) -> Column:
        return epoch_hour_to_timestamp(lit(day * HOURS_PER_DAY).cast("long"))

    days = other_df.agg(collect_set(unix_date(to_utc_date("observed_at")))).first()[0]
    return readings.filter(in_time_ranges(col("observed_at"), days, start_of_day))


def _bloom_mask(digest: Column) -> Column:
    """Build a 64-bit mask, setting one bit for each 6-bit group in the hash's lowest 24 bits."""
    positions = (
        shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12, 18)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
