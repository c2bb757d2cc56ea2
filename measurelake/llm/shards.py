"""Corpus sharding, and key exchange between shards through hash buckets.

Shuffling one row per key would cost many times the size of the source text. Instead, each shard
deduplicates its keys and sends each bucket one row of packed lists, and each bucket returns one row
per shard. However frequent a key is, its bucket receives it at most once per shard.

A document's shard depends only on its id, so a retried task emits the same rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from measurelake.llm import arrays

SHARD_BYTES = 4 * 1024 * 1024

_SHARDS_PER_TASK = _SHARDS_PER_BUCKET = 4
_BYTES_PER_ROW = 16


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as valid, non-null UTF-8."""
    text = make_valid_utf8(coalesce("text", lit("")))
    texts = docs.select("doc_id", text.alias("text"))
    # A redundant cast leaves an alias in some branches of the plan, which prevents shuffle reuse.
    if ("doc_id", "bigint") in texts.dtypes:
        return texts
    return texts.withColumn("doc_id", col("doc_id").cast("long"))


def deduplicate_by_id(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate rows by id, keeping the maximum text. Rows with a null id are dropped."""
    with_ids = texts.filter(col("doc_id").isNotNull())
    return with_ids.groupBy(*group_cols, "doc_id").agg(F.max("text").alias("text"))


@dataclass(frozen=True)
class Sharding:
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int) -> "Sharding":
        """Choose enough shards to keep the mean shard size under ``shard_bytes``."""
        total_bytes = docs.agg(
            F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
        ).first()[0]
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        return cls(max(parallelism, math.ceil((total_bytes or 0) / shard_bytes)))

    @property
    def buckets(self) -> int:
        return math.ceil(self.shards / _SHARDS_PER_BUCKET)

    def shard_of(self, id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(self.shards)).cast("int")

    def deal(self, texts: DataFrame) -> DataFrame:
        """Shard the texts and deduplicate by id, returning ``shard``, ``doc_id`` and ``text``.

        All passes in the same plan reuse this shuffle.
        """
        return deduplicate_by_id(self.spread(texts), "shard")

    def spread(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column derived from ``doc_id`` and repartition by it."""
        min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(min_partitions, self.shards // _SHARDS_PER_TASK)
        return docs.withColumn("shard", self.shard_of("doc_id")).repartition(
            n_partitions, "shard"
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys whose high 32 bits are the bucket, so only the low 32 are shuffled.

        The bucket count grows with the corpus, which keeps the collision rate constant.
        """
        return (arrays.splitmix64(hashes) % (self.buckets << 32)).view(np.int64)


def key_to_bucket(keys: np.ndarray) -> np.ndarray:
    return keys >> 32


def unpack_bucket_keys(bucket_rows: pa.Table) -> np.ndarray:
    """Reconstruct the full 64-bit keys from the rows of one bucket."""
    return arrays.flatten_lists(bucket_rows["keys"]).view(np.uint32) + np.int64(
        bucket_rows["bucket"][0].as_py() << 32
    )


def pack_by_destination(
    destination_col: str, destinations: np.ndarray, **columns: np.ndarray
) -> dict:
    """Return columns with one row per distinct destination, collecting other values into lists."""
    order = arrays.stable_order(destinations)
    group_starts = np.flatnonzero(arrays.run_starts(destinations[order]))
    offsets = np.append(group_starts, len(order))
    packed = {
        column: arrays.lists(offsets, values[order])
        for column, values in columns.items()
    }
    return {destination_col: destinations[order[group_starts]], **packed}


def senders(bucket_rows: pa.Table) -> np.ndarray:
    """Return the source shard of each key in a bucket."""
    return np.repeat(
        bucket_rows["shard"].to_numpy(), arrays.sizes_of(bucket_rows["keys"])
    )


def pack_by_bucket(shard: pa.Table, keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack a shard's keys and values into columns with one row per non-empty bucket."""
    packed = pack_by_destination(
        "bucket", key_to_bucket(keys), keys=keys.astype(np.int32), **columns
    )
    return {**packed, "shard": pa.repeat(shard["shard"][0], len(packed["bucket"]))}
