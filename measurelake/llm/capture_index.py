"""Build a global index of web captures, ordered by URL key and time, with an external merge sort.

Each task sorts its captures into runs and splits them at shared range boundaries (splitters). All
runs in a range are shuffled to one task, which merges them with a loser tree. Splitters use the
full sort key, so the captures of a very frequent URL can span ranges and do not cause skew.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lag,
    lit,
    lower,
    lpad,
    max_by,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from measurelake.llm import arrays, tasks
from measurelake.llm.expressions import bounded_sample
from measurelake.llm.tasks import LONG, build_table
from measurelake.operators.sizing import broadcast_if_small

RANGE_CAPTURES = 200_000

_SAMPLES_PER_RANGE = 16
_INDEX_COLUMNS = ("range", "index_no", "capture_no")
_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """A URL in the form that sorts a site together, as in ``com,example)/page?a=1&b=2``.

    Case, scheme, user, ``www``, default ports, fragment and the order of parameters don't count.
    """
    normalized_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        substr(path, lit(2)),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def build_capture_index(
    captures_df: DataFrame, range_captures: int = RANGE_CAPTURES
) -> DataFrame:
    """Assign row numbers to the captures from ``warc.read_archives``, by ``url_key`` and then time.

    Adds ``url_key``, a 0-based global ``index_no`` and a 1-based ``capture_no`` within each URL key,
    replacing existing columns with these names. Payloads are dropped. Ties are broken by ``page_id``
    and then ``offset``, and nulls sort first. Each task holds about ``range_captures`` rows.
    """
    spark = captures_df.sparkSession
    keyed_df = captures_df.drop("payload", "index_no", "capture_no", "range")
    keyed_df = keyed_df.withColumn("url_key", url_key(col("url")))
    key_parts = map(
        _to_sortable_string, (unix_micros("captured_at"), col("page_id"), col("offset"))
    )
    sort_key = concat_ws(" ", "url_key", *key_parts).cast("binary")
    entries_df = tasks.stored(keyed_df.withColumn("sort_key", sort_key), "captures")

    entry_schema = to_arrow_schema(entries_df.schema)
    run_schema = pa.schema({"range": LONG, "run": pa.list_(pa.struct(entry_schema))})
    merged_schema = pa.schema(
        [*entry_schema, *dict.fromkeys(_INDEX_COLUMNS, LONG).items()]
    )
    splitters = spark.sparkContext.broadcast(
        _sample_range_boundaries(entries_df, range_captures)
    )
    split_runs = partial(_split_runs_by_range, splitters, run_schema)
    runs_df = tasks.map_partitions(
        entries_df.sortWithinPartitions("sort_key"), split_runs, run_schema
    )
    merged_df = tasks.per_group(
        runs_df, "range", partial(_merge_runs, merged_schema), merged_schema
    )
    return _apply_range_offsets(
        tasks.stored(merged_df.drop("sort_key"), "capture-index")
    )


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree (Knuth, TAOCP 5.4.1). Runs must not contain ``None``.

    Each internal node stores the run that lost the comparison there, so replacing the winner takes
    only one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    losers: list[int | None] = [None] * num_runs

    def sift_up(run_idx: int) -> int | None:
        node = (run_idx + num_runs) // 2
        while node:
            other_idx = losers[node]
            if other_idx is None:
                losers[node] = run_idx
                return None
            if heads[other_idx] is not None and (
                heads[run_idx] is None or heads[other_idx] < heads[run_idx]
            ):
                losers[node], run_idx = run_idx, other_idx
            node //= 2
        return run_idx

    winner = None
    for run_idx in range(num_runs):
        winner = sift_up(run_idx)
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        winner = sift_up(winner)


def _to_sortable_string(number: Column) -> Column:
    """Encode a 64-bit integer as a hex string that preserves its sort order."""
    return coalesce(lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0"), lit("-"))


def _sample_range_boundaries(entries_df: DataFrame, range_captures: int) -> list[bytes]:
    """Sample sort keys that split the index into even ranges. They only affect load balancing."""
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(parallelism, math.ceil(entries_df.count() / range_captures))
    sample_df = bounded_sample(
        entries_df.select("sort_key"), num_ranges * _SAMPLES_PER_RANGE, "sort_key"
    )
    keys = sorted(sample_df.toArrow()["sort_key"].to_pylist())
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _split_runs_by_range(
    splitters: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        keys = batch["sort_key"].to_pylist()
        range_ids = np.array(
            [bisect_right(splitters.value, key) for key in keys], np.int64
        )
        range_starts = np.flatnonzero(arrays.run_starts(range_ids))
        runs = arrays.lists(
            np.append(range_starts, len(batch)), batch.to_struct_array()
        )
        yield build_table(schema, range=range_ids[range_starts], run=runs)


def _merge_runs(schema: pa.Schema, runs: pa.Table) -> pa.Table:
    entries = pa.Table.from_struct_array(runs["run"].combine_chunks().flatten())
    keys = [
        (key, row_idx) for row_idx, key in enumerate(entries["sort_key"].to_pylist())
    ]
    bounds = pairwise(arrays.sizes_to_offsets(arrays.sizes_of(runs["run"])))
    merged = entries.take(
        [
            row_idx
            for _, row_idx in merge_sorted([keys[start:end] for start, end in bounds])
        ]
    )
    positions = np.arange(len(merged))
    is_key_start = arrays.run_starts(merged["url_key"].to_numpy())
    key_start_positions = np.maximum.accumulate(positions * is_key_start)
    return build_table(
        schema,
        **dict(zip(merged.column_names, merged.columns)),
        range=pa.repeat(runs["range"][0], len(merged)),
        index_no=positions,
        capture_no=positions - key_start_positions + 1,
    )


def _apply_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Make ``index_no`` and ``capture_no`` global by joining an offset table with one row per range."""
    range_stats_df = merged_df.groupBy("range").agg(
        count("*").alias("size"),
        F.max("url_key").alias("last_key"),
        max_by("capture_no", "index_no").alias("last_no"),
    )
    range_window = Window.orderBy("range")
    cumulative_captures = F.sum("last_no").over(range_window.partitionBy("last_key"))
    carry = struct(
        (F.sum("size").over(range_window) - col("size")).alias("entries"),
        lag("last_key").over(range_window).alias("url_key"),
        lag("last_no").over(range_window).alias("captures"),
    )
    offsets_df = range_stats_df.withColumn("last_no", cumulative_captures).select(
        "range", carry.alias("carry")
    )
    carry_col = offsets_df["carry"]
    capture_offset = when(
        col("url_key") == carry_col["url_key"], carry_col["captures"]
    ).otherwise(0)
    return (
        merged_df.join(broadcast_if_small(offsets_df), "range")
        .withColumn("index_no", col("index_no") + carry_col["entries"])
        .withColumn("capture_no", col("capture_no") + capture_offset)
        .drop("range", carry_col)
    )
