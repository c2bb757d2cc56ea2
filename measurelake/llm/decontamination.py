"""Detect benchmark passages in training text, using one FM-index per shard.

A shard is a batch of documents as read by a task, so the corpus is never shuffled. Instead, the
benchmark is broadcast in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from measurelake.llm import arrays, tables
from measurelake.llm.expressions import merge_spans, total_length
from measurelake.llm.fm_index import PADDING, FMIndex
from measurelake.llm.tasks import LONG, SPANS, make_text_udf
from measurelake.llm.texts import ALPHANUMERIC_TABLE, Texts, Words
from measurelake.storage.workspace import checkpoint_reliably

BENCHMARK_BLOCK_BYTES = 4 * 1024 * 1024

_HITS_TYPE = pa.struct(
    {"n_words": LONG, "spans": SPANS, "items": pa.list_(pa.string())}
)


def with_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    max_words_per_hit: int = 20,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct column describing each ``text``'s overlap with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is an
    n-gram of ``window_words`` words from an item, or the whole item if it is shorter. Fields:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matching window;
    - ``spans``: the matched words as maximal half-open ranges, for removal;
    - ``items``: the ``item_id`` of each item with a matching window, sorted as strings;
    - ``contaminated``: whether at least ``1 / max_words_per_hit`` of the words are matched.

    Rows are evaluated independently, so duplicate rows and null ids are kept. An existing
    ``overlap`` column is replaced. A null text in either input has no words. Benchmark rows that
    share an id count as one item, and a null id is treated as the empty string.
    """
    for block_index, block in enumerate(_blocks(benchmark_df, block_bytes)):
        hits = _search_phrases(docs_df.sparkSession, _Phrases.of(block, window_words))
        if block_index:
            # Without the checkpoint, one worker would hold all blocks at once.
            docs_df = checkpoint_reliably(docs_df).withColumn(
                "overlap", array("overlap", hits)
            )
            hits = _merge_hits(col("overlap")[0], col("overlap")[1])
        docs_df = docs_df.withColumn("overlap", hits)
    overlap = col("overlap")
    n_hit = total_length(overlap["spans"])
    is_contaminated = (n_hit > 0) & (max_words_per_hit * n_hit >= overlap["n_words"])
    scored_overlap = overlap.withField("n_hit", n_hit).withField(
        "contaminated", is_contaminated
    )
    return docs_df.withColumn("overlap", scored_overlap)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **overlap_options
) -> DataFrame:
    """Drop rows that :func:`with_benchmark_overlap` flags as contaminated, keeping all columns."""
    wrapped_df = docs_df.select("text", struct("*").alias("row"))
    overlap_df = with_benchmark_overlap(wrapped_df, benchmark_df, **overlap_options)
    return overlap_df.filter(~col("overlap.contaminated")).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by 13-word benchmark windows."""
    benchmark_df = tables.load(spark, data_dir, "benchmark")
    overlap_df = with_benchmark_overlap(
        tables.load_texts(spark, data_dir), benchmark_df
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.items").cast("long").alias("n_items"),
        sha2(array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
        "overlap.spans",
    )


@dataclass(frozen=True)
class _Phrases:
    """The distinct windows in a benchmark block, mapped to the items that contain them."""

    vocabulary: pa.Array
    windows: np.ndarray
    items_of_window: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Phrases":
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = Words.of(Texts.of(items["text"]), ALPHANUMERIC_TABLE)
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        row = arrays.parent_indices(window_counts)
        positions = arrays.concat_ranges(words.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(window_words)
        in_bounds = positions < words.offsets[row + 1, None]
        windows = np.where(in_bounds, words.ids.take(positions, mode="clip"), PADDING)
        windows, window = np.unique(windows, axis=0, return_inverse=True)
        window, item = np.unique(
            np.stack([window, encoded_ids.indices.to_numpy()[row]]), axis=1
        )
        items_by_window = arrays.group_into_lists(window, len(windows), item)
        return cls(words.vocabulary, windows, items_by_window, encoded_ids.dictionary)

    def hits_in(self, texts: Texts) -> pa.StructArray:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        separator_id = len(words.vocabulary)
        index = FMIndex(np.insert(words.ids, words.offsets[1:], separator_id))
        text_offsets = words.offsets + np.arange(len(texts) + 1)

        shard_word_ids = np.append(
            arrays.index_in(self.vocabulary, words.vocabulary), PADDING
        )
        phrases = shard_word_ids[self.windows]
        is_word = self.windows != PADDING
        candidates = np.flatnonzero(((phrases >= 0) == is_word).all(axis=1))
        matches, position = index.search(phrases[candidates])

        window = candidates[matches]
        row = arrays.parent_indices_at(text_offsets, position)
        start = position - text_offsets[row]
        span_row, start, end = arrays.merge_spans(
            row, start, start + is_word[window].sum(axis=1)
        )
        row, window = np.unique(np.stack([row, window]), axis=1)
        items = self.items_of_window.take(window)
        row, item = np.unique(
            [row.repeat(arrays.sizes_of(items)), arrays.flatten_lists(items)], axis=1
        )
        return arrays.make_struct_array(
            n_words=words.counts,
            spans=arrays.group_into_lists(
                span_row, len(texts), arrays.make_struct_array(start=start, end=end)
            ),
            items=arrays.group_into_lists(row, len(texts), self.item_ids.take(item)),
        )


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect the distinct benchmark items to the driver in blocks of about ``block_bytes``."""
    columns = (concat_ws("", name).alias(name) for name in ("item_id", "text"))
    items_df = benchmark_df.select(*columns)
    total_bytes = items_df.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_index in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )
        yield block_df.distinct().toArrow()


def _search_phrases(spark: SparkSession, phrases: _Phrases) -> Column:
    broadcast_phrases = spark.sparkContext.broadcast(phrases)
    return make_text_udf(
        lambda texts: broadcast_phrases.value.hits_in(texts), _HITS_TYPE
    )("text")


def _merge_hits(left: Column, right: Column) -> Column:
    return struct(
        left["n_words"].alias("n_words"),
        merge_spans(concat(left["spans"], right["spans"])).alias("spans"),
        array_sort(array_union(left["items"], right["items"])).alias("items"),
    )
