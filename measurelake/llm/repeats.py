"""Exact substring deduplication across documents, by merging per-shard Burrows-Wheeler transforms.

A corpus-wide suffix array would be many times the size of the corpus, and would mostly index
strings that occur once. Instead, each window of text is first assigned an *anchor* (a minimizer):
the minimum hash of its shorter substrings. Equal windows have equal anchors, so these steps are
exact:

1. Each shard counts its anchors. A window whose anchor occurs once cannot be a duplicate.
2. Each shard partitions its remaining windows into groups by anchor, as fragments of adjacent
   windows, and sends each group the Burrows-Wheeler transform (BWT) of its fragments.
3. Each group merges the BWTs from all shards. In each interval of suffixes with a long enough
   common prefix, all but those of the earliest document are duplicates.

Hashes are only used for partitioning and pruning; removed text is always matched byte by byte.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
)

from measurelake.llm import arrays, shards, tables, tasks
from measurelake.llm.bwt import Transforms
from measurelake.llm.shards import SHARD_BYTES, Sharding
from measurelake.llm.tasks import INT, INTS, LONG, LONGS, SPANS, build_table
from measurelake.llm.texts import Texts
from measurelake.operators.lookups import look_up

_KEY_COUNTS_SCHEMA = pa.schema(
    {"bucket": INT, "shard": INT, "keys": INTS, "counts": INTS}
)
_SHARED_KEYS_SCHEMA = pa.schema(
    {"shard": INT, "keys": LONGS, "crowded": pa.list_(pa.bool_())}
)
_BWT_SCHEMA = pa.schema(
    {
        "group": LONG,
        "symbols": pa.binary(),
        "doc_ids": LONGS,
        "starts": INTS,
        "lengths": INTS,
    }
)
_DUPLICATES_SCHEMA = pa.schema({"doc_id": LONG, "start": INT, "end": INT})
_CLEANED_SCHEMA = pa.schema(
    {"doc_id": LONG, "n_bytes": LONG, "spans": SPANS, "kept": pa.binary()}
)

_WORD_BYTES = 8
_GROUPS_PER_SHARD = 8
_WINDOWS_PER_FRAGMENT = 64
_CACHE_BLOCK_BYTES = 32 * 1024
_SORT_BATCH_BYTES = 128 * 1024


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 50,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = 10_000,
) -> DataFrame:
    """Remove every ``width``-byte substring that also occurs in a document with a lower ``doc_id``.

    Returns ``doc_id``, the original size ``n_bytes``, the maximal removed ``spans`` as half-open
    byte ranges, and the ``kept`` bytes, which are binary because a removal may split a character.
    Substrings are matched against the original input and never cross document boundaries. Other
    columns are ignored.

    Null text is treated as empty. Texts under ``width`` bytes, duplicates within one document and
    rows with a null id are left unchanged. Rows are deduplicated by id, keeping the maximum text.

    To avoid skew from common phrases, the windows of an anchor with more than ``crowd`` fragments
    are partitioned individually. Neither ``crowd`` nor ``shard_bytes`` affects the result.
    """
    if width < _WORD_BYTES:
        raise ValueError(f"width must be at least {_WORD_BYTES}")
    texts = shards.select_texts(docs)
    sharding = Sharding.of(docs, shard_bytes)
    search = _SubstringSearch(sharding, width, crowd)
    sharded = sharding.deal(texts)
    exact_duplicates = _find_exact_duplicates(texts, width).withColumn(
        "shard", sharding.shard_of("doc_id")
    )
    originals = _anti_join_by_shard(sharded, exact_duplicates)

    key_counts = tasks.per_group(
        originals, "shard", search.count_anchors, _KEY_COUNTS_SCHEMA
    )
    shared_keys = tasks.per_group(
        key_counts, "bucket", search.shared_anchors, _SHARED_KEYS_SCHEMA
    )
    bwts = tasks.map_cogroups(
        originals, shared_keys, "shard", search.transforms, _BWT_SCHEMA
    )
    repeats = tasks.per_group(bwts, "group", search.repeats, _DUPLICATES_SCHEMA)
    repeats = repeats.withColumn("shard", sharding.shard_of("doc_id")).unionByName(
        exact_duplicates
    )
    cleaned = tasks.map_cogroups(
        sharded, repeats, "shard", _remove_spans, _CLEANED_SCHEMA
    )

    null_id_docs = texts.filter(col("doc_id").isNull())
    passthrough_cols = [
        "doc_id",
        octet_length("text"),
        array(),
        col("text").cast("binary"),
    ]
    return cleaned.union(null_id_docs.select(*passthrough_cols))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    cleaned = remove_duplicate_substrings(tables.load(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_exact_duplicates(texts: DataFrame, width: int) -> DataFrame:
    """Return a whole-document span for each exact duplicate of an earlier document.

    Only the earliest copy then needs to be searched. Ids with multiple rows are skipped here and
    handled by the substring search.
    """
    fingerprint = struct(unhex(sha2("text", 256)), octet_length("text").alias("end"))
    row_count = F.count("*").alias("n")
    by_id = texts.filter(col("doc_id").isNotNull()).select(
        "doc_id", fingerprint.alias("content")
    )
    by_id = by_id.groupBy("doc_id").agg(F.max("content").alias("content"), row_count)
    fingerprints = tasks.stored(
        by_id.filter(f"n = 1 and content.end >= {width}").drop("n"), "contents"
    )
    first_ids = fingerprints.groupBy("content").agg(
        F.min("doc_id").alias("first"), row_count
    )
    first_ids = tasks.stored(first_ids.filter("n > 1"), "firsts")
    duplicates = look_up(fingerprints, first_ids, ["content"]).filter("doc_id > first")
    return tasks.stored(
        duplicates.select("doc_id", lit(0).alias("start"), "content.end"), "copies"
    )


def _anti_join_by_shard(sharded: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Anti join on ``doc_id``, using ``shard`` as the join key to avoid reshuffling the texts."""
    ids_by_shard = duplicates.groupBy("shard").agg(
        collect_list("doc_id").alias("copies")
    )
    is_duplicate = array_contains("copies", col("doc_id")).eqNullSafe(True)
    return (
        sharded.join(ids_by_shard, "shard", "left").filter(~is_duplicate).drop("copies")
    )


@dataclass(frozen=True)
class _SubstringSearch:
    """The per-shard, per-bucket and per-group stages of the duplicate substring search."""

    sharding: Sharding
    width: int
    crowd: int

    def count_anchors(self, shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            self._fragments(Texts.of(shard["text"]))[0], return_counts=True
        )
        return build_table(
            _KEY_COUNTS_SCHEMA, **shards.pack_by_bucket(shard, keys, counts=counts)
        )

    def shared_anchors(self, key_counts: pa.Table) -> pa.Table:
        keys = shards.unpack_bucket_keys(key_counts)
        order = arrays.stable_order(keys)
        anchor_idx = np.cumsum(arrays.run_starts(keys[order])) - 1
        totals = np.bincount(
            anchor_idx, arrays.flatten_lists(key_counts["counts"])[order]
        )[anchor_idx]
        shared_idx = order[totals > 1]
        is_hot_key = totals[totals > 1] > self.crowd
        source_shards = shards.senders(key_counts)[shared_idx]
        columns = shards.pack_by_destination(
            "shard", source_shards, keys=keys[shared_idx], crowded=is_hot_key
        )
        return build_table(_SHARED_KEYS_SCHEMA, **columns)

    def transforms(self, shard: pa.Table, shared_keys: pa.Table) -> pa.Table:
        """Build one BWT per group from the shard's candidate fragments.

        Fragments that are duplicates within the shard need no BWT. They go to a negative group id
        reserved for the shard, so even a very common passage is sent to its group once per shard.
        Their spans are merged first, so each copy yields one span rather than one per window.
        """
        shard, local_group = shard.sort_by("doc_id"), -1 - shard["shard"][0].as_py()
        texts = Texts.of(shard["text"])
        doc_ids = shard["doc_id"].to_numpy()
        fragments = self._routed_fragments(texts, shared_keys)
        group_starts = np.flatnonzero(arrays.run_starts(fragments[0]))
        batch_ids = (
            arrays.sizes_to_offsets(fragments[2])[group_starts] // _SORT_BATCH_BYTES
        )
        parts = [_BWT_SCHEMA.empty_table()]
        is_local_duplicate = np.zeros(fragments.shape[1], bool)

        def pack_by_group(
            groups: np.ndarray, starts: np.ndarray, lengths: np.ndarray
        ) -> dict:
            row = arrays.parent_indices_at(texts.offsets, starts)
            locations = dict(
                doc_ids=doc_ids[row],
                starts=starts - texts.offsets[row],
                lengths=lengths,
            )
            return shards.pack_by_destination("group", groups, **locations)

        for batch_start, batch_end in pairwise(
            [*group_starts[arrays.run_starts(batch_ids)], None]
        ):
            groups, starts, lengths = fragments[:, batch_start:batch_end]
            row = arrays.parent_indices_at(texts.offsets, starts)
            strings = texts.excerpts(starts, lengths).to_arrow()
            string_ids = strings.dictionary_encode().indices.to_numpy()
            is_earliest = (
                row == row[np.unique(string_ids, return_index=True)[1]][string_ids]
            )
            is_local_duplicate[batch_start:batch_end] = ~is_earliest
            candidates = pack_by_group(
                groups[is_earliest], starts[is_earliest], lengths[is_earliest]
            )
            strings = Texts.of(strings.filter(is_earliest))
            symbols = Transforms.of(
                strings, arrays.sizes_of(candidates["lengths"])
            ).symbols
            parts.append(
                build_table(_BWT_SCHEMA, **candidates, symbols=symbols.to_arrow())
            )

        starts, lengths = fragments[1:, is_local_duplicate]
        row = arrays.parent_indices_at(texts.offsets, starts)
        _, starts, ends = arrays.merge_spans(row, starts, starts + lengths)
        spans = pack_by_group(np.full_like(starts, local_group), starts, ends - starts)
        parts.append(
            build_table(_BWT_SCHEMA, **spans, symbols=pa.nulls(len(spans["group"])))
        )
        return pa.concat_tables(parts).combine_chunks()

    def repeats(self, group: pa.Table) -> pa.Table:
        doc_ids = arrays.flatten_lists(group["doc_ids"])
        starts = arrays.flatten_lists(group["starts"])
        counts = arrays.sizes_of(group["lengths"])
        lengths = arrays.flatten_lists(group["lengths"])
        if group["group"][0].as_py() < 0:
            return build_table(
                _DUPLICATES_SCHEMA, doc_id=doc_ids, start=starts, end=starts + lengths
            )
        bwts = Transforms(Texts.of(group["symbols"]), counts, lengths)
        fragment, positions, lcp = bwts.merged(self.width)

        starts_interval = lcp < self.width
        suffix_docs = doc_ids[fragment]
        is_duplicate = (
            suffix_docs
            > np.minimum.reduceat(suffix_docs, np.flatnonzero(starts_interval))[
                np.cumsum(starts_interval) - 1
            ]
        )
        positions = positions[is_duplicate]
        fragment, start, end = arrays.merge_spans(
            fragment[is_duplicate], positions, positions + self.width
        )
        offset = starts[fragment]
        return build_table(
            _DUPLICATES_SCHEMA,
            doc_id=doc_ids[fragment],
            start=offset + start,
            end=offset + end,
        )

    def _fragments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, start and window count of each run of windows with the same anchor."""
        changes, anchors = _anchor_changes(texts.data, self.width)
        limits = np.maximum(texts.offsets[1:] - self.width + 1, texts.offsets[:-1])
        starts = np.sort(np.concatenate([changes, texts.offsets]))
        starts, ends = starts[:-1], starts[1:]
        ends = np.minimum(
            ends, limits.take(arrays.parent_indices_at(texts.offsets[:-1], starts))
        )
        n_fragments = -(np.minimum(starts - ends, 0) // _WINDOWS_PER_FRAGMENT)
        offsets = (
            arrays.concat_ranges(np.zeros_like(n_fragments), n_fragments)
            * _WINDOWS_PER_FRAGMENT
        )
        starts = starts.repeat(n_fragments) + offsets
        n_windows = np.minimum(ends.repeat(n_fragments) - starts, _WINDOWS_PER_FRAGMENT)
        return (
            self.sharding.keys(anchors[arrays.parent_indices_at(changes, starts)]),
            starts,
            n_windows,
        )

    def _routed_fragments(self, texts: Texts, shared_keys: pa.Table) -> np.ndarray:
        """Return the group, start and length of each candidate fragment, sorted by group."""
        keys, starts, n_windows = self._fragments(texts)
        shared_idx = arrays.index_in(keys, arrays.flatten_lists(shared_keys["keys"]))
        is_hot_key = np.append(arrays.flatten_lists(shared_keys["crowded"]), False)[
            shared_idx
        ]
        keep_whole = (shared_idx >= 0) & ~is_hot_key
        hot_starts = arrays.concat_ranges(starts[is_hot_key], n_windows[is_hot_key])
        hashes = np.append(
            arrays.splitmix64(keys[keep_whole]),
            _window_hashes(texts.data, hot_starts, self.width),
        )
        groups = (hashes % (self.sharding.shards * _GROUPS_PER_SHARD)).view(np.int64)
        lengths = (
            np.append(n_windows[keep_whole], np.ones_like(hot_starts)) + self.width - 1
        )
        fragments = np.stack(
            [groups, np.append(starts[keep_whole], hot_starts), lengths]
        )
        return fragments[:, arrays.stable_order(groups)]


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=1)


def _window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    words = _sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - _WORD_BYTES, _WORD_BYTES), width - _WORD_BYTES]:
        hashes = arrays.splitmix64(hashes + words[starts + offset])
    return hashes


def _anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each window whose anchor differs from the previous window's.

    Anchors are computed from substrings of about half a window. Shorter ones would match by chance,
    and longer ones would change too often.
    """
    n_lanes = max(width // (2 * _WORD_BYTES), 1)
    substrings_per_window = width - n_lanes * _WORD_BYTES + 1
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    multipliers = arrays.odd_multipliers(n_lanes)
    for offset in range(0, len(data) - width + 1, _CACHE_BLOCK_BYTES):
        words = arrays.splitmix64(
            _sliding_uint64(data[offset : offset + _CACHE_BLOCK_BYTES + width - 1])
        )
        count = len(words) - (n_lanes - 1) * _WORD_BYTES
        hashes = sum(
            words[lane * _WORD_BYTES :][:count] * multipliers[lane]
            for lane in range(n_lanes)
        )
        hashes = arrays.sliding_extreme(np.minimum, hashes, substrings_per_window)
        changes = np.flatnonzero(arrays.run_starts(hashes))
        starts.append(offset + changes)
        anchors.append(hashes[changes])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changes = arrays.run_starts(anchors)
    return starts[changes], anchors[changes]


def _remove_spans(shard: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = Texts.of(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()
    row = arrays.index_in(repeats["doc_id"].to_numpy(), doc_ids)
    spans = repeats["start"].to_numpy(), repeats["end"].to_numpy()
    row, start, end = arrays.merge_spans(row, *spans)
    return build_table(
        _CLEANED_SCHEMA,
        doc_id=doc_ids,
        n_bytes=texts.sizes,
        spans=arrays.group_into_lists(
            row, len(texts), arrays.make_struct_array(start=start, end=end)
        ),
        kept=texts.without(
            texts.offsets[row] + start, texts.offsets[row] + end
        ).to_arrow(),
    )
