"""Remove passages that are near-duplicates of an earlier document, using compact windows.

Tokens are word shingles. For a given hash function, the Cartesian tree of a text has the minimum
token at its root and the intervals on either side as subtrees. All passages that contain a node's
token and lie within its interval have that token as their min-hash, so one *compact window*
represents them all (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).

1. Shards emit the min-hashes of their windows, and buckets find the first occurrence of each.
2. An interval join finds the passages for which enough hash functions match the same document.
3. That document's tokens are fetched, and candidates are verified by exact Jaccard similarity.

A passage is initially compared only with the first occurrences of its min-hashes, so the cost is
linear in the number of copies. As a corpus grows, however, more shingles first occur in an
unrelated document. Three measures preserve recall:

- An extra tree is built over *anchors*, phrases too long to recur by chance. Passages one edit
  apart have half their words intact, so they share an anchor, which alone makes them candidates.
- Anchors classify nearly every passage as either new or a copy. The rest are matched by a digest of
  all their words, so no exact duplicate is missed, whatever else the corpus contains.
- Remaining passages are compared with all other occurrences in :mod:`measurelake.llm.passage_join`.

Clustered edits can push every short passage within a longer, similar one below the threshold. A
final step therefore checks each alignment end to end, in :mod:`measurelake.llm.long_passages`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substring,
)

from measurelake.llm import arrays, blobs, shards, tables, tasks
from measurelake.llm.blobs import BLOB, BlobLayout
from measurelake.llm.expressions import total_length
from measurelake.llm.long_passages import find_similar_long_passages
from measurelake.llm.passage_join import (
    SEGMENTS_TYPE,
    PassageJoin,
    are_similar,
    split_into_batches,
    shared_bounds,
)
from measurelake.llm.passage_windows import PassageMatchConfig, CompactWindows
from measurelake.llm.shards import SHARD_BYTES, Sharding
from measurelake.llm.tasks import INT, INTS, LONG, LONGS, SPANS, build_table
from measurelake.llm.texts import Texts, Words
from measurelake.operators.lookups import salted_join

_POSITION_FIELDS = {"doc_ids": LONGS, "centres": INTS}
_FLAGS_TYPE = pa.list_(pa.bool_())
_POSTINGS_LAYOUT = BlobLayout(
    pa.schema(
        dict(bucket=INT, shard=INT, keys=INTS, **_POSITION_FIELDS, again=_FLAGS_TYPE)
    )
)
_FIRST_OCCURRENCES_LAYOUT = BlobLayout(
    pa.schema({"shard": INT, "keys": LONGS, **_POSITION_FIELDS})
)
_CANDIDATES_SCHEMA = pa.schema(
    {"doc_id": LONG, "source_id": LONG, "shift": INT, "start": INT, "end": INT}
)
_DIGEST_COLUMNS = ("doc_ids", "starts", "ends", "heads", "tails")
_DIGESTS_SCHEMA = pa.schema(
    {"bucket": INT, "shard": INT, **dict.fromkeys(_DIGEST_COLUMNS, LONGS)}
)
_DUPLICATE_COLUMNS = ("doc_ids", "source_ids", "starts", "ends")
_DUPLICATES_SCHEMA = pa.schema(
    {"shard": INT, **dict.fromkeys(_DUPLICATE_COLUMNS, LONGS)}
)
_SHARED_SPANS_SCHEMA = pa.schema({"doc_id": LONG, "shared": SPANS})
_SEARCH_RESULTS_SCHEMA = pa.unify_schemas(
    [_CANDIDATES_SCHEMA, _DIGESTS_SCHEMA, _DUPLICATES_SCHEMA, _SHARED_SPANS_SCHEMA]
)
_SOURCE_SPANS_TYPE = pa.list_(
    pa.struct({"source_id": LONG, "start": LONG, "end": LONG})
)
_EXACT_MATCHES_SCHEMA = pa.schema({"doc_id": LONG, "verbatim": _SOURCE_SPANS_TYPE})
_CHUNKS_SCHEMA = pa.schema({"source_id": LONG, "chunk": INT, "tokens": BLOB})
_VERIFIED_SCHEMA = pa.schema(
    {
        "doc_id": LONG,
        "spans": _SOURCE_SPANS_TYPE,
        "stretches": SEGMENTS_TYPE,
        "unsettled": pa.bool_(),
    }
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": LONG,
        "text": pa.string(),
        "n_words": LONG,
        "passages": SPANS,
        "source_ids": LONGS,
    }
)

_CHUNK_STARTS = 128
_TOKEN_BYTES = 4
# Small enough that a block's arrays stay in the CPU cache and memory is reused between blocks.
_BLOCK_BYTES = 512 * 1024


def remove_duplicate_passages(
    docs_df: DataFrame,
    rule: PassageMatchConfig = PassageMatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove passages that have a near-duplicate in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, the removed ``passages``
    as half-open word ranges, and the ``source_ids`` they were found in. Words are split on
    whitespace, and A-Z are matched case-insensitively. Other columns are ignored.

    Null text is treated as empty. Texts shorter than a passage, duplicates within one document and
    rows with a null id are unchanged. Rows are deduplicated by id, keeping the greatest text.
    """
    texts_df = shards.select_texts(docs_df)
    deduped_df = shards.deduplicate_by_id(texts_df)
    sharding = Sharding.of(docs_df, shard_bytes)
    candidates_df, exact_matches_df, shared_df = _PassageSearch(rule, sharding).run(
        texts_df
    )
    unverified_df = deduped_df.join(
        _with_source_tokens(candidates_df, deduped_df, rule), "doc_id", "left"
    )
    unverified_df = unverified_df.join(exact_matches_df, "doc_id", "left").join(
        shared_df, "doc_id", "left"
    )
    unverified_df = unverified_df.dropna(
        "all", subset=["candidates", "verbatim", "shared"]
    )
    verified_df = tasks.map_blocks(
        unverified_df,
        partial(_verify_candidates, rule, sharding),
        _VERIFIED_SCHEMA,
        _BLOCK_BYTES,
    )
    verified_df = tasks.stored(verified_df, "verified-passages")
    matches_df = PassageJoin(rule).run(
        sharding.spread(verified_df.select("doc_id", "stretches"))
    )

    alignments_df = _with_source_tokens(
        _unresolved_candidates(candidates_df, verified_df, matches_df), deduped_df, rule
    )
    joined_df = deduped_df.join(alignments_df, "doc_id", "left")
    joined_df = joined_df.join(
        _combine_spans(verified_df, matches_df), "doc_id", "left"
    )
    null_id_df = texts_df.where(col("doc_id").isNull())
    joined_df = joined_df.unionByName(null_id_df, allowMissingColumns=True)
    return tasks.map_blocks(
        joined_df, partial(_remove_passages, rule), _CLEANED_SCHEMA, _BLOCK_BYTES
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, minus passages of 50+ words that nearly match an earlier document."""
    cleaned_df = remove_duplicate_passages(tables.load(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        total_length(col("passages")).alias("n_removed"),
        F.size("passages").cast("long").alias("n_passages"),
        "passages",
        "source_ids",
        "text",
    )


@dataclass(frozen=True)
class _PassageSearch:
    rule: PassageMatchConfig
    sharding: Sharding

    def run(self, texts_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the candidates, exact digest matches (``verbatim``) and ``shared`` passages.

        Passages that begin between a candidate's ``start`` and ``end`` may duplicate those at a
        relative offset of ``shift`` tokens in its source.
        """
        sharded_df = self.sharding.deal(texts_df)
        postings_df = tasks.per_group(
            sharded_df, "shard", self._report, _POSTINGS_LAYOUT.schema
        )
        first_occurrences_df = tasks.per_group(
            postings_df,
            "bucket",
            _find_first_occurrences,
            _FIRST_OCCURRENCES_LAYOUT.schema,
        )
        results_df = tasks.map_cogroups(
            sharded_df,
            first_occurrences_df,
            "shard",
            self._match,
            _SEARCH_RESULTS_SCHEMA,
        )
        results_df = tasks.stored(results_df, "passages")
        digests_df = results_df.where("bucket IS NOT NULL").select(
            _DIGESTS_SCHEMA.names
        )
        cross_shard_df = tasks.per_group(
            digests_df, "bucket", _find_duplicates_in_bucket, _DUPLICATES_SCHEMA
        )
        within_shard_df = results_df.where("source_ids IS NOT NULL").select(
            _DUPLICATES_SCHEMA.names
        )
        duplicates_df = within_shard_df.union(cross_shard_df)
        candidates_df = results_df.where("shift IS NOT NULL").select(
            _CANDIDATES_SCHEMA.names
        )
        exact_matches_df = tasks.per_group(
            duplicates_df, "shard", _group_duplicates_by_document, _EXACT_MATCHES_SCHEMA
        )
        return (
            candidates_df,
            exact_matches_df,
            results_df.where("shared IS NOT NULL").select(_SHARED_SPANS_SCHEMA.names),
        )

    def _report(self, shard: pa.Table) -> pa.Table:
        """Return each key's first occurrence in the shard, setting ``again`` if the key recurs."""
        shard = shard.sort_by("doc_id")
        blocks = (
            (windows.key, windows.row + row_offset << 32 | windows.centre)
            for row_offset, windows in self._blocks(shard)
        )
        keys, positions = map(np.concatenate, zip(*blocks))
        order = arrays.stable_order(keys)
        keys, positions = keys[order], positions[order]
        group_starts = np.flatnonzero(arrays.run_starts(keys))
        is_repeated = np.diff(group_starts, append=len(keys)) > 1
        keys = keys[group_starts]
        positions = np.minimum.reduceat(positions, group_starts)
        doc_ids = shard["doc_id"].to_numpy()[positions >> 32]
        centres = positions.astype(np.int32)
        postings = shards.pack_by_bucket(
            shard, keys, doc_ids=doc_ids, centres=centres, again=is_repeated
        )
        return _POSTINGS_LAYOUT.table(**postings)

    def _match(self, shard: pa.Table, first_occurrences: pa.Table) -> pa.Table:
        first_occurrences = _FIRST_OCCURRENCES_LAYOUT.opened(first_occurrences)
        key_index = pd.Index(arrays.flatten_lists(first_occurrences["keys"]))
        doc_ids, centres = (
            np.append(arrays.flatten_lists(first_occurrences[name]), 0)
            for name in _POSITION_FIELDS
        )
        results, unclassified = [], []
        for _, windows in self._blocks(shard):
            indices = key_index.get_indexer(windows.key)
            source_id = np.where(indices < 0, windows.doc_id, doc_ids[indices])
            shift = np.where(indices < 0, 0, centres[indices] - windows.centre)
            results.append(
                build_table(_CANDIDATES_SCHEMA, **windows.candidates(source_id, shift))
            )
            results.append(
                build_table(
                    _SHARED_SPANS_SCHEMA,
                    **windows.shared_passages(indices >= 0, source_id, shift),
                )
            )
            unclassified.append(windows.open_passages(source_id, shift))
        duplicates, originals = _compare_digests(*np.hstack(unclassified))
        buckets = shards.key_to_bucket(
            self.sharding.keys(originals[-2] + originals[-1])
        )
        digests = shards.pack_by_destination(
            "bucket", buckets, **dict(zip(_DIGEST_COLUMNS, originals))
        )
        shard_id = shard["shard"][0].as_py()
        results.append(
            build_table(
                _DIGESTS_SCHEMA,
                **digests,
                shard=np.full(len(digests["bucket"]), shard_id),
            )
        )
        results.append(
            _route_to_shards(duplicates, np.full(duplicates.shape[1], shard_id))
        )
        return pa.concat_tables(results, promote_options="default").combine_chunks()

    def _blocks(self, shard: pa.Table) -> Iterator[tuple[int, CompactWindows]]:
        for rows in tasks.iter_block_slices(shard["text"], _BLOCK_BYTES):
            yield rows.start, CompactWindows(shard[rows], self.rule, self.sharding)


def _find_first_occurrences(notes: pa.Table) -> pa.Table:
    """Return, per shard, the first occurrence of each key repeated within or across shards."""
    notes = _POSTINGS_LAYOUT.opened(notes)
    keys = shards.unpack_bucket_keys(notes)
    is_repeated = arrays.flatten_lists(notes["again"])
    order = arrays.stable_order(keys)
    is_group_start = arrays.run_starts(keys[order])
    order = order[is_repeated[order] | ~(is_group_start & np.roll(is_group_start, -1))]
    keys = keys[order]
    doc_ids = arrays.flatten_lists(notes["doc_ids"])[order]
    is_group_start = arrays.run_starts(keys)
    group = np.cumsum(is_group_start) - 1
    is_duplicate = (
        doc_ids > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[group]
    )
    first = np.flatnonzero(~is_duplicate)[group]
    first_occurrences = shards.pack_by_destination(
        "shard",
        shards.senders(notes)[order],
        keys=keys,
        doc_ids=doc_ids[first],
        centres=arrays.flatten_lists(notes["centres"])[order[first]],
    )
    return _FIRST_OCCURRENCES_LAYOUT.table(**first_occurrences)


def _compare_digests(
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    head_hash: np.ndarray,
    tail_hash: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split spans by digest into duplicates of an earlier document and their originals.

    Only the originals are shuffled to buckets, with overlaps merged. A bucket therefore receives a
    passage from one document per shard, however common or repetitive it is.
    """
    digest, representative = arrays.factorize_pairs(
        np.unique(head_hash, return_inverse=True)[1], tail_hash
    )
    first_ids = doc_id[representative]
    np.minimum.at(first_ids, digest, doc_id)
    is_duplicate = doc_id > first_ids[digest]
    span_digest, *spans = arrays.merge_spans(
        digest[~is_duplicate], start[~is_duplicate], end[~is_duplicate]
    )
    originals = np.array(
        [
            first_ids[span_digest],
            *spans,
            head_hash[representative[span_digest]],
            tail_hash[representative[span_digest]],
        ]
    )
    return (
        _merge_spans_by_source(
            doc_id[is_duplicate],
            first_ids[digest[is_duplicate]],
            start[is_duplicate],
            end[is_duplicate],
        ),
        originals,
    )


def _merge_spans_by_source(
    doc_id: np.ndarray, source_id: np.ndarray, *spans: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans per document and source, and return them sorted by document."""
    pair, representative = arrays.factorize_pairs(
        np.unique(doc_id, return_inverse=True)[1], source_id
    )
    pair, start, end = arrays.merge_spans(pair, *spans)
    return np.array(
        [doc_id[representative[pair]], source_id[representative[pair]], start, end]
    )


def _route_to_shards(repeats: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    return build_table(
        _DUPLICATES_SCHEMA,
        **shards.pack_by_destination(
            "shard", shard_ids, **dict(zip(_DUPLICATE_COLUMNS, repeats))
        ),
    )


def _find_duplicates_in_bucket(digests: pa.Table) -> pa.Table:
    """Find the exact duplicates in a bucket and route them back to their shards.

    Adjacent passages hash to different buckets, so they can only be merged in their shard.
    """
    duplicates, _ = _compare_digests(
        *(arrays.flatten_lists(digests[name]) for name in _DIGEST_COLUMNS)
    )
    shard_ids = digests["shard"].to_numpy().repeat(arrays.sizes_of(digests["doc_ids"]))
    indices = arrays.index_in(duplicates[0], arrays.flatten_lists(digests["doc_ids"]))
    return _route_to_shards(duplicates, shard_ids[indices])


def _group_duplicates_by_document(repeats: pa.Table) -> pa.Table:
    doc_id, source_id, start, end = _merge_spans_by_source(
        *(arrays.flatten_lists(repeats[name]) for name in _DUPLICATE_COLUMNS)
    )
    doc_ids, row = np.unique(doc_id, return_inverse=True)
    spans = arrays.make_struct_array(source_id=source_id, start=start, end=end)
    return build_table(
        _EXACT_MATCHES_SCHEMA,
        doc_id=doc_ids,
        verbatim=arrays.group_into_lists(row, len(doc_ids), spans),
    )


def _with_source_tokens(
    candidates_df: DataFrame, texts_df: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Collect each document's ``candidates`` with the aligned tokens from their sources.

    Each source is read once, in fixed-size chunks, however many documents reference it.
    """
    source_ranges_df = candidates_df.withColumns(
        {
            "start": greatest(col("start") + col("shift"), lit(0)),
            "end": col("end") + col("shift"),
        }
    ).where(col("start") < col("end"))
    first_chunk, last_chunk = (
        (pos / _CHUNK_STARTS).cast("int") for pos in (col("start"), col("end") - 1)
    )
    exploded_df = source_ranges_df.withColumn(
        "chunk", explode(sequence(first_chunk, last_chunk))
    )
    required_chunks_df = exploded_df.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("chunk").alias("chunks")
    )
    sources_df = texts_df.join(required_chunks_df, "doc_id")
    chunks_df = tasks.map_blocks(
        sources_df, partial(_build_token_chunks, rule), _CHUNKS_SCHEMA, _BLOCK_BYTES
    )

    chunk_start = col("chunk") * _CHUNK_STARTS
    start = greatest("start", chunk_start)
    offset = start - chunk_start
    size = col("end") - start + rule.tokens - 1
    source_tokens = substring("tokens", offset * _TOKEN_BYTES + 1, size * _TOKEN_BYTES)
    candidate = struct(
        "source_id",
        "shift",
        (start - col("shift")).alias("start"),
        source_tokens.alias("tokens"),
    )
    joined_df = salted_join(exploded_df, chunks_df, ["source_id", "chunk"], "doc_id")
    return joined_df.groupBy("doc_id").agg(collect_list(candidate).alias("candidates"))


def _build_token_chunks(rule: PassageMatchConfig, block: pa.RecordBatch) -> pa.Table:
    words = Words.of(Texts.of(block["text"]))
    row = arrays.parent_indices(arrays.sizes_of(block["chunks"]))
    chunk = arrays.flatten_lists(block["chunks"])
    starts = chunk * _CHUNK_STARTS
    ends = words.counts[row] - rule.shingle_words + 1
    sizes = np.clip(ends - starts, 0, _CHUNK_STARTS + rule.tokens - 1)
    tokens = words.shingles_at(row, starts, sizes, rule.shingle_words).astype(np.int32)
    return build_table(
        _CHUNKS_SCHEMA,
        source_id=block["doc_id"].take(row),
        chunk=chunk,
        tokens=blobs.of(arrays.sizes_to_offsets(sizes), tokens),
    )


def _verify_candidates(
    rule: PassageMatchConfig, sharding: Sharding, block: pa.RecordBatch
) -> pa.Table:
    """Verify candidates against their first occurrences and merge in the exact digest matches.

    Returns the confirmed ``spans`` and the segments (``stretches``) to pass to the passage join.
    """
    source_ids, _, starts, source_tokens = block["candidates"].flatten().flatten()
    rows = arrays.parent_indices(arrays.sizes_of(block["candidates"]))
    starts = starts.to_numpy()
    source_tokens, sizes = blobs.contents(source_tokens, np.int32)
    shared_rows = arrays.parent_indices(arrays.sizes_of(block["shared"]))
    shared_starts, shared_ends = map(np.asarray, block["shared"].flatten().flatten())
    shared_sizes = shared_ends - shared_starts + rule.tokens - 1
    words = Words.of(Texts.of(block["text"]))
    token_ranges = np.hstack(
        [(rows, starts, sizes), (shared_rows, shared_starts, shared_sizes)]
    )
    doc_tokens, shared_tokens = np.split(
        words.shingles_at(*token_ranges, rule.shingle_words), [len(source_tokens)]
    )

    positions = arrays.concat_ranges(starts, sizes)
    first, last = _find_similar_segments(
        doc_tokens.astype(np.int32), source_tokens, sizes, rule
    )
    confirmed = arrays.parent_indices_at(arrays.sizes_to_offsets(sizes), first)
    spans = positions[first], positions[last] + rule.shingle_words
    near_matches = rows[confirmed], source_ids.to_numpy()[confirmed], *spans
    exact_rows = arrays.parent_indices(arrays.sizes_of(block["verbatim"]))
    exact_matches = exact_rows, *map(np.asarray, block["verbatim"].flatten().flatten())
    row, source_id, start, end = _merge_spans_by_source(
        *np.hstack([near_matches, exact_matches])
    )
    spans = arrays.make_struct_array(source_id=source_id, start=start, end=end)

    is_retained = np.ones(len(words.starts), bool)
    offsets = words.offsets
    span_rows, start, end = arrays.merge_spans(row, start, end)
    is_retained[
        arrays.concat_ranges(
            offsets[span_rows] + start, end - start - rule.shingle_words + 1
        )
    ] = False
    is_retained = is_retained[
        arrays.concat_ranges(offsets[shared_rows] + shared_starts, shared_sizes)
    ]
    segment_offsets = arrays.sizes_to_offsets(shared_sizes)
    segments = arrays.make_struct_array(
        start=shared_starts,
        keys=blobs.of(segment_offsets, sharding.keys(shared_tokens)),
        standing=blobs.of(segment_offsets, is_retained),
    )
    return build_table(
        _VERIFIED_SCHEMA,
        doc_id=block["doc_id"],
        spans=arrays.group_into_lists(row, len(block), spans),
        stretches=arrays.group_into_lists(shared_rows, len(block), segments),
        unsettled=np.bincount(
            shared_rows.repeat(shared_sizes)[is_retained], minlength=len(block)
        )
        > 0,
    )


def _combine_spans(verified_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` from the verified candidates and passage join matches."""
    spans_df = verified_df.select("doc_id", inline("spans"))
    spans_df = spans_df.union(matches_df.select(spans_df.columns))
    span = struct("source_id", "start", "end")
    return spans_df.groupBy("doc_id").agg(collect_set(span).alias("spans"))


def _unresolved_candidates(
    candidates_df: DataFrame, verified_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return candidates from any source for documents that first occurrences left unresolved."""
    unresolved_df = verified_df.where("unsettled")
    extra_candidates_df = matches_df.withColumns(
        {"start": col("at"), "end": col("at") + 1}
    ).drop("at")
    return candidates_df.join(unresolved_df, "doc_id", "left_semi").unionByName(
        extra_candidates_df
    )


def _find_long_spans(
    rule: PassageMatchConfig, words: Words, candidates: pa.ListArray
) -> tuple:
    """Return the row, source, start and end of similar passages in contiguous candidate runs."""
    *fields, source_tokens = candidates.flatten().flatten()
    source_ids, shifts, starts = map(np.asarray, fields)
    rows = arrays.parent_indices(arrays.sizes_of(candidates))
    source_tokens, sizes = blobs.contents(source_tokens, np.int32)
    alignment, _ = arrays.factorize_pairs(
        arrays.factorize_pairs(rows, source_ids)[0], shifts
    )
    candidate_indices = arrays.parent_indices(sizes)
    positions = arrays.concat_ranges(starts, sizes)
    packed_keys, unique_indices = np.unique(
        alignment[candidate_indices] << 32 | positions, return_index=True
    )
    candidate_indices = candidate_indices[unique_indices]
    positions = positions[unique_indices]
    segment_ids = np.cumsum(np.diff(packed_keys, prepend=-2) != 1) - 1
    doc_tokens = words.shingles_at(rows, starts, sizes, rule.shingle_words)[
        unique_indices
    ].astype(np.int32)
    first, end = find_similar_long_passages(
        doc_tokens, source_tokens[unique_indices], segment_ids, rule
    )
    spans = positions[first], positions[end - 1] + rule.shingle_words
    return rows[candidate_indices[first]], source_ids[candidate_indices[first]], *spans


def _remove_passages(rule: PassageMatchConfig, block: pa.RecordBatch) -> pa.Table:
    texts = Texts.of(block["text"])
    words = Words.of(texts)
    span_rows = arrays.parent_indices(arrays.sizes_of(block["spans"]))
    short_spans = span_rows, *map(np.asarray, block["spans"].flatten().flatten())
    row, source_id, start, end = np.hstack(
        [short_spans, _find_long_spans(rule, words, block["candidates"])]
    )
    sources = np.unique([row, source_id], axis=1)
    row, start, end = arrays.merge_spans(row, start, end)
    word_starts = np.append(words.starts, len(texts.data))
    byte_ends = np.minimum(
        word_starts[words.offsets[row] + end], texts.offsets[row + 1]
    )
    cleaned_texts = texts.without(word_starts[words.offsets[row] + start], byte_ends)
    return build_table(
        _CLEANED_SCHEMA,
        doc_id=block["doc_id"],
        text=cleaned_texts.to_arrow(pa.string()),
        n_words=words.counts,
        passages=arrays.group_into_lists(
            row, len(texts), arrays.make_struct_array(start=start, end=end)
        ),
        source_ids=arrays.group_into_lists(sources[0], len(texts), sources[1]),
    )


def _find_similar_segments(
    doc_tokens: np.ndarray,
    source_tokens: np.ndarray,
    sizes: np.ndarray,
    rule: PassageMatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Locate the first and last shared token of each run of similar passages in aligned arrays."""
    width = rule.tokens
    starts = arrays.concat_ranges(
        arrays.sizes_to_offsets(sizes)[:-1], np.maximum(sizes - width + 1, 0)
    )
    if not starts.size:
        return starts, starts
    # If no token occurs at two positions, the mismatch count gives the exact Jaccard similarity.
    cumulative_mismatches = arrays.sizes_to_offsets(doc_tokens != source_tokens)
    mismatches = cumulative_mismatches[starts + width] - cumulative_mismatches[starts]
    is_similar = (mismatches == 0) | (
        (width - mismatches) / (width + mismatches) >= rule.similarity
    )
    needs_full_check = (mismatches > 0) & _has_duplicate_token(
        doc_tokens, source_tokens, width
    )[starts]
    doc_tokens, source_tokens = sliding_window_view(
        doc_tokens, width
    ), sliding_window_view(source_tokens, width)
    for batch in split_into_batches(np.flatnonzero(needs_full_check)):
        is_similar[batch] = are_similar(
            doc_tokens[starts[batch]], source_tokens[starts[batch]], rule
        )
    starts = starts[is_similar]
    _, first, end = arrays.merge_spans(np.zeros_like(starts), starts, starts + 1)
    first_bounds, last_bounds = (
        pos + shared_bounds(doc_tokens[pos], source_tokens[pos])
        for pos in (first, end - 1)
    )
    return first_bounds[0], last_bounds[1]


def _has_duplicate_token(
    doc_tokens: np.ndarray, source_tokens: np.ndarray, width: int
) -> np.ndarray:
    """Flag each window of ``width`` in which a token occurs at two positions, in either array."""
    mismatch_positions = np.flatnonzero(doc_tokens != source_tokens)
    tokens = np.append(doc_tokens, source_tokens[mismatch_positions]).astype(np.int64)
    packed_keys = np.sort(
        tokens << 32 | np.append(np.arange(len(doc_tokens)), mismatch_positions)
    )
    duplicate_indices = np.flatnonzero(~arrays.run_starts(packed_keys >> 32))
    positions = packed_keys.astype(np.uint32)
    next_position = np.full(len(doc_tokens), len(doc_tokens) + width, np.uint32)
    np.minimum.at(
        next_position, positions[duplicate_indices - 1], positions[duplicate_indices]
    )
    return np.minimum.accumulate(next_position[::-1])[::-1] < np.arange(
        width, len(doc_tokens) + width
    )
