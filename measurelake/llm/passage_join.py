"""An exact similarity join for passages that remain after matching against first occurrences.

The input is the text segments (``stretches``) whose MinHash values occur in multiple documents.
The join finds every similar pair that would remove at least one more word. Comparing all pairs
would be quadratic in the frequency of a common line, so it uses prefix filtering: with tokens
sorted rarest first, the first token shared by two similar passages is in a short prefix of both
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

1. Aggregate each token's count and first document ID by bucket.
2. Use passages with enough tokens from earlier documents as probes, keyed on their rarest such
   tokens.
3. Compare each probe with all distinct candidate passages for its keys, in tiles of bounded size.

A pair's full overlap is found under its rarest shared token, so candidates omit tokens rarer than
the join key. The many occurrences of a common line, which differ only in such tokens, then
deduplicate to a few candidates.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from measurelake.llm import arrays, blobs, shards, tasks
from measurelake.llm.blobs import BLOB, BlobLayout
from measurelake.llm.passage_windows import PassageMatchConfig
from measurelake.llm.tasks import INT, INTS, LONG, LONGS, build_table
from measurelake.operators.lookups import look_up

SEGMENTS_TYPE = pa.list_(pa.struct({"start": INT, "keys": BLOB, "standing": BLOB}))

_TOKEN_COUNTS_LAYOUT = BlobLayout(
    pa.schema(dict(bucket=INT, shard=INT, keys=INTS, first_ids=LONGS, counts=INTS))
)
_TOKEN_TOTALS_LAYOUT = BlobLayout(
    pa.schema(dict(shard=INT, keys=LONGS, first_ids=LONGS, counts=INTS))
)
_REQUESTS_SCHEMA = pa.schema(dict(shard=INT, wanted=LONGS, sizes=INTS, limits=INTS))
_PASSAGES_SCHEMA = pa.schema(
    dict(key=LONG, doc_id=LONG, start=INT, size=INT, limit=INT, tokens=BLOB)
)
_MATCHES_SCHEMA = pa.schema(
    dict(doc_id=LONG, source_id=LONG, at=INT, shift=INT, start=LONG, end=LONG)
)

_JOIN_SIDES = ("own", "other")
_TILE_SIDE = 128
_BATCH_SIZE = 8192
# Tolerance so that floating-point rounding does not reject a bound that is met exactly.
_EPSILON = 1e-9


@dataclass(frozen=True)
class PassageJoin:
    rule: PassageMatchConfig

    def run(self, docs: DataFrame) -> DataFrame:
        """Find word spans (``start`` to ``end``) where ``doc_id`` nearly duplicates ``source_id``.

        ``at`` is the passage's token offset, and ``at + shift`` is its offset in the source.
        ``docs`` must have ``doc_id`` and ``stretches`` columns and be partitioned by ``shard``.
        """
        token_counts = tasks.per_group(
            docs, "shard", _count_tokens, _TOKEN_COUNTS_LAYOUT.schema
        )
        token_totals = tasks.per_group(
            token_counts, "bucket", _aggregate_token_counts, _TOKEN_TOTALS_LAYOUT.schema
        )
        probes = tasks.map_cogroups(
            docs, token_totals, "shard", self._asking, _PASSAGES_SCHEMA
        )
        probes = tasks.stored(probes, "asking-passages")
        probe_keys = probes.groupBy(
            shiftright("key", 32).cast("int").alias("bucket"), "key"
        ).agg(F.min("size").alias("size"), F.max("limit").alias("limit"))
        requests = tasks.map_cogroups(
            token_counts, probe_keys, "bucket", _route_token_requests, _REQUESTS_SCHEMA
        )
        requests_and_totals = requests.unionByName(
            token_totals, allowMissingColumns=True
        )
        candidates = tasks.map_cogroups(
            docs, requests_and_totals, "shard", self._answering, _PASSAGES_SCHEMA
        )
        distinct_candidates = candidates.groupBy("key", "size", "limit", "tokens").agg(
            F.min(struct("doc_id", "start")).alias("first")
        )
        distinct_candidates = distinct_candidates.select("*", "first.*").drop("first")
        tiles = _build_tiles(
            probes, tasks.stored(distinct_candidates, "answering-passages")
        )
        matches = tasks.map_partitions(
            tiles, lambda batches: map(self._compare, batches), _MATCHES_SCHEMA
        )
        first_source = F.min(struct("source_id", "shift")).alias("first")
        earliest_matches = matches.groupBy("doc_id", "at", "start", "end").agg(
            first_source
        )
        return tasks.stored(
            earliest_matches.select("*", "first.*").drop("first"), "matched-passages"
        )

    def _asking(self, shard: pa.Table, token_totals: pa.Table) -> pa.Table:
        segments = _ShardSegments(shard, token_totals, self.rule)
        in_earlier_doc = segments.first_ids < segments.doc_ids
        starts = segments.with_enough(in_earlier_doc)
        shared_idx = np.flatnonzero(in_earlier_doc)
        first_shared = shared_idx[np.searchsorted(shared_idx, starts)]
        last_shared = shared_idx[
            np.searchsorted(shared_idx, starts + self.rule.tokens) - 1
        ]
        retained_cumsum = arrays.sizes_to_offsets(segments.standing)
        starts = starts[
            retained_cumsum[last_shared + 1] > retained_cumsum[first_shared]
        ]
        return segments.passages(
            segments.prefixes(starts, in_earlier_doc, must_add=True)
        )

    def _answering(self, shard: pa.Table, requests_and_totals: pa.Table) -> pa.Table:
        requested_keys = pd.Index(arrays.flatten_lists(requests_and_totals["wanted"]))
        if requested_keys.empty:
            return _PASSAGES_SCHEMA.empty_table()
        segments = _ShardSegments(shard, requests_and_totals, self.rule)
        request_idx = requested_keys.get_indexer(segments.keys)
        is_shared = segments.counts > 1
        starts = segments.with_enough(is_shared)
        request_cumsum = arrays.sizes_to_offsets(request_idx >= 0)
        prefixes = segments.prefixes(
            starts[request_cumsum[starts + self.rule.tokens] > request_cumsum[starts]],
            is_shared,
        )
        _, position, size, limit = prefixes = prefixes[:, request_idx[prefixes[1]] >= 0]
        min_size, max_limit = (
            arrays.flatten_lists(requests_and_totals[name])[request_idx[position]]
            for name in ("sizes", "limits")
        )
        return segments.passages(
            prefixes[:, (size <= max_limit) & (min_size <= limit)], without_rarer=True
        )

    def _compare(self, tiles: pa.RecordBatch) -> pa.Table:
        rule = self.rule
        sides = [tiles[side] for side in _JOIN_SIDES]
        probe_counts, candidate_counts = map(arrays.sizes_of, sides)
        probes, candidates = (_unpack_passages(side.flatten(), rule) for side in sides)
        tile_idx = arrays.parent_indices(probe_counts)
        probe_idx = arrays.parent_indices(candidate_counts[tile_idx])
        candidate_idx = arrays.concat_ranges(
            arrays.sizes_to_offsets(candidate_counts)[tile_idx],
            candidate_counts[tile_idx],
        )
        is_eligible = candidates["doc_id"][candidate_idx] < probes["doc_id"][probe_idx]
        is_eligible &= candidates["size"][candidate_idx] <= probes["limit"][probe_idx]
        is_eligible &= probes["size"][probe_idx] <= candidates["limit"][candidate_idx]
        matches = []
        for batch in split_into_batches(np.flatnonzero(is_eligible)):
            probe_rows = probe_idx[batch]
            candidate_rows = candidate_idx[batch]
            candidate_tokens = candidates["tokens"][candidate_rows]
            num_probe_only = _distinct_counts(
                np.hstack([probes["tokens"][probe_rows], candidate_tokens])
            )
            num_probe_only -= _distinct_counts(candidate_tokens)
            intersection = probes["size"][probe_rows] - num_probe_only
            union = candidates["size"][candidate_rows] + num_probe_only
            probe_rows, candidate_rows = np.array([probe_rows, candidate_rows])[
                :, intersection / union >= rule.similarity
            ]
            bounds = shared_bounds(
                probes["tokens"][probe_rows], candidates["tokens"][candidate_rows]
            )
            probe_starts = probes["start"][probe_rows]
            ids = {
                "doc_id": probes["doc_id"][probe_rows],
                "source_id": candidates["doc_id"][candidate_rows],
            }
            span = {
                "start": probe_starts + bounds[0],
                "end": probe_starts + bounds[1] + rule.shingle_words,
            }
            shift = candidates["start"][candidate_rows] - probe_starts
            matches.append(
                build_table(
                    _MATCHES_SCHEMA, **ids, **span, at=probe_starts, shift=shift
                )
            )
        return pa.concat_tables(matches).combine_chunks()


def split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    """Split into one or more batches, each small enough to materialize its passages as a matrix."""
    return np.array_split(values, len(values) // _BATCH_SIZE + 1)


def are_similar(
    ours: np.ndarray, theirs: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Return whether each pair of token rows meets the Jaccard similarity threshold."""
    union = _distinct_counts(np.hstack([ours, theirs]))
    intersection = _distinct_counts(ours) + _distinct_counts(theirs) - union
    return intersection / union >= rule.similarity


def shared_bounds(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """For each row, return the first and last position in ``ours`` of a token in ``theirs``."""
    is_shared = (ours[:, :, None] == theirs[:, None, :]).any(axis=2)
    return np.array(
        [
            is_shared.argmax(axis=1),
            ours.shape[1] - 1 - is_shared[:, ::-1].argmax(axis=1),
        ]
    )


class _ShardSegments:
    """The tokens in one shard's segments, with their global ``counts`` and ``first_ids``."""

    def __init__(
        self, shard: pa.Table, token_totals: pa.Table, rule: PassageMatchConfig
    ):
        self.keys, self.doc_ids, segments = _extract_tokens(shard)
        self.standing, sizes = blobs.contents(segments.field("standing"), np.bool_)
        token_totals = _TOKEN_TOTALS_LAYOUT.opened(token_totals)
        totals_idx = pd.Index(arrays.flatten_lists(token_totals["keys"])).get_indexer(
            self.keys
        )
        self.counts = np.append(arrays.flatten_lists(token_totals["counts"]), 1)[
            totals_idx
        ]
        first_ids = np.append(arrays.flatten_lists(token_totals["first_ids"]), 0)[
            totals_idx
        ]
        self.first_ids = np.where(totals_idx < 0, self.doc_ids, first_ids)

        self._rule = rule
        self._in_document = arrays.concat_ranges(
            segments.field("start").to_numpy(), sizes
        )
        self._starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(sizes)[:-1], sizes - rule.tokens + 1
        )
        # Count a token only in passages that start after its previous occurrence.
        self._counts_from = (np.arange(len(self.keys)) - rule.tokens + 1).clip(0)
        order = arrays.stable_order(self.keys)
        duplicate_idx = np.flatnonzero(~arrays.run_starts(self.keys[order]))
        np.maximum.at(
            self._counts_from, order[duplicate_idx], order[duplicate_idx - 1] + 1
        )
        self._sizes = self._distinct(np.ones(len(self.keys), bool))
        frequency_order = order[arrays.stable_order(self.counts[order])]
        self._ranks = np.empty_like(frequency_order)
        self._ranks[frequency_order] = np.cumsum(
            arrays.run_starts(self.keys[frequency_order])
        )

    def with_enough(self, is_eligible: np.ndarray) -> np.ndarray:
        """Return start offsets of passages with enough eligible tokens to meet the threshold."""
        meets_threshold = (
            self._distinct(is_eligible) + _EPSILON
            >= self._rule.similarity * self._sizes
        )
        return self._starts[meets_threshold[self._starts]]

    def prefixes(
        self, starts: np.ndarray, is_eligible: np.ndarray, must_add=False
    ) -> np.ndarray:
        """Find each passage's prefix tokens: those that could be the rarest shared with a match.

        Returns the passage start, the token position, the passage size in distinct tokens, and the
        maximum size of a matching passage. With ``must_add``, a match must remove an additional
        word, so it must share either a retained (``standing``) token or tokens on both sides of one.
        """
        results, threshold = [], self._rule.similarity
        offsets = np.arange(self._rule.tokens)
        offset_bits = self._rule.tokens.bit_length()
        for batch in split_into_batches(starts):
            windows = batch[:, None] + offsets
            packed_ranks = np.sort(self._ranks[windows] << offset_bits | offsets)
            positions = batch[:, None] + (packed_ranks & (1 << offset_bits) - 1)
            token_mask = is_eligible[positions] & (
                self._counts_from[positions] <= batch[:, None]
            )
            suffix_counts = token_mask[:, ::-1].cumsum(axis=1)[:, ::-1]
            size = self._sizes[batch]
            if must_add:
                is_retained = self.standing[windows]
                first_retained = windows[:, :1] + is_retained.argmax(
                    axis=1, keepdims=True
                )
                last_retained = windows[:, -1:] - is_retained[:, ::-1].argmax(
                    axis=1, keepdims=True
                )
                for side_mask in (
                    positions >= first_retained,
                    positions <= last_retained,
                ):
                    token_mask &= (is_eligible[positions] & side_mask)[:, ::-1].cumsum(
                        axis=1
                    )[:, ::-1] > 0
            row, rank = np.nonzero(
                token_mask & (suffix_counts + _EPSILON >= threshold * size[:, None])
            )
            limit = (
                suffix_counts[row, rank] * (1 + 1 / max(threshold, _EPSILON))
                - size[row]
                + _EPSILON
            )
            limit = np.minimum(limit, self._rule.tokens).astype(np.int64)
            results.append(
                np.array([batch[row], positions[row, rank], size[row], limit])
            )
        return np.hstack(results)

    def passages(self, prefixes: np.ndarray, without_rarer=False) -> pa.Table:
        window_size = self._rule.tokens
        tokens = self.keys.astype(np.int32)
        tables = []
        for batch in split_into_batches(prefixes.T):
            start, position, size, limit = batch.T
            windows = start[:, None] + np.arange(window_size)
            key_position = position[:, None]
            if without_rarer:
                windows = np.where(
                    self._ranks[windows] < self._ranks[key_position],
                    key_position,
                    windows,
                )
            token_blobs = blobs.of(
                np.arange(len(start) + 1) * window_size, tokens[windows.ravel()]
            )
            location_cols = {
                "doc_id": self.doc_ids[start],
                "start": self._in_document[start],
            }
            content_cols = {
                "key": self.keys[position],
                "size": size,
                "limit": limit,
                "tokens": token_blobs,
            }
            tables.append(
                build_table(_PASSAGES_SCHEMA, **location_cols, **content_cols)
            )
        return pa.concat_tables(tables)

    def _distinct(self, is_eligible: np.ndarray) -> np.ndarray:
        """Count the distinct eligible tokens in the passage starting at each position."""
        increments = np.bincount(
            self._counts_from[is_eligible], minlength=len(is_eligible)
        )
        return np.cumsum(increments - is_eligible) + is_eligible


def _extract_tokens(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Return each token's key and document ID, along with the flattened segments."""
    segments = pc.list_flatten(shard["stretches"].combine_chunks())
    doc_ids = shard["doc_id"].to_numpy().repeat(arrays.sizes_of(shard["stretches"]))
    keys, sizes = blobs.contents(segments.field("keys"), np.int64)
    return keys, doc_ids.repeat(sizes), segments


def _count_tokens(shard: pa.Table) -> pa.Table:
    keys, doc_ids, _ = _extract_tokens(shard)
    order = arrays.stable_order(keys)
    group_starts = np.flatnonzero(arrays.run_starts(keys[order]))
    first_ids = np.minimum.reduceat(doc_ids[order], group_starts)
    counts = np.diff(group_starts, append=len(keys))
    columns = shards.pack_by_bucket(
        shard, keys[order[group_starts]], first_ids=first_ids, counts=counts
    )
    return _TOKEN_COUNTS_LAYOUT.table(**columns)


def _aggregate_token_counts(tallies: pa.Table) -> pa.Table:
    """Compute each repeated token's global count and first document ID for its source shards."""
    tallies = _TOKEN_COUNTS_LAYOUT.opened(tallies)
    keys = shards.unpack_bucket_keys(tallies)
    order = arrays.stable_order(keys)
    group_starts = arrays.run_starts(keys[order])
    group_ids = np.cumsum(group_starts) - 1
    group_starts = np.flatnonzero(group_starts)
    counts = np.add.reduceat(
        arrays.flatten_lists(tallies["counts"])[order], group_starts, dtype=np.int64
    )[group_ids]
    first_ids = np.minimum.reduceat(
        arrays.flatten_lists(tallies["first_ids"])[order], group_starts
    )[group_ids]
    is_repeated = counts > 1
    token_totals = shards.pack_by_destination(
        "shard",
        shards.senders(tallies)[order[is_repeated]],
        keys=keys[order[is_repeated]],
        first_ids=first_ids[is_repeated],
        counts=counts[is_repeated].clip(max=np.iinfo(np.int32).max),
    )
    return _TOKEN_TOTALS_LAYOUT.table(**token_totals)


def _route_token_requests(tallies: pa.Table, asked: pa.Table) -> pa.Table:
    """Route each requested token to every shard that contains it."""
    tallies = _TOKEN_COUNTS_LAYOUT.opened(tallies)
    keys = shards.unpack_bucket_keys(tallies)
    request_idx = pd.Index(asked["key"].to_numpy()).get_indexer(keys)
    matched_idx = np.flatnonzero(request_idx >= 0)
    requests = shards.pack_by_destination(
        "shard",
        shards.senders(tallies)[matched_idx],
        wanted=keys[matched_idx],
        sizes=asked["size"].to_numpy()[request_idx[matched_idx]],
        limits=asked["limit"].to_numpy()[request_idx[matched_idx]],
    )
    return build_table(_REQUESTS_SCHEMA, **requests)


def _build_tiles(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hash-partition both sides of each join key into slices and return one row per slice pair."""
    sides = dict(zip(_JOIN_SIDES, (probes, candidates)))
    num_slices = ceil(count("*") / _TILE_SIDE)
    probe_slices, candidate_slices = (
        sides[side].groupBy("key").agg(num_slices.alias(f"{side}_lanes"))
        for side in _JOIN_SIDES
    )
    slice_counts = tasks.stored(
        probe_slices.join(candidate_slices, "key"), "passage-tiles"
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        passage = struct(*_PASSAGES_SCHEMA.names[1:])
        return look_up(sides[side], slice_counts, ["key"]).select(
            "key",
            passage.alias(side),
            pmod(xxhash64("doc_id", "start"), col(f"{side}_lanes")).alias(
                f"{side}_lane"
            ),
            explode(sequence(lit(0), col(f"{other_side}_lanes") - 1)).alias(
                f"{other_side}_lane"
            ),
        )

    tiled_passages = assign_tiles("own", "other").unionByName(
        assign_tiles("other", "own"), allowMissingColumns=True
    )
    tile_keys = ("key", "own_lane", "other_lane")
    agg_exprs = (collect_list(side).alias(side) for side in _JOIN_SIDES)
    return tiled_passages.repartition(*tile_keys).groupBy(*tile_keys).agg(*agg_exprs)


def _unpack_passages(
    passages: pa.StructArray, rule: PassageMatchConfig
) -> dict[str, np.ndarray]:
    fields = {
        field.name: values for field, values in zip(passages.type, passages.flatten())
    }
    tokens = blobs.contents(fields.pop("tokens"), np.int32)[0].reshape(-1, rule.tokens)
    return {name: values.to_numpy() for name, values in fields.items()} | {
        "tokens": tokens
    }


def _distinct_counts(rows: np.ndarray) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)
