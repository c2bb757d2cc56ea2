"""Near-duplicate detection using a chosen-path similarity join on word shingle sets.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).

1. Identical shingle sets are deduplicated into one set with a copy count.
2. Each run recursively partitions the sets on tokens sampled by MinHash. Similar sets usually
   share a bucket on at least one path. A bucket is final once it is small or dense enough that
   another split would save few comparisons. Runs are repeated until the target recall is reached.
3. Final buckets get an exact all-pairs comparison in tiles of bounded size. A tile emits a link
   count and one edge per set rather than every pair, and connected components yield the clusters.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from measurelake.llm import arrays, tables, tasks
from measurelake.llm.tasks import (
    INT,
    INTS,
    LONG,
    LONGS,
    stored,
    build_table,
    make_text_udf,
)
from measurelake.llm.texts import Texts, Words
from measurelake.operators.components import connected_components
from measurelake.operators.lookups import look_up, salted_join
from measurelake.operators.sizing import broadcast_if_small

_SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "size": INT, "tokens": INTS, "bits": LONG}
)
_LINK_COUNTS_SCHEMA = pa.schema({"set_id": LONG, "links": LONG, "reaches": LONG})

_NUM_MIN_HASHES = 64
_FIRST_DEPTH, _USUAL_DEPTH = 2, 6
_DENSE_FRACTION = 0.9
_TILE_SETS, _TILE_SHINGLES = 512, 1_000_000
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose shingle sets reach a Jaccard ``similarity`` threshold.

    ``recall`` is the probability of finding the worst-case pair: exactly at the threshold, on the
    deepest path. A bucket is compared by brute force once another split would save at most
    ``bucket_sets`` comparisons per set.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    bucket_sets: int = 256

    def __post_init__(self):
        if not (0.2 <= self.similarity <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError("need 0.2 <= similarity <= 1 and 0 < recall <= 0.99999")

    def runs_for(self, depth: int) -> int:
        """Return the run count needed for the target recall, averaged over MinHash match counts."""
        match_counts = np.arange(_NUM_MIN_HASHES + 1)
        combinations = np.array(
            [math.comb(_NUM_MIN_HASHES, k) for k in match_counts], float
        )
        pmf = (
            combinations
            * self.similarity**match_counts
            * (1 - self.similarity) ** (_NUM_MIN_HASHES - match_counts)
        )
        extra_branch_prob, num_branches = math.modf(1 / self.similarity)
        survival_prob = np.ones(len(match_counts))
        for _ in range(depth):
            miss_prob = 1 - survival_prob * match_counts / _NUM_MIN_HASHES
            survival_prob = 1 - miss_prob**num_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - survival_prob) ** runs <= 1 - self.recall
        )


def cluster_near_duplicates(
    docs: DataFrame, rule: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the cluster (``class_id``) and link count (``n_links``) for each ``doc_id``.

    A cluster is a connected component of the link graph, identified by its smallest ID. Exact
    duplicates count as links. Text is tokenized on whitespace, and A-Z are lowercased.

    A text shorter than ``shingle_words`` words is a single shingle. Null, empty and blank texts are
    duplicates of each other. Rows that share an ID are treated as one document, using one of their
    texts. A row with a null ID has no links and no cluster. Other columns are ignored.
    """
    return _build_clusters(docs, rule).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster, plus all rows with a null ID."""
    representatives = (
        _build_clusters(docs, rule)
        .filter("doc_id = class_id")
        .select("doc_id", "text_key")
    )
    keyed_docs = docs.select("doc_id", _text_key(), struct("*").alias("row"))
    retained_docs = keyed_docs.join(
        representatives, ["doc_id", "text_key"], "left_semi"
    )
    deduplicated = retained_docs.dropDuplicates(["doc_id", "text_key"]).select("row.*")
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using 5-word shingles and a 0.8 threshold."""
    return cluster_near_duplicates(tables.load_texts(spark, data_dir))


def _text_key() -> Column:
    """Hash the text to distinguish rows that share an ID."""
    return xxhash64("text").alias("text_key")


def _build_clusters(docs: DataFrame, rule: JaccardJoinConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), _text_key(), "text")
    sketch = make_text_udf(partial(_compute_sketches, rule), _SKETCH_TYPE)(
        "text"
    ).alias("sketch")
    row_sketches = texts.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text_key", sketch
    )
    doc_sketches = row_sketches.groupBy("doc_id").agg(
        F.max(struct("text_key", "sketch")).alias("one")
    )
    doc_sketches = stored(
        doc_sketches.select("doc_id", "one.text_key", "one.sketch.*"), "sketches"
    )

    set_struct = struct(
        col("doc_id").alias("set_id"), "text_key", "size", "tokens", "bits"
    )
    sets = doc_sketches.groupBy("digest").agg(
        F.min(set_struct).alias("one"), F.count("*").alias("copies")
    )
    sets = stored(sets.select("digest", "copies", "one.*"), "sets")
    tiles = _build_tiles(_build_final_buckets(sets, rule), sets, texts, rule)
    tile_links = stored(
        tasks.per_group(tiles, "tile", partial(_compare, rule), _LINK_COUNTS_SCHEMA),
        "tallies",
    )

    components = connected_components(
        tile_links.select("set_id", "reaches").toDF("a", "b")
    )
    link_counts = tile_links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = stored(
        link_counts.join(components.toDF("set_id", "component"), "set_id"), "linked"
    )
    cluster_ids = stored(
        linked_sets.groupBy("component").agg(F.min("set_id").alias("class_id")), "names"
    )
    set_clusters = sets.join(
        look_up(linked_sets, cluster_ids, ["component"]), "set_id", "left"
    ).select(
        "digest",
        coalesce("class_id", "set_id").alias("class_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    doc_clusters = salted_join(doc_sketches, set_clusters, ["digest"], "doc_id")
    doc_clusters = doc_clusters.select("doc_id", "text_key", "class_id", "n_links")
    null_id_docs = texts.filter(col("doc_id").isNull()).select(
        "doc_id", lit(0).alias("n_links")
    )
    return doc_clusters.unionByName(null_id_docs, allowMissingColumns=True)


def _shingle_sets(rule: JaccardJoinConfig, texts: Texts) -> pa.ListArray:
    shingles, offsets = Words.of(texts).shingles(rule.shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = arrays.run_starts(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return arrays.lists(
        arrays.sizes_to_offsets(is_first)[offsets], shingles[is_first].view(np.int64)
    )


def _compute_sketches(rule: JaccardJoinConfig, texts: Texts) -> pa.Array:
    """Compute each shingle set's digest, size, MinHash signature and 1-bit MinHash sketch."""
    sets = _shingle_sets(rule, texts)
    shingles = arrays.flatten_lists(sets)
    offsets = sets.offsets.to_numpy()
    sizes = arrays.sizes_of(sets)
    shingles32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    signatures = np.zeros((len(texts), _NUM_MIN_HASHES), np.uint32)
    for hash_idx, multiplier in enumerate(
        arrays.odd_multipliers(_NUM_MIN_HASHES).astype(np.uint32)
    ):
        signatures[sizes > 0, hash_idx] = np.minimum.reduceat(
            shingles32 * multiplier, starts
        )
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end].tobytes())
        for start, end in pairwise(offsets)
    ]
    return arrays.make_struct_array(
        digest=pa.array(digests, pa.binary()),
        size=sizes,
        tokens=arrays.lists(
            np.arange(len(texts) + 1) * _NUM_MIN_HASHES,
            signatures.ravel().view(np.int32),
        ),
        bits=np.packbits(arrays.splitmix64(signatures) & 1 == 1).view(np.int64),
    )


def _build_final_buckets(sets: DataFrame, rule: JaccardJoinConfig) -> DataFrame:
    """Return ``bucket`` and ``set_id`` rows from as many runs as the maximum depth requires.

    Final buckets with the same minimum set ID are merged, which deduplicates them across runs.
    """
    sets = sets.filter(col("size") > 0).select("set_id", "tokens", "bits")
    final_buckets = []
    completed_runs = 0
    max_depth = _USUAL_DEPTH
    while completed_runs < (required_runs := rule.runs_for(max_depth)):
        root_buckets = explode(
            sequence(lit(completed_runs).cast("long"), lit(required_runs - 1))
        )
        paths = sets.withColumn("bucket", root_buckets)
        for _ in range(_FIRST_DEPTH - 1):
            paths = _split(paths, rule)
        for depth in count(_FIRST_DEPTH):
            members = _find_shared_buckets(_split(paths, rule), rule, depth)
            final_buckets.append(members.filter("is_final").select("least", "set_id"))
            pending = members.filter("not is_final").select("bucket", "set_id")
            if pending.isEmpty():
                break
            paths = sets.join(broadcast_if_small(pending), "set_id")
        completed_runs = required_runs
        max_depth = max(max_depth, depth)
    return stored(
        reduce(DataFrame.union, final_buckets).toDF("bucket", "set_id").distinct(),
        "buckets",
    )


def _split(paths: DataFrame, rule: JaccardJoinConfig) -> DataFrame:
    """Split each bucket on sampled MinHash values.

    The branching factor is chosen so that a pair at the threshold shares one child on average.
    """
    uniform_sample = pmod(xxhash64("bucket"), lit(1 << 20)) / (1 << 20)
    branches = sequence(lit(1), floor(uniform_sample + 1 / rule.similarity).cast("int"))
    hash_idx = pmod(xxhash64("bucket", "branch"), lit(_NUM_MIN_HASHES)).cast("int")
    child_bucket = xxhash64("bucket", "branch", get("tokens", hash_idx))
    branched = paths.withColumn("branch", explode(branches))
    return branched.withColumn("bucket", child_bucket).drop("branch")


def _find_shared_buckets(
    paths: DataFrame, rule: JaccardJoinConfig, depth: int
) -> DataFrame:
    """Return the members of non-singleton buckets.

    Each row includes its bucket's minimum set ID (``least``) and ``is_final`` flag.
    """
    # Nearly all buckets at the first depth are singletons, so skip the similarity estimate.
    similarity = _mean_similarity() if depth > _FIRST_DEPTH else lit(0.0)
    size = F.count("*")
    pruned_fraction = 1 - similarity / (_DENSE_FRACTION * rule.similarity)
    is_final = size * pruned_fraction <= rule.bucket_sets
    agg_exprs = (
        size.alias("sets"),
        F.min("set_id").alias("least"),
        is_final.alias("is_final"),
    )
    shared_buckets = stored(
        paths.groupBy("bucket").agg(*agg_exprs).filter("sets > 1").drop("sets"),
        "shared",
    )
    return stored(
        look_up(paths.select("bucket", "set_id"), shared_buckets, ["bucket"]), "paths"
    )


def _mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from sketch bit sums, without forming pairs."""
    squared_sums = (
        f"pow(sum(2 * bit_get(bits, {bit}) - 1), 2)" for bit in range(_NUM_MIN_HASHES)
    )
    size = F.count("*").cast("double")
    return try_divide(
        expr(" + ".join(squared_sums)) / _NUM_MIN_HASHES - size, size * (size - 1)
    )


def _build_tiles(
    buckets: DataFrame, sets: DataFrame, texts: DataFrame, rule: JaccardJoinConfig
) -> DataFrame:
    """Partition each bucket into bounded-size slices and assign each slice pair to a ``tile``."""
    set_metadata = sets.select("set_id", "text_key", "copies", "size")
    members = stored(
        set_metadata.join(broadcast_if_small(buckets), "set_id"), "members"
    )
    load_factor = greatest(F.count("*") / _TILE_SETS, F.sum("size") / _TILE_SHINGLES)
    slice_counts = members.groupBy("bucket").agg(
        ceil(load_factor).cast("int").alias("slices")
    )
    members_with_slices = look_up(members, stored(slice_counts, "slices"), ["bucket"])
    set_buckets = members_with_slices.groupBy("set_id", "text_key", "copies")
    set_buckets = stored(
        set_buckets.agg(collect_list(struct("bucket", "slices")).alias("all")), "wanted"
    )

    shingles = make_text_udf(partial(_shingle_sets, rule), LONGS)("text")
    set_texts = texts.withColumnRenamed("doc_id", "set_id")
    candidate_texts = set_texts.join(
        broadcast_if_small(set_buckets), ["set_id", "text_key"]
    )
    own_slice = col("slice")
    other_slice = col("other")
    return (
        candidate_texts.withColumn("shingles", shingles)
        .select("set_id", "copies", "shingles", "all", inline("all"))
        .withColumn("slice", pmod(xxhash64("set_id"), "slices").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            array(
                "bucket",
                least(own_slice, other_slice),
                greatest(own_slice, other_slice),
            ).alias("tile"),
            "set_id",
            "slice",
            "copies",
            "shingles",
            F.filter("all.bucket", lambda bucket: bucket < col("bucket")).alias(
                "earlier"
            ),
        )
    )


def _compare(rule: JaccardJoinConfig, tile: pa.Table) -> pa.Table:
    """Return each linked set's linked document count and minimum reachable set ID within a tile.

    Pairs that also share an earlier bucket are skipped, so every link is counted once.
    """
    _, low_slice, high_slice = tile["tile"][0].as_py()
    set_ids, unique_rows = np.unique(tile["set_id"].to_numpy(), return_index=True)
    tile = tile.take(unique_rows)
    sizes = arrays.sizes_of(tile["shingles"])
    intersections = _intersection_sizes(tile["shingles"])
    sides = set_ids if low_slice == high_slice else tile["slice"].to_numpy()
    adjacency = (
        intersections / (sizes[:, None] + sizes - intersections) >= rule.similarity
    )
    adjacency &= (sides[:, None] != sides) & (_intersection_sizes(tile["earlier"]) == 0)

    labels = np.arange(len(set_ids))
    while (
        (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = next_labels[next_labels]
    link_counts = adjacency @ tile["copies"].to_numpy()
    has_links = link_counts > 0
    return build_table(
        _LINK_COUNTS_SCHEMA,
        set_id=set_ids[has_links],
        links=link_counts[has_links],
        reaches=set_ids[labels[has_links]],
    )


def _intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices.

    Only the off-diagonal entries are meaningful.
    """
    codes = pa.array(arrays.flatten_lists(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_idx = np.flatnonzero(is_shared[codes])
    rows = arrays.parent_indices(arrays.sizes_of(sets))[shared_idx]
    batch_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_idx]], _COLUMN_BATCH_SIZE
    )
    intersections = np.zeros((len(sets), len(sets)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[rows[in_batch], columns[in_batch]] = 1
        intersections += incidence @ incidence.T
    return intersections
