from collections import Counter, defaultdict
from functools import partial

from measurelake.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    cluster_near_duplicates,
)
from measurelake.operators.lookups import salted_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    perturb_text,
    read_stored_texts,
    with_clashing_columns,
)


def brute_force_clusters(texts: dict) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and number of near-duplicate neighbors."""
    shingle_sets = {}
    docs_by_shingle = defaultdict(set)
    for doc_id, text in texts.items():
        words = (text or "").encode().replace(b"\0", b" ").lower().split()
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        }
        for shingle in shingle_sets[doc_id]:
            docs_by_shingle[shingle].add(doc_id)
    neighbors = {}
    for doc_id, shingles in shingle_sets.items():
        candidates = set().union(*(docs_by_shingle[shingle] for shingle in shingles))
        neighbors[doc_id] = {
            i
            for i in candidates
            if 5 * len(shingles & shingle_sets[i])
            >= 4 * len(shingles | shingle_sets[i])
        }
    cluster_ids = {}
    for root_id in sorted(texts):
        frontier = {root_id} - cluster_ids.keys()
        while frontier:
            cluster_ids |= dict.fromkeys(frontier, root_id)
            frontier = (
                set().union(*(neighbors[doc_id] for doc_id in frontier))
                - cluster_ids.keys()
            )
    return {
        doc_id: (cluster_ids[doc_id], len(neighbors[doc_id]) - 1) for doc_id in texts
    }


def collect_clusters(clusters_df) -> dict:
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in collect_by_id(clusters_df).items()
    }


def test_run_count_increases_with_path_depth_and_recall():
    assert (
        JaccardJoinConfig(recall=0.9).runs_for(6)
        < JaccardJoinConfig().runs_for(6)
        < JaccardJoinConfig().runs_for(12)
    )


def test_clusters_threshold_pairs_transitive_chains_and_edge_cases(spark):
    samples = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        generate_text(0, 40_000),
        perturb_text(generate_text(0, 40_000), 200),
    ]
    for seed in range(1, 150):
        # 100, 80 and 63 shingles: the first two are exactly at the Jaccard threshold, the last two below.
        samples += [
            " ".join(generate_text(seed, 104).split()[:n_words])
            for n_words in (104, 84, 67)
        ]
    chain_words = generate_text(999, 400).split()
    samples += [
        " ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)
    ]
    texts = dict(enumerate(samples, -4))
    rows = [*texts.items(), (20, texts[20]), (None, texts[20])]
    clusters_df = cluster_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert collect_clusters(clusters_df) == brute_force_clusters(texts) | {
        None: (None, 0)
    }


def test_handles_skew_from_duplicates_near_duplicates_and_shared_passage(
    spark, monkeypatch
):
    low_threshold_join = partial(salted_join, max_group_rows=100)
    monkeypatch.setattr("measurelake.llm.jaccard_join.salted_join", low_threshold_join)
    text = generate_text(0, 70)
    passage = generate_text(1, 40)
    samples = [text] * 300 + [perturb_text(text, 70, seed) for seed in range(600)]
    samples += [
        f"{passage} {generate_text(seed, 5 + seed % 40)}" for seed in range(2, 150)
    ]
    texts = dict(enumerate(samples))
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), JaccardJoinConfig(bucket_sets=64)
    )
    assert collect_clusters(clusters_df) == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (4, perturb_text(text, 150)),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (7, "one text"), (7, "another text")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        3: 1,
        5: 1,
        7: 1,
        None: 1,
    }


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tables):
    assert collect_clusters(
        near_duplicate_classes(spark, tables)
    ) == brute_force_clusters(read_stored_texts(tables))
