import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from measurelake.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    with_benchmark_overlap,
)
from measurelake.llm.fm_index import PADDING, FMIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    read_stored_texts,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (9, "Short, ITEM"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]


def benchmark(spark, items):
    return create_df(spark, items, item_id=pa.int64(), text=pa.string())


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    texts: dict, items: list[tuple]
) -> dict[int, tuple[int, set[int], list[str]]]:
    """Return each document's word count, matched word positions and matched benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    results = {}
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results[doc_id] = len(words), hit_positions, sorted(matched_ids)
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), min_size=3, max_size=200), st.integers(1, 9))
def test_fm_index_locates_every_occurrence(symbols, sample_every):
    patterns = [symbols[:3], symbols[-2:], symbols[1:2], symbols[2::-1]]
    padded = np.array(
        [pattern + [PADDING] * (3 - len(pattern)) for pattern in patterns]
    )
    matches = FMIndex(np.array(symbols), sample_every).search(padded)
    assert sorted(zip(*matches)) == [
        (pattern_idx, start)
        for pattern_idx, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_overlaps_match_brute_force_regardless_of_block_size(spark, block_bytes):
    words = BENCHMARK_ITEM.split()
    samples = [
        BENCHMARK_ITEM.replace(" ", ",\n"),
        " ".join(words[:12]),
        " ".join(words[12:]),
        f"{' '.join(words[:13])} gap {' '.join(words[5:20])} short item nameless",
        f"{generate_text(2, 60_000)} {BENCHMARK_ITEM}",
        "short",
        "item",
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *samples]))
    docs_df = with_clashing_columns(documents(spark, texts))
    overlap_df = with_benchmark_overlap(
        docs_df, benchmark(spark, BENCHMARK_ITEMS * 2), block_bytes=block_bytes
    )
    actual = collect_by_id(overlap_df.select("doc_id", "overlap.*"))
    for doc_id, (n_words, hit_positions, item_ids) in brute_force_contamination(
        texts, BENCHMARK_ITEMS
    ).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(*span.values())
        ] == sorted(hit_positions)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "nameless" + " a" * 19),
        (2, "nameless" + " a" * 20),
        (None, None),
        (None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert (
        clean_df.collect() == docs_df.collect()[1:]
        and clean_df.columns == docs_df.columns
    )
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    docs_df = documents(spark, {1: BENCHMARK_ITEM, 2: None})
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 2


def test_query_matches_brute_force(spark, tables):
    items = [
        (row["item_id"], row["text"]) for row in read_stored_rows(tables, "benchmark")
    ]
    result_df = benchmark_contamination(spark, tables)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    actual = collect_by_id(result_df)
    for doc_id, (n_words, hit_positions, item_ids) in brute_force_contamination(
        read_stored_texts(tables), items
    ).items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        assert list(actual[doc_id].values())[1:6] == [
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            is_contaminated,
        ]
    assert any(row["contaminated"] for row in actual.values())
