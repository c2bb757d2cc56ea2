import hashlib
import os
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from measurelake.llm import arrays, tasks
from measurelake.llm.bwt import Transforms, build_suffix_array
from measurelake.llm.repeats import remove_duplicate_substrings, repeated_substrings
from measurelake.llm.shards import Sharding
from measurelake.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_stored_texts,
    with_clashing_columns,
)

hypothesis_settings = settings(deadline=None, database=None)


def brute_force_deduplicate(texts: dict, width: int) -> dict[int, tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + width] = True
        seen.update(windows)
        span_count = np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)
        results[doc_id] = np.frombuffer(data, np.uint8)[~removed].tobytes(), span_count
    return results


def collect_dedup_results(deduped_df) -> dict:
    return {
        doc_id: (row["kept"], len(row["spans"]))
        for doc_id, row in collect_by_id(deduped_df).items()
    }


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@hypothesis_settings
@given(
    st.lists(st.lists(st.text("ab\0", max_size=14), min_size=1), max_size=4),
    st.integers(1, 6),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(collections, depth):
    strings = [string for collection in collections for string in collection]
    counts = np.array([len(collection) for collection in collections], np.int64)
    transforms = Transforms.of(Texts.of(pa.array(strings, pa.string())), counts)
    string_ids, starts, lcp = transforms.merged(depth)
    positions = [
        (i, pos)
        for i, text in enumerate(strings)
        for pos in range(len(text) - depth + 1)
    ]
    prefixes = [strings[i][pos : pos + depth] for i, pos in zip(string_ids, starts)]
    assert sorted(zip(string_ids, starts)) == positions and prefixes == sorted(prefixes)
    adjacent_pairs = zip(["", *prefixes], prefixes)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


@pytest.mark.parametrize("collections", [3, 300])
def test_bwt_merge_skips_sorting_already_ordered_suffixes(monkeypatch, collections):
    strings = [generate_text(seed, 15) for seed in range(100)] * 3
    counts = np.full(collections, len(strings) // collections)
    transforms = Transforms.of(Texts.of(pa.array(strings)), counts)
    sort_spy = Mock(wraps=arrays.stable_order)
    monkeypatch.setattr(arrays, "stable_order", sort_spy)
    string_ids, starts, _ = transforms.merged(50)
    encoded = [text.encode() for text in strings]
    windows = sorted(
        text[pos : pos + 50] for text in encoded for pos in range(len(text) - 49)
    )
    assert [encoded[i][pos : pos + 50] for i, pos in zip(string_ids, starts)] == windows
    assert sum(len(call.args[0]) for call in sort_spy.call_args_list) < 4 * len(windows)


@pytest.mark.parametrize(
    ("width", "shard_bytes", "crowd"), [(50, 2000, 10_000), (9, 10**6, 3)]
)
def test_overlapping_duplicates_match_brute_force(spark, width, shard_bytes, crowd):
    rng = random.Random(0)
    source = generate_text(0, 150)

    def concat_random_substrings() -> str:
        starts = (rng.randrange(len(source)) for _ in range(rng.randrange(6)))
        return "".join(
            source[pos : pos + rng.choice([8, 43, 44, 45, 90, 200])] for pos in starts
        )

    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(concat_random_substrings() for _ in range(120)),
                *EDGE_CASE_TEXTS,
            ],
            -20,
        )
    )
    texts |= {500: "a" * 2999 + "b", 501: "ab" * 500, 502: "ba" * 400}
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), width, shard_bytes, crowd
    )
    assert collect_dedup_results(deduped_df) == brute_force_deduplicate(texts, width)


def test_handles_edge_case_rows_long_texts_and_many_duplicates(spark):
    text = generate_text(1, 40)
    long_text = generate_text(2, 30_000)
    texts = {i: text for i in range(200)} | {
        300: long_text,
        301: f"new {long_text[9:]} end",
    }
    texts |= {400: "x" * 30, 401: "x" * 30, 402: "x" * 49, 403: "x" * 50}
    rows = [*texts.items(), (0, text), (1, "A lesser text"), (None, text)]
    deduped_df = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows))
    )
    assert collect_dedup_results(deduped_df) == brute_force_deduplicate(texts, 50) | {
        None: (text.encode(), 0)
    }


def test_passage_shared_by_all_documents_does_not_cause_skew(spark, monkeypatch):
    inputs_by_key = {}
    original_per_group = tasks.per_group

    def capture_input(df, key, *args):
        inputs_by_key[key] = df
        return original_per_group(df, key, *args)

    monkeypatch.setattr(tasks, "per_group", capture_input)
    texts = {
        i: f"{i} {'a line that all of these documents have':-<50} {i}"
        for i in range(2000)
    }
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), shard_bytes=5000, crowd=100
    )
    assert collect_dedup_results(deduped_df) == brute_force_deduplicate(texts, 50)
    group_sizes_df = (
        inputs_by_key["group"]
        .groupBy("group")
        .agg(F.sum(F.size("doc_ids")).alias("fragments"))
    )
    assert group_sizes_df.agg(F.max("fragments")).first()[0] < len(texts) / 2


def test_common_passage_emits_spans_per_copy_not_per_window(spark, monkeypatch):
    outputs_by_key = {}
    original_per_group = tasks.per_group

    def capture_output(df, key, *args):
        outputs_by_key[key] = original_per_group(df, key, *args)
        return outputs_by_key[key]

    monkeypatch.setattr(tasks, "per_group", capture_output)
    monkeypatch.setattr(Sharding, "of", lambda *_: Sharding(4))
    texts = {i: f"{i} {generate_text(3, 25)} {i}" for i in range(2000)}
    deduped_df = remove_duplicate_substrings(documents(spark, texts), crowd=100)
    assert collect_dedup_results(deduped_df) == brute_force_deduplicate(texts, 50)
    assert outputs_by_key["group"].count() < 3 * len(texts)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tables):
    texts = read_stored_texts(tables)
    results = collect_by_id(repeated_substrings(spark, tables))
    assert results.keys() == texts.keys()
    for doc_id, (retained, span_count) in brute_force_deduplicate(texts, 50).items():
        size = len((texts[doc_id] or "").encode())
        expected = [
            doc_id,
            size,
            size - len(retained),
            span_count,
            hashlib.sha256(retained).hexdigest(),
        ]
        assert list(results[doc_id].values()) == expected
