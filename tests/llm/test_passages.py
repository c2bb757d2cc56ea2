import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise
from operator import or_
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from measurelake.llm import arrays
from measurelake.llm.passage_join import are_similar
from measurelake.llm.passage_windows import (
    CartesianTrees,
    PassageMatchConfig,
    CompactWindows,
)
from measurelake.llm.passages import (
    _find_similar_segments,
    near_duplicate_passages,
    remove_duplicate_passages,
)
from measurelake.llm.shards import Sharding
from measurelake.operators.lookups import salted_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_final_plan,
    generate_text,
    perturb_text,
    read_stored_texts,
    with_clashing_columns,
)


def get_removed_positions(row: dict) -> set[int]:
    return {
        pos for span in row["passages"] for pos in range(span["start"], span["end"])
    }


def brute_force_exact_duplicates(texts: dict, length: int = 50) -> dict[int, set[int]]:
    """Return each document's word positions in passages that also occur in an earlier document."""
    seen, duplicates = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        passages = [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]
        starts = [start for start, passage in enumerate(passages) if passage in seen]
        duplicates[doc_id] = {
            pos for start in starts for pos in range(start, start + length)
        }
        seen.update(passages)
    return duplicates


def brute_force_near_duplicates(
    texts: dict, config: PassageMatchConfig = PassageMatchConfig()
) -> dict[int, set[int]]:
    """Return the word positions from the first to the last shared shingle of each similar pair."""
    inverted_index = defaultdict(set)
    duplicates = {}
    length = config.shingle_words
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        tokens = [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]
        starts = range(len(tokens) - config.tokens + 1)
        passages = [
            frozenset(tokens[start : start + config.tokens]) for start in starts
        ]
        duplicates[doc_id] = set()
        for start, passage in enumerate(passages):
            for candidate, overlap in Counter(
                entry for token in passage for entry in inverted_index[token]
            ).items():
                if (
                    overlap / (len(passage) + len(candidate) - overlap)
                    >= config.similarity
                ):
                    positions = [
                        pos
                        for pos in range(start, start + config.tokens)
                        if tokens[pos] in candidate
                    ]
                    duplicates[doc_id].update(
                        range(positions[0], positions[-1] + length)
                    )
        for passage in passages:
            for token in passage:
                inverted_index[token].add(passage)
    return duplicates


def brute_force_long_duplicates(
    text: str, sources: list[str], config: PassageMatchConfig
) -> set[int]:
    """Return the word positions in variable-length passages similar to a source passage."""

    def iter_passages(text: str) -> Iterator[tuple[int, int, int]]:
        words, length = text.split(), config.shingle_words
        tokens = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        bits = [1 << token_ids.setdefault(token, len(token_ids)) for token in tokens]
        for start in range(len(bits)):
            ends = enumerate(accumulate(bits[start:], or_), start + length)
            yield from (
                (start, end, bitset)
                for end, bitset in ends
                if end - start >= config.words
            )

    token_ids, duplicates = {}, set()
    target_passages = sorted(
        iter_passages(text), key=lambda passage: passage[0] - passage[1]
    )
    for source in sources:
        source_bitsets = {bitset for *_, bitset in iter_passages(source)}
        source_union = reduce(or_, source_bitsets)
        for start, end, target in target_passages:
            is_candidate = (
                target & source_union
            ).bit_count() / target.bit_count() >= config.similarity
            if is_candidate and not duplicates.issuperset(range(start, end)):
                scores = (
                    (target & other).bit_count() / (target | other).bit_count()
                    for other in source_bitsets
                )
                if any(score >= config.similarity for score in scores):
                    duplicates.update(range(start, end))
    return duplicates


def make_ngram_documents(text: str, length: int) -> list[str]:
    """Build one document per ``length``-word n-gram of the text, padded with unrelated words."""
    words = text.split()
    starts = range(len(words) - length + 1)
    return [
        f"{generate_text(1000 + i, 60)} {' '.join(words[i : i + length])} end"
        for i in starts
    ]


def test_each_passage_maps_to_one_compact_window_with_its_min_hash():
    hashes = arrays.splitmix64(np.arange(400) % 170 + 1)
    offsets = np.array([0, 150, 150, 155, 400])
    windows = list(zip(*CartesianTrees(offsets).compact_windows(hashes, 10)))
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end - 9):
            for end in range(start + 10, doc_end + 1, 7):
                (centre,) = [
                    c for left, c, right in windows if left <= start <= c < end <= right
                ]
                assert hashes[centre] == hashes[start:end].min()


@pytest.mark.parametrize("distinct", [1, 3, 1000])
@pytest.mark.parametrize("width", [1, 10, 46, 500])
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(distinct, width):
    hashes = arrays.splitmix64(
        np.random.default_rng(width).integers(distinct, size=400) + 1
    )
    offsets = np.array([0, 0, 150, 150, 155, 201, 400, 400])
    windows = CartesianTrees(offsets).compact_windows(hashes, width).T
    centres = {(left, right): centre for left, centre, right in windows}
    assert len(centres) == len(windows)
    pending_ranges = list(pairwise(offsets))
    while pending_ranges:
        left, right = pending_ranges.pop()
        if right - left >= width:
            centre = centres.pop((left, right))
            assert hashes[centre] == hashes[left:right].min()
            pending_ranges += [(left, centre), (centre + 1, right)]
    assert not centres


def test_compact_windows_call_xxhash_only_for_long_words(monkeypatch):
    hash_spy = Mock(wraps=xxhash.xxh3_64_intdigest)
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", hash_spy)
    batch = pa.table(
        {"doc_id": [1], "text": [f"{generate_text(1, 2000)} {'long' * 20}"]}
    )
    assert CompactWindows(batch, PassageMatchConfig(), Sharding(1)).key.size
    assert hash_spy.call_count == 1


@pytest.mark.parametrize("distinct", [5, 300, 2**31])
def test_aligned_passages_are_sorted_only_when_tokens_repeat(monkeypatch, distinct):
    similarity_spy = Mock(wraps=are_similar)
    monkeypatch.setattr("measurelake.llm.passages.are_similar", similarity_spy)
    config = PassageMatchConfig()
    rng = np.random.default_rng(distinct)
    original, replacements = rng.integers(-distinct, distinct, (2, 3000), np.int32)
    edited = np.where(rng.random(len(original)) < 0.1, replacements, original)
    expected, windows_with_repeats = set(), 0
    for start in range(len(original) - config.tokens + 1):
        left, right = (
            tokens[start : start + config.tokens] for tokens in (original, edited)
        )
        union = {*left, *right}
        windows_with_repeats += len(union) < config.tokens + np.count_nonzero(
            left != right
        )
        if len({*left} & {*right}) / len(union) >= config.similarity:
            shared_positions = start + np.flatnonzero(np.isin(left, right))
            expected.update(range(shared_positions[0], shared_positions[-1] + 1))
    first, last = _find_similar_segments(
        original, edited, np.array([len(original)]), config
    )
    assert set(arrays.concat_ranges(first, last - first + 1)) == expected
    assert (
        sum(len(call.args[0]) for call in similarity_spy.call_args_list)
        <= windows_with_repeats
    )


def test_removes_only_exact_and_near_duplicates(spark):
    passage = generate_text(1, 55)
    long_passage = generate_text(2, 300)
    texts = {
        -5: f"{generate_text(3, 80)} {passage} {generate_text(4, 40)}",
        2: f"{generate_text(5, 30)} {passage.replace('k', 'K')}\n{generate_text(6, 30)}",
        3: long_passage,
        4: f"{generate_text(7, 10)} {perturb_text(long_passage, 70)}",
        5: perturb_text(long_passage, 12),
        6: f"{generate_text(8, 60)} {' '.join(passage.split()[:30])} {generate_text(9, 60)}",
        7: f"{generate_text(10, 70)} {generate_text(10, 70)}",
        8: " ".join(
            long_passage.split()[:140] + ["put", "in"] + long_passage.split()[140:]
        ),
    }
    results = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), shard_bytes=1000)
    )
    assert results[2]["text"] == f"{generate_text(5, 30)} {generate_text(6, 30)}"
    assert (results[2]["passages"], results[2]["source_ids"]) == (
        [{"start": 30, "end": 85}],
        [-5],
    )
    assert (results[4]["text"], results[4]["source_ids"]) == (
        generate_text(7, 10) + " ",
        [3],
    )
    assert len(get_removed_positions(results[8])) >= 300
    assert all(results[doc_id]["text"] == texts[doc_id] for doc_id in (-5, 3, 5, 6, 7))


def test_detects_near_duplicate_when_all_shingles_occur_in_earlier_documents(spark):
    passage = generate_text(1, 100)
    texts = dict(enumerate(make_ngram_documents(passage, 12))) | {
        500: passage,
        501: perturb_text(passage, 51),
    }
    results = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), shard_bytes=5000)
    )
    assert (results[501]["text"], results[501]["source_ids"]) == ("", [500])
    assert [doc_id for doc_id, row in results.items() if row["passages"]] == [501]


def test_detects_exact_duplicate_when_all_fragments_occur_in_earlier_documents(spark):
    passage = generate_text(1, 50)
    texts = dict(enumerate(make_ngram_documents(passage, 30)))
    texts |= {
        500: f"{generate_text(2, 30)} {passage}",
        501: f"{passage} {generate_text(3, 30)}",
    }
    results = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), shard_bytes=5000)
    )
    assert (results[501]["text"], results[501]["source_ids"]) == (
        generate_text(3, 30),
        [500],
    )
    assert [doc_id for doc_id, row in results.items() if row["passages"]] == [501]


@pytest.mark.parametrize("words, shingle_words", [(50, 5), (21, 3), (10, 5)])
def test_detects_all_exact_duplicates_in_boilerplate(spark, words, shingle_words):
    rng = random.Random(words)
    lines = [generate_text(seed, rng.randint(2, words // 2)) for seed in range(8)]
    lines += [
        " ".join([generate_text(period, period)] * (words // 2 // period))
        for period in (1, 2, 3)
    ]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 25))) for i in range(300)}
    config = PassageMatchConfig(words, shingle_words, similarity=1.0)
    results = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), config, shard_bytes=20_000)
    )
    duplicates = brute_force_exact_duplicates(texts, words)
    assert sum(map(len, duplicates.values())) > 1000
    assert [
        i for i in texts if not duplicates[i] <= get_removed_positions(results[i])
    ] == []


def test_detects_near_duplicate_when_all_fragments_occur_in_earlier_documents(spark):
    passage = generate_text(1, 100)
    texts = dict(enumerate(make_ngram_documents(passage, 30))) | {
        500: passage,
        501: perturb_text(passage, 51),
    }
    results = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), shard_bytes=5000)
    )
    assert (results[501]["text"], results[501]["source_ids"]) == ("", [500])
    assert [doc_id for doc_id, row in results.items() if row["passages"]] == [501]


@pytest.mark.parametrize("rule", [PassageMatchConfig(), PassageMatchConfig(30, 3)])
def test_near_duplicates_in_boilerplate_match_brute_force(spark, monkeypatch, rule):
    monkeypatch.setattr("measurelake.llm.passage_join._TILE_SIDE", 5)
    # The lines and their perturbations are synthetic.
    rng = random.Random(rule.words)
    lines = [generate_text(seed, rng.randint(8, rule.half)) for seed in range(8)]
    lines += [
        " ".join([generate_text(period, period)] * (rule.half // period))
        for period in (1, 3)
    ]
    base_texts = (
        " ".join(rng.choices(lines, k=rng.randint(1, 10))) for _ in range(150)
    )
    texts = {
        i: perturb_text(text, rng.randint(30, 90), i)
        for i, text in enumerate(base_texts)
    }
    results = collect_by_id(
        remove_duplicate_passages(documents(spark, texts), rule, shard_bytes=10_000)
    )
    near_duplicates = brute_force_near_duplicates(texts, rule)
    exact_duplicates = brute_force_exact_duplicates(texts, rule.words)
    assert sum(len(near_duplicates[i] - exact_duplicates[i]) for i in texts) > 1000
    assert [
        i for i in texts if near_duplicates[i] - get_removed_positions(results[i])
    ] == []
    for i, row in results.items():
        if extra_positions := get_removed_positions(row) - near_duplicates[i]:
            sources = [
                texts[source_id] for source_id in row["source_ids"] if source_id < i
            ]
            assert extra_positions <= brute_force_long_duplicates(
                texts[i], sources, rule
            )


def test_removes_long_passage_when_short_windows_fall_below_threshold(spark):
    def replace_words(text: str, *positions: int) -> str:
        # The perturbations are synthetic.
        return " ".join(
            f"x{pos}" if pos in positions else word
            for pos, word in enumerate(text.split())
        )

    texts = {
        1: generate_text(1, 80),
        2: generate_text(2, 400),
        3: generate_text(3, 80),
        4: generate_text(4, 400),
    }
    texts[11] = replace_words(texts[1], 39, 40)
    texts[12] = replace_words(texts[2], *range(120, 135))
    texts[13] = replace_words(texts[3], *range(37, 42))
    texts[14] = replace_words(
        texts[4], 39, 40, *range(80, 400, 27), *range(81, 400, 27)
    )
    results = collect_by_id(remove_duplicate_passages(documents(spark, texts)))
    assert (
        brute_force_near_duplicates(texts)[11]
        == brute_force_near_duplicates(texts)[14]
        == set()
    )
    assert (results[11]["text"], results[11]["source_ids"]) == ("", [1])
    assert (results[12]["text"], results[12]["source_ids"]) == ("", [2])
    assert set(range(80)) <= get_removed_positions(results[14]) <= set(range(110))
    assert all(results[doc_id]["text"] == texts[doc_id] for doc_id in (1, 2, 3, 4, 13))


def test_handles_edge_case_rows_and_hot_keys(spark, monkeypatch):
    low_threshold_join = partial(salted_join, max_group_rows=100)
    monkeypatch.setattr("measurelake.llm.passages.salted_join", low_threshold_join)
    text = generate_text(1, 60)
    repetitive_text = "again " * 50_000
    rows = [*enumerate(EDGE_CASE_TEXTS), *((100 + i, text) for i in range(300))]
    rows += [
        (100, text),
        (101, "a lesser text"),
        (None, text),
        (50, repetitive_text),
        (51, repetitive_text),
    ]
    results = collect_by_id(
        remove_duplicate_passages(with_clashing_columns(documents(spark, rows)))
    )
    assert [results[i]["text"] for i in range(len(EDGE_CASE_TEXTS))] == [
        t or "" for t in EDGE_CASE_TEXTS
    ]
    assert results[100]["text"] == results[None]["text"] == text
    assert {results[i]["text"] for i in range(101, 400)} == {""}
    assert results[50]["text"] == repetitive_text and results[51]["text"] == ""


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()


def test_config_requires_passage_longer_than_shingle():
    with pytest.raises(ValueError):
        PassageMatchConfig(words=5)


def test_accepts_int32_doc_ids(spark):
    docs_df = documents(spark, {1: generate_text(1, 60), 2: generate_text(1, 60)})
    results = collect_by_id(
        remove_duplicate_passages(docs_df.selectExpr("int(doc_id) AS doc_id", "text"))
    )
    assert (results[2]["text"], results[2]["source_ids"]) == ("", [1])


def test_sources_and_candidates_reuse_text_shuffle(spark, small_tables):
    plan = get_final_plan(near_duplicate_passages(spark, small_tables))
    assert re.search(r"ReusedExchange \[doc_id#\d+L, max#", plan)


def test_query_detects_all_brute_force_exact_duplicates(spark, tables):
    results = collect_by_id(near_duplicate_passages(spark, tables))
    texts = read_stored_texts(tables)
    duplicates = brute_force_exact_duplicates(texts)
    seen_shingles = set()
    assert sum(map(len, duplicates.values())) > 10_000
    for doc_id, text in sorted(texts.items()):
        assert duplicates[doc_id] <= get_removed_positions(results[doc_id])
        words = (text or "").encode().lower().split()
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for span in results[doc_id]["passages"]:
            span_shingles = shingles[span["start"] : span["end"] - 4]
            assert sum(
                shingle in seen_shingles for shingle in span_shingles
            ) >= 0.8 * len(span_shingles)
        seen_shingles.update(shingles)
