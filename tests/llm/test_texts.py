import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sequence

from measurelake.llm import arrays, expressions
from measurelake.llm.blobs import BLOB, BlobLayout
from measurelake.llm.texts import ALPHANUMERIC_TABLE, Texts, Words
from measurelake.llm.word_hashes import hash_ranges

texts_strategy = st.lists(st.none() | st.text("aB1 ,\né", max_size=12), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(texts_strategy)
def test_word_tokenization_matches_regex(texts):
    words = Words.of(Texts.of(pa.array(["skipped", *texts])[1:]), ALPHANUMERIC_TABLE)
    actual = arrays.lists(words.offsets, words.vocabulary.take(words.ids)).to_pylist()
    assert actual == [
        re.findall(rb"[a-z0-9\x80-\xff]+", (t or "").encode().lower()) for t in texts
    ]


@hypothesis_settings
@given(texts_strategy)
def test_shingle_hashes_match_iff_words_match(texts):
    hashes, offsets = Words.of(Texts.of(pa.array(texts, pa.string()))).shingles(2)
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        tuple(words[i : i + 2])
        for words in tokenized
        for i in range(len(words) - 1 or 1)
    ]
    assert len(shingles) == offsets[-1]
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_hash_ranges_matches_xxhash_across_lengths():
    data = random.Random(0).randbytes(400)
    starts = np.arange(300).repeat(70)
    ends = starts + np.tile(np.arange(1, 71), 300)
    expected = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in zip(starts, ends)
    ]
    assert hash_ranges(data, starts, ends).tolist() == expected


def test_shingle_ranges_match_slices_of_full_text_shingles():
    words = Words.of(Texts.of(pa.array(["a b c d e f", None, " G h\ni é j "])))
    hashes, offsets = words.shingles(2)
    rows, starts, sizes = np.array(
        [(2, 1, 3), (0, 0, 4), (1, 7, 0), (0, 2, 3), (2, 0, 1)]
    ).T
    expected = hashes[arrays.concat_ranges(offsets[rows] + starts, sizes)]
    assert words.shingles_at(rows, starts, sizes, 2).tolist() == expected.tolist()


def test_list_columns_round_trip_through_blobs():
    original = pa.table(
        dict(n=[1, 2, 3], keys=[[-(2**62), 5], [], [7]], flags=[[], [True], [False]])
    )
    layout = BlobLayout(original.schema)
    serialized = layout.table(**original.to_pydict())
    assert serialized.schema.types == [pa.int64(), BLOB, BLOB]
    for row_slice in (slice(None), slice(1, None), slice(0)):
        assert layout.opened(serialized[row_slice]) == original[row_slice]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    groups, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(groups, starts, starts + sizes)))
    covered = {
        (group, pos)
        for group, start, size in spans
        for pos in range(start, start + size)
    }
    assert [
        (g, pos) for g, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not covered & {(group, end) for group, _, end in merged}


def test_running_sums_carry_across_chunk_boundaries(spark):
    values_df = spark.range(600).select(
        F.slice(sequence(lit(1), lit(600)), 1, "id").alias("v")
    )
    boundary_df = values_df.filter(F.size("v").isin(0, 1, 255, 256, 257, 599))
    for input_values, sums in boundary_df.select(
        "v", expressions.running_sums(col("v"))
    ).collect():
        assert sums == np.cumsum(input_values).tolist()


def test_spans_are_merged_and_extracted_by_code_point(spark):
    pairs = [(5, 7), (0, 2), (1, 2), (2, 3)]
    spans = array(*(expressions.span(lit(start), lit(end)) for start, end in pairs))
    excerpts = expressions.excerpts(lit("﻿🙂a--﻿é-"), expressions.merge_spans(spans))
    assert spark.range(1).select(excerpts).first()[0] == ["﻿🙂a", "﻿é"]
