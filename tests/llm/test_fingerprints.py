import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from measurelake.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    updated,
    with_revision,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

PARAGRAPHS = [generate_text(seed, 30) for seed in range(3000)]


def join_paragraphs(indices) -> str:
    return "\n".join(PARAGRAPHS[i] for i in indices)


def create_versions_df(spark, rows):
    return create_df(
        spark, rows, text=pa.string(), edited=pa.string(), other=pa.string()
    )


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "ab\nb", None, "", "\n"]
    docs_df = documents(spark, [*enumerate(texts)])
    fingerprints = [row[0] for row in docs_df.select(fingerprint("text")).collect()]
    assert [fingerprints.index(fp) for fp in fingerprints] == [0, 0, 2, 3, 4, 5, 5, 5]
    assert fingerprints[5] == bytes(512)


def test_incremental_update_needs_only_changed_paragraphs(spark):
    before = lit(join_paragraphs([1, 2, 2, 3]))
    after = lit(join_paragraphs([4, 1, 2]))
    incremental = updated(
        fingerprint(before), lit(join_paragraphs([3, 2])), lit(join_paragraphs([4]))
    )
    from_null = updated(lit(None).cast("binary"), lit(None).cast("string"), after)
    assert (
        len(
            set(
                spark.range(1)
                .select(incremental, from_null, fingerprint(after))
                .first()
            )
        )
        == 1
    )


def test_similarity_is_unbiased_estimate_of_paragraph_jaccard(spark):
    pairs = [
        (indices, indices + indices[0] % 13)
        for indices in np.arange(2904).reshape(-1, 12)
    ]
    versions_df = create_versions_df(
        spark, [(join_paragraphs(a), join_paragraphs(b), None) for a, b in pairs]
    )
    estimates = versions_df.select(
        estimate_similarity(fingerprint("text"), fingerprint("edited"))
    ).collect()
    errors = np.ravel(estimates) - [len({*a} & {*b}) / len({*a, *b}) for a, b in pairs]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05


def test_similarity_estimates_shingle_jaccard_within_edited_paragraph(spark):
    def get_shingles(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    repeated_suffix = " again" * 500
    rows = [
        (
            generate_text(i, 90) + repeated_suffix,
            f"{generate_text(i, 60)} {generate_text(1000 + i, 30)}",
            generate_text(2000 + i, 90),
        )
        for i in range(200)
    ]
    revised_df = with_revision(create_versions_df(spark, rows), "edited", "other")
    estimates = np.array(
        revised_df.select("revision.near_edited", "revision.near_other").collect()
    )
    exact = [
        len(get_shingles(a) & get_shingles(b)) / len(get_shingles(a) | get_shingles(b))
        for a, b, _ in rows
    ]
    errors = estimates[:, 0] - exact
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05
    assert estimates[:, 0].min() > estimates[:, 1].max()


def test_revision_matches_full_recompute_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        join_paragraphs(range(3000)),
        join_paragraphs(range(5, 2990)),
        join_paragraphs(range(5, 2990)),
    ]
    rows = [(text, edited, text) for text, edited in zip(texts, [*texts[1:], None])] * 2
    revised_df = with_revision(
        with_clashing_columns(create_versions_df(spark, rows)), "edited", "other"
    )
    assert "Exchange" not in get_physical_plan(revised_df)
    actual = revised_df.select(
        "revision.*", fingerprint("text"), fingerprint("edited")
    ).collect()
    assert len(actual) == len(rows)
    for before, after, near_edited, near_other, *recomputed in actual:
        assert [before, after] == recomputed and near_other == 1
        assert 0 <= near_edited <= 1 and (near_edited == 1) == (before == after)


def test_empty_input(spark):
    assert (
        with_revision(create_versions_df(spark, []), "edited", "other").collect() == []
    )
