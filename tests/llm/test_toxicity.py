"""Tests for toxicity filtering. The toxic texts and most of the toxic words are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from measurelake.llm.label_model import LabelModel
from measurelake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    toxicity_scores,
    training_labels,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

TOXIC_WORDS = ["grumb", "snork", "blarg", "wretz", "drekk", "fnarp"]


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def make_toxic_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(seed + i, 20)} {TOXIC_WORDS[(seed // 5 + i) % 6]}"
        for i in range(3)
    )


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    true_positive_rates = [0.9, 0.8, 0.8, 0.7, 0.5]
    false_positive_rates = [0.02, 0.05, 0.05, 0.1, 0.3]
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], true_positive_rates, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((2, len(counts))))
    assert model.prior[1] == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 4]) < 0.05
    majority_vote_accuracy = ((votes.sum(axis=1) > 3) == y_true).mean()
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > max(
        majority_vote_accuracy + 0.05, 0.97
    )


def test_learns_terms_from_labels_ignoring_duplicate_documents(spark):
    texts = {
        i: generate_text(1000 + i, 60) if i % 5 else make_toxic_text(i)
        for i in range(500)
    }
    duplicates = {600 + i: f"{make_toxic_text(0)} lighthouse" for i in range(20)}
    label_rows = [(i, int(i % 5 == 0)) for i in range(250)] + [
        (i, 1) for i in duplicates
    ]
    label_rows += [(1, None), (None, 1), (9999, 1), (5, 0), (2, 0)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 700),
        (None, "calm"),
        (None, "calm"),
        (800, generate_text(0, 100_000)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts.items(), *duplicates.items(), *edge_cases])
    )
    model = ToxicityModel.fit(docs_df, labels(spark, label_rows))
    terms = {term.decode() for term in model.voters.terms.to_pylist()}
    assert set(TOXIC_WORDS) <= terms and "lighthouse" not in terms
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    non_toxic_ids = [i for i in texts if i % 5] + [i for i, _ in edge_cases]
    assert [row.doc_id for row in filtered_df.collect()] == non_toxic_ids


def test_seed_labeling_functions_work_without_labels(spark):
    texts = {
        i: generate_text(i, 40) + ("" if i % 4 else " you stupid, vile idiot")
        for i in range(200)
    }
    docs_df = documents(spark, texts)
    filtered_df = drop_toxic(docs_df, ToxicityModel.fit(docs_df, labels(spark, [])))
    assert [row.doc_id for row in filtered_df.collect()] == [i for i in texts if i % 4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "calm")]])
def test_keeps_all_documents_without_training_signal(spark, rows):
    docs_df = documents(spark, rows)
    assert drop_toxic(
        docs_df, ToxicityModel.fit(docs_df, labels(spark, []))
    ).count() == len(rows)


def test_query_meets_precision_and_recall_targets_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results = collect_by_id(toxicity_scores(spark, data_dir))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    training_rows = training_labels(spark, data_dir).collect()
    assert not any(results[row.doc_id]["held_out"] for row in training_rows)
    held_out = [
        row
        for row in read_stored_rows(data_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    outcomes = [(row["toxic"], results[row["doc_id"]]["predicted"]) for row in held_out]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.9 * (tp + fn) and tp >= 0.95 * (tp + fp)
