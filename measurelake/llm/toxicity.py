"""Toxicity scoring with weak supervision.

1. Build labeling functions from seed lexicons, lexicons mined from labeled documents, and patterns.
2. Apply them to every document, and fit a label model on the vote pattern counts to estimate their
   accuracies and correlations.
3. Train a logistic regression on words and their frequencies, using the label model's posteriors
   as soft labels.

A document's score depends only on its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    crc32,
    desc,
    exp,
    posexplode,
    sqrt,
    transform,
)

from measurelake.llm import arrays, tables, tasks
from measurelake.llm.expressions import bounded_sample, numbers, total
from measurelake.llm.label_model import LabelModel
from measurelake.llm.tasks import INT, INTS, LONG, build_table, make_text_udf
from measurelake.llm.texts import ALPHANUMERIC_TABLE, Texts, Words
from measurelake.operators.sizing import broadcast_if_small

TOXICITY_THRESHOLD = 0.7

# Common abusive English terms, used to bootstrap the model when labels are scarce.
SEED_LEXICONS = {
    "insults": "cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid",
    "profanity": "asshole bastard bitch bullshit crap damn dickhead fuck fucking shit",
    "contempt": "despicable disgusting filthy loathsome pathetic repulsive vermin vile worthless",
}
# Regexes for writing styles that often accompany abuse.
TEXT_PATTERNS = {
    "threat": r"(?i)\b(kill|hurt|destroy) (you|yourself)\b|\b(shut up|go to hell|hate you)\b",
    "masked_word": r"[A-Za-z][*#@$%]{2,}",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}|!!!",
}
# Labeling functions on the count, variety, density and proximity of hits across all lexicons.
WORD_PATTERNS = ("twice", "varied", "dense", "close_together")

_NUM_MINED_LEXICONS = 8
_NUM_LEXICONS = len(SEED_LEXICONS) + _NUM_MINED_LEXICONS
LABELING_FUNCTIONS = (
    *SEED_LEXICONS,
    *(f"mined_{i}" for i in range(_NUM_MINED_LEXICONS)),
    *WORD_PATTERNS,
    *TEXT_PATTERNS,
)

_SPARSE_WORDS = 2000
_DENSE_WORDS = 200
_CLOSE_WORDS = 50
_HIT_COUNT_BINS = np.array([1, 2, 3, 4, 6, 10])
_WORDS_PER_HIT_BINS = np.array([1600, 800, 400, 200, 100, 50, 25])
_EVIDENCE_TYPE = pa.struct({"votes": INT, "features": INTS})
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.binary(), "documents": LONG, "toxic": LONG})


@dataclass(frozen=True)
class Voters:
    """The labeling functions, defined by the lexicon ``terms`` and each term's lexicon index."""

    terms: pa.Array
    lexicons: np.ndarray

    @classmethod
    def with_terms(cls, mined_terms: list[bytes]) -> "Voters":
        """Assign mined terms to lexicons round-robin, so a toxic text matches several lexicons."""
        term_to_lexicon = {
            term: len(SEED_LEXICONS) + i % _NUM_MINED_LEXICONS
            for i, term in enumerate(mined_terms)
        }
        for lexicon_idx, seed_terms in enumerate(SEED_LEXICONS.values()):
            term_to_lexicon |= dict.fromkeys(seed_terms.encode().split(), lexicon_idx)
        return cls(
            pa.array(list(term_to_lexicon), pa.binary()),
            np.array(list(term_to_lexicon.values())),
        )

    @property
    def n_features(self) -> int:
        return (
            len(self.terms)
            + len(LABELING_FUNCTIONS)
            + len(_HIT_COUNT_BINS)
            + len(_WORDS_PER_HIT_BINS)
        )

    def evidence(self, text: Column | str) -> Column:
        """Return the ``votes`` bitmask and the indices of the active classifier ``features``."""
        return make_text_udf(self._evidence, _EVIDENCE_TYPE)(text)

    def _evidence(self, texts: Texts) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        n_texts = len(texts)
        term = arrays.index_in(words.vocabulary, self.terms)[words.ids]
        hit_positions = np.flatnonzero(term >= 0)
        row = arrays.parent_indices_at(words.offsets, hit_positions)
        term = term[hit_positions]
        hits_by_lexicon = np.zeros((n_texts, _NUM_LEXICONS), np.int64)
        np.add.at(hits_by_lexicon, (row, self.lexicons[term]), 1)
        hits = hits_by_lexicon.sum(axis=1)
        n_words = np.maximum(words.counts, 1)
        close_hit_rows = row[1:][
            (np.diff(hit_positions) <= _CLOSE_WORDS) & (np.diff(row) == 0)
        ]
        row, term = np.unique([row, term], axis=1)
        strings = texts.to_arrow()
        votes = np.column_stack(
            [
                hits_by_lexicon * _SPARSE_WORDS >= n_words[:, None],
                hits >= 2,
                np.bincount(row, minlength=n_texts) >= 3,
                hits * _DENSE_WORDS >= n_words,
                np.bincount(close_hit_rows, minlength=n_texts) > 0,
                *(
                    pc.match_substring_regex(strings, pattern)
                    for pattern in TEXT_PATTERNS.values()
                ),
            ]
        )
        bin_flags = (
            hits[:, None] >= _HIT_COUNT_BINS,
            hits[:, None] * _WORDS_PER_HIT_BINS >= n_words[:, None],
        )
        flag_row, flag = np.nonzero(np.hstack([votes, *bin_flags]))
        row = np.append(row, flag_row)
        feature = np.append(term, len(self.terms) + flag)
        order = arrays.stable_order(row)
        return arrays.make_struct_array(
            votes=votes @ (1 << np.arange(len(LABELING_FUNCTIONS))),
            features=arrays.group_into_lists(row[order], n_texts, feature[order]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 100_000,
        max_terms: int = 2000,
    ) -> "ToxicityModel":
        """Fit on all documents, given ``labels`` (``doc_id`` and 0/1 ``toxic``) for a subset.

        The label model uses the votes on every document. At most ``max_terms`` terms are mined from
        about ``max_rows`` labeled documents, and the classifier is trained on a similar number.

        Null labels and labels without a matching document are ignored, and a document with multiple
        labels is toxic if any of them is. Without labels, the model relies on the built-in labeling
        functions. Null text is treated as empty, and other columns are ignored.
        """
        docs = docs.select("doc_id", "text")
        labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
        labels = tasks.stored(
            labels_by_doc.agg(F.max(col("toxic") != 0).alias("toxic")), "labels"
        )
        sample = broadcast_if_small(bounded_sample(labels, max_rows, "doc_id"))
        voters = Voters.with_terms(_mine_terms(docs, sample, max_terms))

        evidence = docs.select("doc_id", voters.evidence("text").alias("evidence"))
        evidence = tasks.stored(evidence.select("doc_id", "evidence.*"), "votes")
        label_model, posteriors = _fit_label_model(
            evidence.join(labels, "doc_id", "left")
        )
        # Small enough to broadcast: there is at most one posterior per vote pattern.
        soft_labels = bounded_sample(evidence, max_rows, "doc_id").join(
            broadcast(posteriors), "votes"
        )
        return cls(
            voters, label_model, *_fit_classifier(soft_labels, voters.n_features)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as non-toxic."""
        weights = numbers(self.weights)
        features = self.voters.evidence(text)["features"]
        margin = total(transform(features, lambda feature: weights[feature]), "double")
        return 1 / (1 + exp(-margin - self.intercept))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, with all columns and no shuffle."""
    return docs.filter(model.score("text") < threshold)


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, training without held-out labels."""
    docs = tables.load_texts(spark, data_dir)
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir))
    score = model.score("text").alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _mine_terms(docs: DataFrame, labels: DataFrame, max_terms: int) -> list[bytes]:
    """Return words whose documents are toxic significantly above the base rate, strongest first.

    Duplicates of one toxic text would make all its rare words look toxic, so texts are first
    deduplicated by MinHash.
    """
    min_hash = make_text_udf(_min_hashes, LONG)("text").alias("family")
    hashed = docs.join(labels, "doc_id").select("doc_id", "toxic", min_hash)
    deduplicated = hashed.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = tasks.stored(deduplicated.drop("family"), "families")
    base_rate = deduplicated.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    examples = docs.join(broadcast_if_small(deduplicated), "doc_id")
    counts = tasks.map_blocks(examples, _count_words, _WORD_COUNTS_SCHEMA).groupBy(
        "word"
    )
    # Lower bound of the Wilson score interval for the toxic proportion, with z = 2.
    n_toxic = F.sum("toxic")
    n_docs = F.sum("documents")
    lower_bound = (n_toxic + 2 - 2 * sqrt(n_toxic * (1 - n_toxic / n_docs) + 1)) / (
        n_docs + 4
    )
    toxic_terms = counts.agg(lower_bound.alias("share")).filter(
        col("share") > 0.3 + 0.7 * base_rate
    )
    return (
        toxic_terms.orderBy(desc("share"), "word")
        .limit(max_terms)
        .toArrow()["word"]
        .to_pylist()
    )


def _min_hashes(texts: Texts) -> pa.Array:
    shingles, offsets = Words.of(texts, ALPHANUMERIC_TABLE).shingles(5)
    min_hashes = np.zeros(len(texts), np.int64)
    has_shingles = np.diff(offsets) > 0
    min_hashes[has_shingles] = np.minimum.reduceat(
        shingles.view(np.int64), offsets[:-1][has_shingles]
    )
    return pa.array(min_hashes)


def _count_words(examples: pa.RecordBatch) -> pa.Table:
    words = Words.of(Texts.of(examples["text"]), ALPHANUMERIC_TABLE)
    vocab_size = len(words.vocabulary)
    pairs = np.sort(arrays.parent_indices(words.counts) * vocab_size + words.ids)
    row, word = np.divmod(pairs[arrays.run_starts(pairs)], vocab_size)
    return build_table(
        _WORD_COUNTS_SCHEMA,
        word=words.vocabulary,
        documents=np.bincount(word, minlength=vocab_size),
        toxic=np.bincount(
            word[np.asarray(examples["toxic"])[row]], minlength=vocab_size
        ),
    )


def _fit_label_model(evidence: DataFrame) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and its ``posterior`` for each observed ``votes`` pattern."""
    toxic = col("toxic")
    counts = evidence.groupBy("votes").agg(
        *map(count_if, (toxic.isNull(), ~toxic, toxic))
    )
    patterns, unlabeled, *labeled = map(
        np.asarray, counts.toArrow().sort_by("votes").columns
    )
    votes = patterns[:, None] >> np.arange(len(LABELING_FUNCTIONS)) & 1
    model = LabelModel.fit(votes, unlabeled, np.stack(labeled))
    posteriors = pa.table({"votes": patterns, "posterior": model.posterior(votes)})
    return model, evidence.sparkSession.createDataFrame(posteriors)


def _fit_classifier(
    soft_labels: DataFrame, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    Each row has weight ``posterior`` as a toxic example and ``1 - posterior`` as a non-toxic one.
    """
    toxic_weight = F.sum("posterior")
    non_toxic_weight = F.sum(1 - col("posterior"))
    examples = soft_labels.groupBy("features").agg(
        array(non_toxic_weight, toxic_weight).alias("weights")
    )
    examples = examples.select(
        col("features").cast("array<string>").alias("names"),
        posexplode("weights").alias("label", "weight"),
    )
    parallelism = soft_labels.sparkSession.sparkContext.defaultParallelism
    examples = tasks.stored(examples, "examples").coalesce(parallelism)
    total_weight = examples.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return np.zeros(n_features), 0.0
    vocabulary = [str(feature) for feature in range(n_features)]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "names", "features"
    ).transform(examples)
    model = LogisticRegression(
        weightCol="weight",
        regParam=0.5 / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    ).fit(vectors)
    return model.coefficients.toArray(), model.intercept
