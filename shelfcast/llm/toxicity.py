"""Toxicity of texts by a factorization machine over hashed terms.

Besides a weight for each term, the model gives each term a short vector; the
product of two terms' vectors adds to the score of texts with both. It so learns
pairs that are toxic together, such as an insult and the mention of a group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import words_of
from shelfcast.session import materialize

TERM_BITS = 18
STEM_BYTES = 6
FACTORS = 4
#: Labelled rows the model is fitted on at most; a text's terms are all that the fit sees of it.
TRAINING_ROWS = 20_000
#: Texts that must share a term before the model takes it up.
MIN_TEXTS = 5
#: Share of the texts that must have a term before its pairs with others count.
MIN_PAIR_SHARE = 0.01
EPOCHS = 12
BATCH_ROWS = 64
LEARNING_RATE = 0.7
FACTOR_RATE = 0.02
SPREAD = 0.05
DECAY = 1.0
SPARSITY = 8.0


def terms_of(text: bytes) -> np.ndarray:
    """The distinct hashed terms of a text: its words, and the stems of longer ones for their other forms."""
    words = set(words_of(text))
    words |= {b"-" + w[:STEM_BYTES] for w in words if len(w) > STEM_BYTES}
    mask = (1 << TERM_BITS) - 1
    return np.unique(np.fromiter((zlib.crc32(w) & mask for w in words), np.int32))


class FactorizationMachine:
    """Logistic factorization machine with term presence as input."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, seed: int = 0):
        size = 1 << TERM_BITS
        rng = np.random.default_rng(seed)
        texts = np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=size)
        # Frequent terms get the lowest numbers. Pairs of rarer ones are too few to learn from.
        used = np.argsort(-texts, kind="stable")[:np.count_nonzero(texts >= MIN_TEXTS)]
        paired = used[texts[used] >= MIN_PAIR_SHARE * len(rows)]
        self.number = np.full(size, -1, np.int32)
        self.number[used] = np.arange(len(used))
        self.bias, self.weights = 0.0, np.zeros(len(used))
        self.factors = rng.normal(0, SPREAD, (size, FACTORS))[paired].T.copy()
        if not len(rows):
            return
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        # Follow the regularised leader: a term gets a weight once its evidence outweighs SPARSITY.
        # Terms that a batch lacks have a slope of zero there and keep their values.
        lead, seen, seen_factors = np.zeros(len(used)), np.zeros(len(used)), np.full(self.factors.shape, 1e-6)
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), BATCH_ROWS):
                chosen = order[start:start + BATCH_ROWS]
                row, terms = self._entries([rows[i] for i in chosen])
                paired_row, paired_terms, sums = self._sums(row, terms, len(chosen))
                error = self._probability(row, terms, sums) - labels[chosen]
                self.bias -= LEARNING_RATE * error.mean()
                slope = np.bincount(terms, error[row], len(used))
                before = np.sqrt(seen)
                seen += slope ** 2
                root = np.sqrt(seen)
                lead += slope - (root - before) / LEARNING_RATE * self.weights
                self.weights = -np.sign(lead) * np.maximum(np.abs(lead) - SPARSITY, 0) / ((1 + root) / LEARNING_RATE)
                here = np.bincount(paired_terms, minlength=len(paired)) > 0
                for factor, seen_factor, total in zip(self.factors, seen_factors, sums):
                    slopes = np.bincount(paired_terms, (error * total)[paired_row], len(paired)) + (
                        DECAY * here - slope[:len(paired)]) * factor
                    seen_factor += slopes ** 2
                    factor -= FACTOR_RATE * slopes / np.sqrt(seen_factor)

    def _entries(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Which text has which of the model's terms, by number."""
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        terms = self.number[np.concatenate(rows)]
        return row[terms >= 0], terms[terms >= 0]

    def _sums(self, row: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of terms with factors, and the sum of each factor over each text."""
        paired = terms < self.factors.shape[1]
        row, terms = row[paired], terms[paired]
        return row, terms, np.stack([np.bincount(row, factor[terms], n) for factor in self.factors])

    def _probability(self, row: np.ndarray, terms: np.ndarray, sums: np.ndarray) -> np.ndarray:
        own = self.weights.copy()
        own[:self.factors.shape[1]] -= 0.5 * (self.factors ** 2).sum(axis=0)
        score = self.bias + np.bincount(row, own[terms], sums.shape[1]) + 0.5 * (sums ** 2).sum(axis=0)
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def predict(self, rows: list[np.ndarray]) -> np.ndarray:
        if not rows:
            return np.zeros(0)
        row, terms = self._entries(rows)
        return self._probability(row, terms, self._sums(row, terms, len(rows))[2])


def hashed_terms(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([terms_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int32()))
    return of(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit the model on the texts of at most ``max_rows`` rows of ``labels``, those whose ids have the lowest hashes.

    Rows without a label or a document are left out. Without any row the model scores all texts alike.
    """
    chosen = materialize(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled_id"), F.col(label_col).cast("double").alias("label")).orderBy(
        F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows), "training_labels")
    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("labelled_text"))
    rows = texts.join(chosen, F.col("text_id") == F.col("labelled_id")).select(
        "labelled_id", "label", hashed_terms(F.col("labelled_text")).alias("terms")).orderBy("labelled_id", "label").toArrow()
    return FactorizationMachine([np.array(t, np.int32) for t in rows["terms"].to_pylist()], rows["label"].to_numpy())


def toxicity_score(model: FactorizationMachine, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with a column ``toxicity`` from 0 to 1; null texts count as empty.

    The column replaces one of that name; all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.predict([terms_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()]), pa.float64())

    return docs.withColumn("toxicity", score.asNondeterministic()(F.col(text_col)))
