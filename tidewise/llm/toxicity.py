"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  The model of each category sees
the words of a text, their beginnings (which inflected and compound words
share) and the probabilities of all earlier categories.  For
training, those probabilities come from models that did not see the text (one
for each fold), so that later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import load
from tidewise.llm.words import text_bytes, word_hashes

#: Labelled texts learned from at most; they are drawn by a hash of their number.
SAMPLE_ROWS = 12_000
FOLDS = 3
STEPS = 200
#: Weight of the absolute size of weights: words that tell nothing get none.
SPARSITY = 4e-4
#: Words in fewer labelled texts are not learned.
LEAST_TEXTS = 5
#: Standard deviations by which a word's share of labelled texts must differ from chance.
LEAST_SURPRISE = 2.5

#: Words here are runs of ASCII letters, digits and all non-ASCII bytes.
BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes of a word's beginning.
BEGINNING_BYTES = 6


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row each is from."""
    raw, bounds = text_bytes(column)
    words, places = word_hashes(raw, bounds, BETWEEN_WORDS)
    beginnings, _ = word_hashes(raw, bounds, BETWEEN_WORDS, BEGINNING_BYTES)
    row = np.repeat(np.arange(len(column)), np.diff(places))
    return np.concatenate([words, ~beginnings]), np.concatenate([row, row])


@dataclass
class Chain:
    """One linear model per category: sorted word hashes, their weights, the weights of earlier categories, a bias."""

    categories: list[str]
    words: list[np.ndarray]
    weights: list[np.ndarray]
    earlier: list[np.ndarray]
    bias: list[float]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """The probability of each category (across) for each text (down)."""
        words, rows = features(column)
        found = np.zeros((len(column), len(self.categories)))
        for k, known in enumerate(self.words):
            sums = np.full(len(column), self.bias[k])
            if len(known):
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = np.flatnonzero(known[place] == words)
                once = np.unique(rows[hit] * len(known) + place[hit])
                sums += np.bincount(once // len(known), self.weights[k][once % len(known)], len(column))
            found[:, k] = logistic(sums + centred(found[:, :k]) @ self.earlier[k])
        return found


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def centred(earlier: np.ndarray) -> np.ndarray:
    """Probabilities as features of a later model, as far from 0 as words are."""
    return 2 * earlier - 1


def fitted(row: np.ndarray, word: np.ndarray, earlier: np.ndarray, target: np.ndarray, size: int):
    """Weights of a sparse logistic regression by accelerated proximal gradient steps.

    ``row`` and ``word`` list which texts contain which words.  Words about as
    frequent in either class as chance allows are left out.
    """
    count = len(target)
    seen, rate = np.bincount(word, minlength=size), target.mean() if count else 0.0
    surplus = np.bincount(word, target[row], size) - seen * rate
    telling = surplus**2 > LEAST_SURPRISE**2 * (seen * rate * (1 - rate) + 1e-9)
    inside, full_size, size = telling[word], size, int(telling.sum())
    row, word = row[inside], (np.cumsum(telling) - 1)[word[inside]]
    weights = np.zeros(size + earlier.shape[1] + 1)
    moved, pace = weights, 1.0
    fill = max(1.0, len(row) / max(count, 1))
    rate = 4 / (1 + fill**0.5 + earlier.shape[1])
    for _ in range(STEPS):
        scores = np.bincount(row, moved[word], count) + earlier @ moved[size:-1] + moved[-1]
        error = (logistic(scores) - target) / max(count, 1)
        slope = np.concatenate([np.bincount(word, error[row], size), error @ earlier, [error.sum()]])
        stepped = moved - rate * slope * 8
        stepped[:-1] = np.sign(stepped[:-1]) * np.maximum(np.abs(stepped[:-1]) - rate * 8 * SPARSITY, 0)
        following = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        if (moved - stepped) @ (stepped - weights) > 0:  # the last steps overshot
            following = 1.0
        moved = stepped + (pace - 1) / following * (stepped - weights)
        weights, pace = stepped, following
    full = np.zeros(full_size)
    full[telling] = weights[:size]
    return np.concatenate([full, weights[size:]])


def fitted_chain(sample: pa.Table, categories: list[str]) -> Chain:
    """Fit all models on one bounded sample: ``text`` and a 0/1 column for each category."""
    words, row = features(sample["text"].combine_chunks())
    count = sample.num_rows
    known, word = np.unique(words, return_inverse=True)
    pairs = np.unique(row * max(len(known), 1) + word)
    row, word = pairs // max(len(known), 1), pairs % max(len(known), 1)
    often = np.bincount(word, minlength=len(known)) >= LEAST_TEXTS
    inside = often[word]
    row, word, known = row[inside], (np.cumsum(often) - 1)[word[inside]], known[often]
    fold = np.random.default_rng(7).permutation(count) % FOLDS
    earlier = np.zeros((count, 0))
    chain = Chain(categories, [], [], [], [])
    for name in categories:
        target = sample[name].to_numpy().astype(float)
        weights = fitted(row, word, earlier, target, len(known))
        used = np.flatnonzero(weights[: len(known)])
        chain.words.append(known[used])
        chain.weights.append(weights[used])
        chain.earlier.append(weights[len(known) : -1])
        chain.bias.append(float(weights[-1]))
        if name != categories[-1]:
            unseen = np.zeros(count)
            for k in range(FOLDS):
                inside, rest = fold[row] != k, fold != k
                new = np.cumsum(rest) - 1
                w = fitted(new[row[inside]], word[inside], earlier[rest], target[rest], len(known))
                scores = np.bincount(row, w[word], count) + earlier @ w[len(known) : -1] + w[-1]
                unseen[~rest] = logistic(scores)[~rest]
            earlier = np.column_stack([earlier, centred(unseen)])
    return chain


def trained(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Learn from at most ``sample_rows`` labelled documents, in one Spark task.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the order of
    the chain.  Rows with a null number or label teach nothing; of repeated ones
    each counts.
    """
    complete = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    drawn = complete.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(sample_rows)
    # At most sample_rows small rows: safe to broadcast at any input size.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", *categories)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), arrow_schema).sort_by([("doc_id", "ascending")])
        chain = fitted_chain(rows, categories)
        for k in range(len(categories)):
            yield pa.record_batch(
                [pa.array([k]), pa.array([chain.words[k].view(np.int64)]), pa.array([chain.weights[k]]),
                 pa.array([chain.earlier[k]], pa.list_(pa.float64())), pa.array([chain.bias[k]])],
                ["k", "words", "weights", "earlier", "bias"],
            )

    arrow_schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *[(c, pa.int32()) for c in categories]])
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long")).repartition(1)
    models = texts.mapInArrow(fit, "k long, words array<long>, weights array<double>, earlier array<double>, bias double")
    found: pd.DataFrame = models.toPandas().sort_values("k")
    arrays = {c: [np.asarray(x) for x in found[c]] for c in ("words", "weights", "earlier")}
    words = [x.astype(np.int64).view(np.uint64) for x in arrays["words"]]
    return Chain(categories, words, arrays["weights"], arrays["earlier"], found["bias"].tolist())


def screened(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of each category, one row per document.

    A null or empty text has the probabilities of a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.probabilities(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=["doc_id", *chain.categories])

    columns = ", ".join(f"`{c}` double" for c in chain.categories)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, f"doc_id long, {columns}")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents found toxic, with the probabilities of low quality and of toxicity.

    The chain rates low quality first: shouting and junk are no insult by
    themselves, which the toxicity model learns to tell apart.
    """
    docs = load(spark, tables_dir, "documents")
    labels = load(spark, tables_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = trained(docs, labels, ["low_quality", "toxic"])
    found = screened(docs, chain).where("toxic >= 0.5")
    return found.select("doc_id", F.lit(True).alias("flagged"), F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"))
