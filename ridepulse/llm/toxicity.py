"""Toxicity scores of texts, robust to disguised spelling.

Words are first restored by the decoder of :mod:`ridepulse.llm.letters`. A
lexicon of words and word beginnings is learned from labelled documents: those
that are surely more frequent in toxic ones. A text's score is a logistic
function of the evidence of its words, fitted on documents that the lexicon in
use had not seen.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.letters import Decoder, letter_model, spaced_words, words_of
from ridepulse.llm.texts import values

#: Labelled documents that the classifier is fitted on, at most; they also bound its lexicon.
SAMPLE_ROWS = 20_000
_PARTS = 4
#: Standard errors by which an entry's log odds are lowered, so that rare ones need more proof.
_DOUBT = 3.0
# Tokens whose weights, and features whose counts, a worker holds at once.
_TOKENS_KEPT, _FEATURES_HELD = 150_000, 50_000


def _features(word: str) -> list[str]:
    """The word, and its beginnings, which inflected forms share."""
    return [word, *("^" + word[:n] for n in (4, 5, 6) if len(word) >= n)]


def _restored(text: str, decoder: Decoder) -> Iterator[str]:
    """The words of a text, in no order; those of equal tokens once."""
    yield from spaced_words(text, decoder)
    for token in set(text.split()):
        yield from words_of(token, decoder)


@dataclass
class Classifier:
    """A fitted scorer: letter costs, weights of words and word beginnings, and the logistic function's."""

    costs: np.ndarray
    weights: dict[str, float]
    logistic: tuple[float, ...]


class _Evidence:
    """Sums the weights of a text's words, keeping those of tokens it has met."""

    def __init__(self, decoder: Decoder, weights: dict[str, float], kept: int = _TOKENS_KEPT):
        self._decoder, self._weights, self._kept = decoder, weights, kept
        self._known: dict[str, float] = {}

    def _weight(self, words: Iterable[str]) -> float:
        get = self._weights.get
        return sum(max(get(f, 0.0) for f in _features(w)) for w in words)

    def of(self, text: str) -> tuple[float, float]:
        """Signals for the logistic function: evidence in all, and per word."""
        tokens, known = text.split(), self._known
        if len(known) > self._kept:
            known.clear()
        for token in set(tokens).difference(known):
            known[token] = self._weight(words_of(token, self._decoder))
        total = sum(map(known.__getitem__, tokens)) + self._weight(spaced_words(text, self._decoder))
        return math.log1p(total), math.log1p(100 * total / max(1, len(tokens)))


def _counted(costs):
    """Documents of each part and label that hold each feature, in partial sums."""

    def rows(seen: dict[str, list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"feature": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.list_(pa.int64()))}
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs.value)
        seen: dict[str, list[int]] = defaultdict(lambda: [0] * (2 * _PARTS))
        for batch in batches:
            for text, toxic, part in zip(*map(values, batch.columns)):
                seen[""][2 * part + toxic] += 1  # all documents
                for feature in {f for w in set(_restored(text, decoder)) for f in _features(w)}:
                    seen[feature][2 * part + toxic] += 1
                if len(seen) > _FEATURES_HELD:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    return count


def _weights(features: list[str], counts: np.ndarray, documents: np.ndarray) -> dict[str, float]:
    """Log odds of being in a toxic document rather than a clean one, lowered by their doubt."""
    clean, toxic = counts[:, 0] + 0.5, counts[:, 1] + 0.5
    odds = np.log(toxic / (documents[1] + 1)) - np.log(clean / (documents[0] + 1))
    sure = odds - _DOUBT * np.sqrt(1 / toxic + 1 / clean)
    return {features[i]: float(sure[i]) for i in np.flatnonzero(sure > 0)}


def _fitted(signals: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method with a light penalty; the first is the constant."""
    x = np.column_stack([np.ones(len(signals)), signals])
    weights, penalty = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic") -> Classifier:
    """Learn from ``labels`` (ids with 1 for toxic, 0 for clean) of documents in ``docs``.

    The letter model is counted over all of ``docs``; the classifier sees SAMPLE_ROWS labelled
    documents at most, chosen by a hash of the id; copies of a text count once. Null ids and labels are ignored. Without
    labelled documents every score is 0.5.
    """
    context = docs.sparkSession.sparkContext
    costs = context.broadcast(letter_model(docs, text))
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_toxic")
    )
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_toxic").limit(SAMPLE_ROWS))
    sample = docs.join(chosen, F.col(doc_id) == F.col("_id")).select(
        F.coalesce(text, F.lit("")).alias("text"), F.col("_toxic").alias("toxic"),
        F.pmod(F.xxhash64(F.lit("part"), "_id"), F.lit(_PARTS)).cast("int").alias("part"),
    ).dropDuplicates(["text"]).repartition(max(24, context.defaultParallelism)).persist()
    sums = [F.sum(F.col("n")[i]).alias(f"n{i}") for i in range(2 * _PARTS)]
    toxic_docs = sum((F.col(f"n{i}") for i in range(1, 2 * _PARTS, 2)), F.lit(0))
    clean_docs = sum((F.col(f"n{i}") for i in range(0, 2 * _PARTS, 2)), F.lit(0))
    counts = sample.mapInArrow(_counted(costs), "feature string, n array<long>").groupBy("feature").agg(*sums)
    # Entries that are no more frequent in toxic documents have no weight. The empty feature stands for all documents.
    n_toxic, n_clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    likelier = toxic_docs * n_clean > clean_docs * n_toxic
    rows = counts.where((F.col("feature") == "") | (toxic_docs > 2) & likelier).orderBy("feature").toArrow()
    if not rows.num_rows:
        sample.unpersist()
        return Classifier(costs.value, {}, (0.0, 0.0, 0.0))
    table = np.column_stack([rows[f"n{i}"].to_numpy() for i in range(2 * _PARTS)]).reshape(-1, _PARTS, 2)
    features, documents, table = rows["feature"].to_pylist()[1:], table[0], table[1:]
    unseen = context.broadcast(
        [_weights(features, table.sum(axis=1) - table[:, p], documents.sum(axis=0) - documents[p]) for p in range(_PARTS)]
    )

    def signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs.value)
        evidence = [_Evidence(decoder, w, _TOKENS_KEPT // _PARTS) for w in unseen.value]
        for batch in batches:
            texts, toxic, parts = batch.columns
            found = [evidence[p].of(t) for t, p in zip(values(texts), values(parts))]
            yield pa.RecordBatch.from_pydict(
                {"total": [a for a, _ in found], "rate": [b for _, b in found], "toxic": toxic}
            )

    seen = sample.mapInArrow(signals, "total double, rate double, toxic int").toArrow()
    sample.unpersist()
    logistic = _fitted(np.column_stack([seen["total"].to_numpy(), seen["rate"].to_numpy()]), seen["toxic"].to_numpy())
    return Classifier(costs.value, _weights(features, table.sum(axis=1), documents.sum(axis=0)), logistic)


def with_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that the text is toxic; a null text scores as an empty one.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        evidence = _Evidence(Decoder(own.costs), own.weights)
        constant, total, rate = own.logistic
        for batch in batches:
            found = [evidence.of(t or "") for t in values(batch)]
            z = np.array([constant + total * a + rate * b for a, b in found], dtype=np.float64)
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.col(text)))
