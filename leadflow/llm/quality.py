"""Document quality from random-indexing word vectors and a small network.

Word vectors need no training: every token has a fixed sparse vector of +1 and
-1 drawn from its hash, and a word's vector is the sum of those of its
neighbours over the whole corpus. Punctuation counts as tokens of its own and
case is kept, since shouting and symbols tell poor text. Words share
``2 ** WORD_BITS`` rows by hash, so the table has one size for any corpus and
can be broadcast. A document is the mean of its words' vectors, next to the mean
product of neighbouring vectors, which is large where words repeat. A two-layer
network scores it, and a temperature fitted on rows kept aside calibrates the
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.blocks import byte_classes, mix, runs, span_hashes, text_blocks

WORD_BITS, DIMENSIONS, REACH = 14, 32, 2
FEATURES = 2 * DIMENSIONS
#: At most about so many labelled documents, drawn by hash, train the network.
MOST_TRAINING_ROWS = 20_000
_MARKS = bytes(x for x in range(33, 127) if not chr(x).isalnum())
#: 1: letters, digits and non-ASCII characters; 2: punctuation; 0: white space and control characters.
TOKENS = byte_classes(bytes(x for x in range(256) if x > 127 or chr(x).isalnum()), _MARKS)


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few megabytes for any corpus."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(_logits((pooled - self.mean) / self.scale, self.hidden, self.output) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _logits(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    return _with_one(np.tanh(_with_one(x) @ hidden)) @ output


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for low, high, data, offsets in text_blocks(column):
        starts, ends, rows = runs(data, offsets, TOKENS)
        yield low, high, span_hashes(data, starts, ends), rows


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The summed neighbours of every word row over all documents, centred and of unit length."""
    size = (1 << WORD_BITS) * DIMENSIONS
    names = ["word", *(f"v{i}" for i in range(DIMENSIONS))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for _, _, hashes, rows in _tokens(batch.column(0)):
                word = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64) * DIMENSIONS
                lot = mix(hashes)
                places, signs = [], []
                for part in range(2):
                    own = lot >> np.uint64(16 * part)
                    place = (own % np.uint64(DIMENSIONS)).astype(np.int64)
                    sign = ((own >> np.uint64(8)) & np.uint64(1)).astype(float) * 2 - 1
                    for step in range(1, REACH + 1):
                        near = rows[step:] == rows[:-step]
                        places += [(word[step:] + place[:-step])[near], (word[:-step] + place[step:])[near]]
                        signs += [sign[:-step][near], sign[step:][near]]
                total += np.bincount(np.concatenate(places), np.concatenate(signs), size)
        table = total.reshape(-1, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(table.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, i]) for i in range(DIMENSIONS))], names)

    parts = docs.select("text").mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    summed = parts.groupBy("word").agg(*[F.sum(name).alias(name) for name in names[1:]]).toArrow()
    vectors = np.zeros((1 << WORD_BITS, DIMENSIONS))
    vectors[summed["word"].to_numpy()] = np.stack([summed[name].to_numpy() for name in names[1:]], 1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return (vectors - vectors.mean(0)).astype(np.float32)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector and mean neighbour product of each text; zeros where there are no words."""
    out = np.zeros((len(column), FEATURES), np.float32)
    for low, _, hashes, rows in _tokens(column):
        if len(rows):
            begin = np.flatnonzero(np.diff(rows, prepend=-1))
            own = vectors[(hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
            before = np.roll(own, 1, axis=0)
            before[begin] = 0
            sums = np.hstack([np.add.reduceat(own, begin), np.add.reduceat(own * before, begin)])
            out[low + rows[begin]] = sums / np.diff(begin, append=len(rows))[:, None]
    return out


def fit_network(pooled: np.ndarray, good: np.ndarray, vectors: np.ndarray, width: int = 16, steps: int = 400) -> QualityModel:
    """Train on four fifths of the rows; the rest sets the temperature. ``good`` holds 0 and 1."""
    mean, scale = (pooled.mean(0), pooled.std(0) + 1e-6) if len(pooled) else (np.zeros(FEATURES), np.ones(FEATURES))
    random = np.random.default_rng(7)
    aside = random.random(len(good)) < 0.2
    x, y = ((pooled - mean) / scale)[~aside], good[~aside]
    rate = (good.sum() + 1) / (len(good) + 2)
    weights = [random.normal(0, 0.3, (FEATURES + 1, width)), np.zeros(width + 1)]
    weights[1][-1] = np.log(rate / (1 - rate))
    if len(set(y.tolist())) < 2:
        # Nothing to tell apart: every document gets the rate of the labels seen, one half without labels.
        return QualityModel(vectors, mean, scale, np.zeros_like(weights[0]), weights[1], 1.0)
    moment, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = _with_one(np.tanh(_with_one(x) @ weights[0]))
        error = (_sigmoid(inner @ weights[1]) - y) / len(y)
        back = np.outer(error, weights[1][:-1]) * (1 - inner[:, :-1] ** 2)
        slopes = [_with_one(x).T @ back + 1e-4 * weights[0], inner.T @ error + 1e-4 * weights[1]]
        for w, m, s, slope in zip(weights, moment, square, slopes, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    held = _logits(((pooled - mean) / scale)[aside], *weights)
    losses = {
        t: -np.log(np.where(good[aside] == 1, _sigmoid(held / t), 1 - _sigmoid(held / t)) + 1e-12).sum()
        for t in np.geomspace(0.25, 8, 41)
    }
    return QualityModel(vectors, mean, scale, *weights, float(min(losses, key=losses.get)))


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id, quality`` 0 or 1; other values and repeated ids are ignored)."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = _pooled(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, pooled.T)], ["good", *(f"v{i}" for i in range(FEATURES))])

    schema = "good long, " + ", ".join(f"v{i} float" for i in range(FEATURES))
    # The draw is bounded by most_rows, so it is small enough to broadcast and to collect.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .select(F.col("quality").cast("long").alias("good"), "text").mapInArrow(pool, schema).toArrow()
    )
    pooled = np.stack([rows[f"v{i}"].to_numpy() for i in range(FEATURES)], 1).astype(float)
    # Rows arrive in any order; the same rows should give the same model.
    order = np.lexsort(pooled.T)
    return fit_network(pooled[order], rows["good"].to_numpy()[order], vectors)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability that a document is good; null and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.probabilities(_pooled(batch.column(1), shared.value.vectors))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = shared.value.probabilities(_pooled(batch.column(text), shared.value.vectors)) >= least
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """A third of all documents, by ``doc_id``, whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is left for measuring the model."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
