"""Toxicity of texts from subword-bag embeddings and a linear softmax.

A passage of ``PASSAGE`` words is the average of the embeddings of its
character n-grams (4 to 6 bytes inside a word, word ends included), so an
unseen misspelling shares most of its vectors with the word it distorts.
Embeddings and softmax weights are trained together in numpy. Labels hold for
whole documents, of which a toxic one may say little that is toxic; training
therefore alternates between finding each document's most toxic passage and
learning from it. A document scores as its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import Texts, text_slices

PASSAGE = 8
BUCKET_BITS = 18
DIMENSIONS = 8
#: Labelled documents of each class that training reads at most, chosen by the
#: hash of their id, and the longest text among them in bytes.
TRAINING_DOCUMENTS = 1500
TRAINING_BYTES = 16_000
# Bytes of training texts that are cut into passages at once.
TRAINING_SLICE = 1 << 19

_SIZES = (4, 5, 6)
_NONE = 1 << BUCKET_BITS
_FACTOR = np.uint32(0x9E3779B1)
_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(c).isalnum() for c in range(128)]


class Passages(NamedTuple):
    """N-gram buckets by size and place in the text (``_NONE`` where no n-gram
    begins), where each passage starts and ends, and each document's first."""

    buckets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    """What each n-gram bucket adds to the log odds, and the odds without."""

    evidence: np.ndarray
    bias: float


def cut_passages(texts: Texts) -> Passages:
    """Passages of ``PASSAGE`` words, each overlapping half of the next. A
    document of fewer words is one passage."""
    data, offsets = texts
    n = len(offsets) - 1
    # A mark before and after every document keeps their words apart.
    marked = np.zeros(len(data) + n + max(_SIZES), np.uint32)
    marked[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(offsets))] = np.where(_LETTER[data], data, 0)
    letter = marked > 0
    letters = np.concatenate([[0], np.cumsum(letter, dtype=np.int32)])
    buckets = np.full((len(_SIZES), len(marked)), _NONE, np.int32)
    for row, size in zip(buckets, _SIZES):
        code = np.zeros(len(marked) - size + 1, np.uint32)
        for i in range(size):
            code = (code ^ marked[i : i + len(code)]) * _FACTOR
            code ^= code >> np.uint32(15)
        inner = letters[size - 1 : size - 1 + len(code)] - letters[1 : 1 + len(code)] == size - 2
        row[: len(code)] = np.where(inner, code >> np.uint32(32 - BUCKET_BITS), _NONE)
    begins = np.flatnonzero(letter[1:] & ~letter[:-1])
    words = np.searchsorted(begins, offsets + np.arange(n + 1))
    half = PASSAGE // 2
    counts = np.maximum(1, -(-(np.diff(words) - half) // half))
    first = np.concatenate([[0], np.cumsum(counts)])
    head = np.repeat(words[:-1], counts) + half * (np.arange(first[-1]) - np.repeat(first[:-1], counts))
    begins = np.append(begins, len(marked) - 1)
    end = begins[np.minimum(head + PASSAGE, np.repeat(words[1:], counts))]
    return Passages(buckets, np.minimum(begins[head], end), end, first)


def passage_odds(model: Model, cut: Passages) -> np.ndarray:
    """Log odds of each passage being toxic."""
    places = cut.buckets.shape[1]
    sums, counts = np.zeros(places + 1), np.zeros(places + 1, np.int32)
    np.cumsum(model.evidence[cut.buckets].sum(axis=0), out=sums[1:])
    np.cumsum(np.count_nonzero(cut.buckets != _NONE, axis=0), out=counts[1:])
    return model.bias + (sums[cut.end] - sums[cut.start]) / np.maximum(1, counts[cut.end] - counts[cut.start])


def train(texts: list[str], toxic: list[bool], rounds: int = 12, steps: int = 40, seed: int = 1) -> Model:
    """Fit the embeddings and the softmax to labelled documents. With only one
    class to learn from, every text gets that class's share."""
    rng = np.random.default_rng(seed)
    labels = np.array(toxic, float)
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(_NONE + 1, np.float32), 8.0 if len(labels) and labels[0] else -8.0)
    column = pa.array(texts, pa.string())
    embedding = rng.normal(0, 0.1, (_NONE + 1, DIMENSIONS)).astype(np.float32)
    embedding[_NONE] = 0
    # The two classes' weights differ by this vector; only that matters.
    weights, bias = rng.normal(0, 1, DIMENSIONS), 0.0
    row_scale, weight_scale = np.full(_NONE + 1, 1e-8), 1e-8
    share = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    for turn in range(rounds):
        model = Model(embedding @ weights, bias)
        ids, owners, seen = [], [], 0
        # Passages take many times the room of their text: cut some, and anew each time.
        for _, part in text_slices(column, TRAINING_SLICE):
            cut = cut_passages(part)
            odds = passage_odds(model, cut)
            for a, b in zip(cut.first[:-1].tolist(), cut.first[1:].tolist()):
                # Nothing is known at first: learn from several passages.
                chosen = {a + int(np.argmax(odds[a:b]))} if turn >= 3 else set(rng.integers(a, b, 12).tolist())
                for p in chosen:
                    found = cut.buckets[:, cut.start[p] : cut.end[p]].ravel()
                    ids.append(found[found != _NONE])
                    owners.append(seen)
                seen += 1
        owner, sizes = np.array(owners), np.array([len(x) for x in ids])
        flat, part = np.concatenate(ids), np.repeat(np.arange(len(ids)), sizes)
        used, flat = np.unique(flat, return_inverse=True)
        vectors, scale = embedding[used], row_scale[used]
        each = 1 / np.maximum(1, sizes)
        importance = share[owner] / np.bincount(owner, minlength=len(labels))[owner]
        for _ in range(steps):
            odds = bias + np.bincount(part, (vectors @ weights)[flat], len(ids)) * each
            error = (1 / (1 + np.exp(-odds)) - labels[owner]) * importance
            row = np.bincount(flat, (error * each)[part], len(used))
            slope = row @ vectors
            scale += row**2 * (weights @ weights)
            weight_scale += slope @ slope
            vectors -= (0.3 * row / np.sqrt(scale))[:, None] * weights
            weights = weights - 0.1 * slope / np.sqrt(weight_scale)
            bias -= 0.5 * error.sum()
        embedding[used], row_scale[used] = vectors, scale
    return Model((embedding @ weights).astype(np.float32), float(bias))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all ``(body, is_toxic)`` rows of one task."""
    texts, toxic = [], []
    for batch in batches:
        texts += batch.column("body").to_pylist()
        toxic += batch.column("is_toxic").to_pylist()
    model = train(texts, toxic)
    yield pa.RecordBatch.from_arrays([pa.array([model.evidence.tobytes()]), pa.array([model.bias])], ["evidence", "bias"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on at most ``TRAINING_DOCUMENTS`` documents a class, in one task. Only
    the model reaches the driver. Without any labelled text all count as harmless."""
    sized = docs.where(F.octet_length(text_col) <= TRAINING_BYTES).select(id_col)
    known = sized.join(labels.select(id_col, F.col(label_col).cast("boolean").alias("is_toxic")), id_col)
    order = [F.xxhash64(id_col), F.col(id_col)]
    chosen = known.where("is_toxic").orderBy(*order).limit(TRAINING_DOCUMENTS).unionByName(
        known.where("NOT is_toxic").orderBy(*order).limit(TRAINING_DOCUMENTS)
    )
    rows = docs.select(id_col, F.col(text_col).alias("body")).join(F.broadcast(chosen.distinct()), id_col)
    rows = rows.repartition(1).sortWithinPartitions(*order, "body", "is_toxic").select("body", "is_toxic")
    found = rows.mapInArrow(_train, "evidence binary, bias double").first()
    return Model(np.frombuffer(found["evidence"], np.float32), found["bias"]) if found else train([], [])


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch.column("body")):
                cut = cut_passages(texts)
                odds = np.maximum.reduceat(passage_odds(model, cut), cut.first[:-1])
                rest = [batch.column(i)[part] for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(1 / (1 + np.exp(-odds)))], [*batch.schema.names[:-1], "score"])

    return score


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``: the probability, by its
    most toxic passage, that the whole text is toxic. Null and empty texts get
    the score of a passage that says nothing. Repeated rows stay repeated."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return rows.mapInArrow(_scorer(model), f"id {id_type}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below one half, all columns kept. Texts
    pass through the scoring once and nothing is joined."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch.column(text_col)):
                cut = cut_passages(texts)
                odds = np.maximum.reduceat(passage_odds(model, cut), cut.first[:-1])
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(odds < 0))

    return docs.mapInArrow(keep, docs.schema)
