"""Language of texts from a bidirectional gated recurrent network over bytes.

Two recurrent layers of ``UNITS`` gated units read the text as UTF-8 bytes, one
forwards and one backwards; together they give every byte a probability of each
language. A document's language is the one with the highest mean log
probability over all its bytes. Both layers are trained in numpy by
backpropagation through time.

Texts are read in windows of ``WINDOW`` bytes, many at a time; each layer starts
afresh in each window, and no byte is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import text_slices
from barlake.sources.tables import broadcast_if_small

UNITS = 8
WINDOW = 96
#: Documents of each language that training reads at most, chosen by the hash
#: of their id, and the windows it takes from each.
TRAINING_DOCUMENTS = 300
TRAINING_WINDOWS = 4
#: Of texts of more bytes than this, training reads a passage of a quarter as
#: many characters, which are never more bytes.
TRAINING_BYTES = 20_000
#: The language of a text without letters.
UNDETERMINED = "und"

Layer = dict[str, np.ndarray]


class Network(NamedTuple):
    languages: list[str]
    layers: tuple[Layer, Layer]
    #: Weights from both layers to the languages, and their offsets.
    out: np.ndarray
    bias: np.ndarray


def _run(layer: Layer, data: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each step; ``data`` is steps x windows of bytes."""
    state = np.zeros((data.shape[1], UNITS), np.float32)
    states, trace = np.empty((*data.shape, UNITS), np.float32), []
    given = np.empty((3, *state.shape), np.float32)
    for t, symbols in enumerate(data):
        for table, rows in zip(layer["input"], given):
            table.take(symbols, axis=0, out=rows, mode="clip")
        reset, update, fresh = given.copy() if keep else given
        for gate, weights in ((reset, layer["state"][0]), (update, layer["state"][1])):
            gate += state @ weights
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
        fresh += (reset * state) @ layer["state"][2]
        np.tanh(fresh, out=fresh)
        if keep:
            trace.append((state, reset, update, fresh))
        step = fresh - state
        step *= update
        state = np.add(state, step, out=states[t])
    return states, trace


def _backpropagate(layer: Layer, data: np.ndarray, trace: list, error: np.ndarray) -> Layer:
    slopes = {k: np.zeros_like(v) for k, v in layer.items()}
    carried = np.zeros_like(error[0])
    for t in range(len(data) - 1, -1, -1):
        state, reset, update, fresh = trace[t]
        carried = carried + error[t]
        to_fresh = carried * update * (1 - fresh**2)
        to_held = to_fresh @ layer["state"][2].T
        # A gate is (1 + tanh) / 2, whose slope is twice gate * (1 - gate).
        to_reset = 2 * to_held * state * reset * (1 - reset)
        to_update = 2 * carried * (fresh - state) * update * (1 - update)
        for i, (held, to) in enumerate(((state, to_reset), (state, to_update), (reset * state, to_fresh))):
            slopes["state"][i] += held.T @ to
            np.add.at(slopes["input"][i], data[t], to)
        carried = carried * (1 - update) + to_held * reset + to_reset @ layer["state"][0].T + to_update @ layer["state"][1].T
    return slopes


def _label(network: Network, data: np.ndarray, keep: bool = False) -> tuple:
    """Log probability of every language at every byte."""
    ahead, trace = _run(network.layers[0], data, keep)
    back, trace_back = _run(network.layers[1], data[::-1], keep)
    odds = ahead @ network.out[:UNITS] + back[::-1] @ network.out[UNITS:] + network.bias
    total = np.exp(odds) @ np.ones((len(network.bias), 1), np.float32)
    return odds - np.log(total), ahead, back, trace, trace_back


def train(texts: list[str], languages: list[str], steps: int = 150, batch: int = 128, seed: int = 1) -> Network:
    """Fit the network to texts of known language, every byte of a window
    labelled with the language of its text. Texts shorter than a window are
    filled up with spaces, which count for nothing."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    shape = {"input": (3, 256, UNITS), "state": (3, UNITS, UNITS)}
    layers = tuple({k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()} for _ in range(2))
    network = Network(names, layers, rng.normal(0, 0.3, (2 * UNITS, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    windows, sizes, labels = [], [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer(text.encode().lower(), np.uint8)
        for start in rng.integers(0, max(1, len(data) - WINDOW), TRAINING_WINDOWS):
            part = data[start : start + WINDOW]
            if len(part):
                windows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=32))
                sizes.append(len(part))
                labels.append(names.index(language))
    if len(names) < 2 or not windows:
        return network
    data, labels = np.array(windows).T, np.array(labels)
    used = np.arange(WINDOW)[:, None] < np.array(sizes)
    # Languages count alike, however many windows they have.
    odds_of = 1 / np.bincount(labels, minlength=len(names)).clip(1)[labels]
    weights = [network.out, network.bias, *[layer[k] for layer in layers for k in shape]]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        at = rng.choice(len(labels), batch, p=odds_of / odds_of.sum())
        seen = data[:, at]
        found, ahead, back, trace, trace_back = _label(network, seen, keep=True)
        error = np.exp(found)
        error[:, np.arange(batch), labels[at]] -= 1
        error = (error * used[:, at, None] / used[:, at].sum()).astype(np.float32)
        inner = error @ network.out.T
        both = np.concatenate([ahead, back[::-1]], axis=2)
        slopes = [np.einsum("tbi,tbj->ij", both, error), error.sum(axis=(0, 1))]
        ahead = _backpropagate(layers[0], seen, trace, inner[..., :UNITS])
        back = _backpropagate(layers[1], seen[::-1], trace_back, inner[::-1, :, UNITS:])
        slopes += [s[k] for s in (ahead, back) for k in shape]
        length = max(1.0, float(np.sqrt(sum((s**2).sum() for s in slopes))))
        for w, s, a, b in zip(weights, slopes, first, second):
            s = s / length
            a += 0.1 * (s - a)
            b += 0.01 * (s**2 - b)
            w -= 0.02 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)
    return network


def training_sample(docs: DataFrame, learn: Column, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], list[str]]:
    """Texts and languages of a bounded sample of the rows where ``learn``
    holds, the language is known and the text has a letter. Of a text of more
    than ``TRAINING_BYTES`` it has a passage from a place chosen by its id."""
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    # One row per language and hash slot: a fixed number, whatever the size.
    slot = F.pmod(F.xxhash64(id_col), F.lit(TRAINING_DOCUMENTS)).alias("slot")
    chosen = known.groupBy(lang_col, slot).agg(F.min(id_col).alias(id_col)).select(lang_col, id_col)
    length = TRAINING_BYTES // 4
    start = F.pmod(F.xxhash64(id_col), F.length(text_col) - length) + 1
    passage = F.when(F.octet_length(text_col) <= TRAINING_BYTES, F.col(text_col)).otherwise(F.substr(text_col, start.cast("int"), F.lit(length)))
    rows = known.select(id_col, lang_col, passage.alias(text_col)).join(broadcast_if_small(chosen), [lang_col, id_col])
    rows = rows.orderBy(id_col, text_col).collect()
    return [r[text_col] for r in rows], [r[lang_col] for r in rows]


def _predictor(network: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network.languages, dtype=object)
        for batch in batches:
            for part, (data, offsets) in text_slices(batch.column("body"), 1 << 18):
                sizes = np.diff(offsets)
                counts = np.maximum(1, -(-sizes // WINDOW))
                first = np.cumsum(counts) - counts
                inside = WINDOW * (np.arange(counts.sum()) - np.repeat(first, counts))
                start, left = np.repeat(offsets[:-1], counts) + inside, np.repeat(sizes, counts) - inside
                place = np.arange(WINDOW)[:, None]
                used = place < left
                # Beyond its end a text is read as spaces, which count for nothing.
                windows = np.where(used, np.append(data, 32)[np.minimum(start + place, len(data))], 32)
                found = np.einsum("tbi,tb->bi", _label(network, windows)[0], used.astype(np.float32))
                mean = np.add.reduceat(found, first, axis=0) / np.maximum(1, sizes)[:, None]
                share = np.exp(mean - mean.max(axis=1, keepdims=True))
                best = share.argmax(axis=1)
                rest = [batch.column(i)[part] for i in range(batch.num_columns - 1)]
                score = (share.max(axis=1) / share.sum(axis=1)).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(names[best], pa.string()), pa.array(score)], [*batch.schema.names[:-1], "lang_pred", "score"]
                )

    return predict


def identify_languages(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row of ``docs``; the score is
    the pooled probability of the predicted language. A null text, or one
    without any letter, gives ``und`` with score 0, as every text does when the
    network has learned no language. Repeated rows stay repeated."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), letters.alias("letters"), F.col(text_col).alias("body"))
    if not network.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(_predictor(network), f"id {id_type}, letters boolean, lang_pred string, score double")
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
