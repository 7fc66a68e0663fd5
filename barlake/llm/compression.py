"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts up to ``ORDER`` bytes long, learned from
every training document. A symbol is coded in the longest context that has
seen it; each context that has not costs an escape (as many units of
probability as the context has distinct symbols), and symbols it has seen are
excluded in the shorter ones. The last resort is an even choice among the bytes
never seen.

The cost of a symbol depends only on the ``ORDER + 1`` bytes that end with it, so
it is computed once per distinct byte string. Strings are dealt to tasks by the two
bytes before the coded one: from two bytes of context on, a string then lies in one
task with all shorter forms it may fall back on, and one shuffle builds the whole
trie. Contexts of one byte and none are a table of 256 by 256 that every task holds.
Scoring a document sums costs over its positions. A word-count baseline is summed the
same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import Texts, find_words, hash_words, mix, text_slices
from barlake.sources.workspace import fresh_dir, reliable_checkpoint

#: Bytes of context. Keys of one byte more still fit a positive 64-bit number.
ORDER = 6
# Words, and byte strings, whose values every task holds in memory: the most
# frequent ones up to this many. The values of the others are joined.
WORDS_IN_MEMORY = 1_000_000
GRAMS_IN_MEMORY = 2_000_000
# Distinct keys a counting task gathers before it passes them on.
TALLY = 1_500_000
# Distinct byte strings whose costs a task computes at once.
AT_ONCE = 500_000

WORD, PAIR = 0, 1
_END = mix(np.array([7], np.uint64))
_EMPTY = np.uint64(2**64 - 1)


def _word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and one end per document, and each document's first."""
    words = find_words(texts)
    keys = np.insert(hash_words(texts, words), words.first[1:], _END[0])
    return keys, words.first + np.arange(len(words.first))


def _gram_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The byte string ending at each byte, and at each document's end mark (a
    zero byte, as before its start), and each document's first."""
    data, offsets = texts
    n = len(offsets) - 1
    padded = np.zeros(len(data) + ORDER * (n + 1), np.uint64)
    padded[np.arange(len(data)) + np.repeat(ORDER * np.arange(1, n + 1), np.diff(offsets))] = data
    keys = np.zeros(len(padded) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | padded[i : i + len(keys)]
    used = np.ones(len(keys), bool)
    ends = offsets[1:] + ORDER * np.arange(n)
    for i in range(1, ORDER):
        gap = ends + i
        used[gap[gap < len(keys)]] = False
    return keys[used], offsets + np.arange(n + 1)


class _Tally:
    """Counts per key, merged as they come."""

    def __init__(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        #: Different keys after the last merge.
        self.merged = 0

    def add_counts(self, keys: np.ndarray, first: np.ndarray, taught: np.ndarray) -> None:
        """Count the keys of texts for training; those of others count 0."""
        chosen = np.repeat(taught, np.diff(first))
        seen, counts = np.unique(keys[chosen], return_counts=True)
        self.add(seen, counts.astype(np.int64))
        other = np.unique(keys[~chosen])
        self.add(other, np.zeros(len(other), np.int64))

    def is_full(self) -> bool:
        if self.size() > 2 * TALLY:
            self.merge()
        return self.merged > TALLY

    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys, sorted, with their counts; the tally is empty then."""
        self.merge()
        keys, counts = self.keys[0], self.counts[0]
        self.keys, self.counts, self.merged = [], [], 0
        return keys, counts

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)

    def size(self) -> int:
        return sum(map(len, self.keys))

    def merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        self.keys, self.counts = [keys[first]], [np.add.reduceat(counts, first) if len(first) else counts]
        self.merged = len(first)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of every word, 0 where only documents held out have it, and of
    every pair of bytes."""
    words, pairs = _Tally(), np.zeros(1 << 16, np.int64)

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        kinds = pa.array(np.full(len(keys), kind, np.int8))
        return pa.RecordBatch.from_arrays([kinds, pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])

    for taught, texts in _taught_texts(batches):
        words.add_counts(*_word_keys(texts), taught)
        keys, first = _gram_keys(texts)
        pairs += np.bincount(keys[np.repeat(taught, np.diff(first))] & np.uint64(0xFFFF), minlength=1 << 16)
        if words.is_full():
            yield rows(WORD, *words.taken())
    if words.keys:
        yield rows(WORD, *words.taken())
    seen = np.flatnonzero(pairs)
    yield rows(PAIR, seen, pairs[seen])


def _taught_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Texts]]:
    """Texts, and which of them are for training."""
    for batch in batches:
        learn = batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False)
        for part, texts in text_slices(batch.column("body")):
            yield learn[part], texts


# The bytes of a string that its context's last two do not tell, from the left.
_OTHER_BYTES = [*range(7 - ORDER, 5), 7]


def _pack(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted strings of one context byte by byte, which compresses well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, _OTHER_BYTES].T.tobytes(), counts.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(context: int, keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(counts) // 8
    whole = np.zeros((n, 8), np.uint8)
    whole[:, 5], whole[:, 6] = divmod(context, 256)
    whole[:, _OTHER_BYTES] = np.frombuffer(keys, np.uint8).reshape(-1, n).T
    counts = np.ascontiguousarray(np.frombuffer(counts, np.uint8).reshape(8, n).T)
    return whole.view(">u8").ravel().astype(np.uint64), counts.view(np.int64).ravel()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of every byte string, 0 where only documents held out have it,
    packed by the two bytes before the last."""
    tally = _Tally()

    def rows() -> pa.RecordBatch:
        keys, counts = tally.taken()
        context = ((keys >> np.uint64(8)) & np.uint64(0xFFFF)).astype(np.int32)
        order = np.argsort(context, kind="stable")
        keys, counts, context = keys[order], counts[order], context[order]
        cuts = np.flatnonzero(np.diff(context, prepend=-1, append=-1))
        packed = [_pack(keys[a:b], counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        columns = [pa.array(context[cuts[:-1]]), *(pa.array(c, pa.binary()) for c in zip(*packed))]
        return pa.RecordBatch.from_arrays(columns, ["context", "keys", "counts"])

    for taught, texts in _taught_texts(batches):
        tally.add_counts(*_gram_keys(texts), taught)
        if tally.is_full():
            yield rows()
    if tally.keys:
        yield rows()


class Level(NamedTuple):
    """What is known of the strings of one length: the training count of each, the
    training symbols and different symbols of its context, and the log10 probability of
    its last byte in shorter contexts, given that this context has not seen it."""

    n: np.ndarray
    seen: np.ndarray
    kinds: np.ndarray
    escape: np.ndarray


def _log_share(part: np.ndarray, seen: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(part, 1) / np.maximum(seen + kinds, 1))


def _level(n: np.ndarray, context: np.ndarray, below: Level) -> Level:
    """``n``: counts of strings that are sorted by ``context``; ``below``: the level of
    the strings without their first byte, aligned with them."""
    first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
    lengths = np.diff(np.r_[first, len(context)])
    seen, kinds, excluded = (np.repeat(np.add.reduceat(x, first), lengths) for x in (n, (n > 0).astype(np.int64), np.where(n > 0, below.n, 0)))
    seen_left, kinds_left = below.seen - excluded, below.kinds - kinds
    shorter = np.where(kinds_left > 0, _log_share(kinds_left, seen_left, kinds_left), 0) + below.escape
    return Level(n, seen, kinds, np.where(below.n > 0, _log_share(below.n, seen_left, kinds_left), shorter))


def low_levels(pairs: np.ndarray) -> Level:
    """The level of all 256 * 256 pairs of bytes, from their training counts."""
    single = pairs.reshape(256, 256).sum(axis=0)
    kinds = np.count_nonzero(single)
    # Bytes never seen are equally likely.
    none = Level(single, np.full(256, single.sum()), np.full(256, kinds), np.full(256, -np.log10(max(1, 256 - kinds))))
    return _level(pairs, np.arange(1 << 16) >> 8, Level(*(np.tile(x, 256) for x in none)))


def symbol_costs(keys: np.ndarray, n: np.ndarray, pairs: Level) -> np.ndarray:
    """The log10 probability of the last byte of each string of ``ORDER + 1`` bytes
    after the others. ``keys`` are sorted and different, and hold every string that
    shares the last two bytes of context with one of them."""
    place, level = (keys & np.uint64(0xFFFF)).astype(np.int64), pairs
    strings = None
    for length in range(3, ORDER + 2):
        longer, at = np.unique(keys & np.uint64(256**length - 1), return_inverse=True)
        shorter = longer & np.uint64(256 ** (length - 1) - 1)
        below = shorter.astype(np.int64) if strings is None else np.searchsorted(strings, shorter)
        counts = np.bincount(at, n, len(longer)).astype(np.int64)
        level = _level(counts, longer >> np.uint64(8), Level(*(x[below] for x in level)))
        strings, place = longer, at
    escaped = np.where(level.kinds > 0, _log_share(level.kinds, level.seen, level.kinds), 0) + level.escape
    return np.where(level.n > 0, _log_share(level.n, level.seen, level.kinds), escaped)[place]


def _coster(pairs: Level) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, last = _Tally(), None

        def rows() -> pa.RecordBatch:
            keys, n = tally.taken()
            value = symbol_costs(keys, n, pairs).astype(np.float32)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(value)], ["key", "n", "value"])

        for batch in batches:
            for context, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if context != last and tally.size() > AT_ONCE:
                    yield rows()
                tally.add(*_unpack(context, keys, counts))
                if tally.size() > 2 * max(AT_ONCE, tally.merged):
                    tally.merge()
                last = context
        if tally.keys:
            yield rows()

    return cost


class _Values:
    """A fixed map from 64-bit keys to numbers, looked up a whole array at a
    time. Keys that meet in one place of a table go to the next one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.tables: list[tuple[np.uint64, np.uint64, np.ndarray, np.ndarray]] = []
        while len(keys):
            bits = max(8, int(len(keys)).bit_length() + 1)
            factor, shift = mix(np.array([len(self.tables) + 1], np.uint64))[0] | np.uint64(1), np.uint64(64 - bits)
            held, numbers = np.full(1 << bits, _EMPTY), np.zeros(1 << bits, values.dtype)
            at = (keys * factor) >> shift
            held[at] = keys
            placed = held[at] == keys
            numbers[at[placed]] = values[placed]
            self.tables.append((factor, shift, held, numbers))
            keys, values = keys[~placed], values[~placed]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The values; NaN for a key that is not held."""
        out, rest = np.full(len(keys), np.nan), None
        for factor, shift, held, numbers in self.tables:
            asked = keys if rest is None else keys[rest]
            at = (asked * factor) >> shift
            hit = held[at] == asked
            if rest is None:
                out = np.where(hit, numbers[at], np.float64(np.nan))
                rest = np.flatnonzero(~hit)
            else:
                out[rest[hit]] = numbers[at[hit]]
                rest = rest[~hit]
            if not len(rest):
                break
        return out


def _scorer(tables: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``tables``: the values of words and of byte strings. A worker holds a broadcast
    once, but what a function brings along twice."""

    def lists(keys: np.ndarray, first: np.ndarray, missing: np.ndarray) -> pa.Array:
        counts = np.r_[0, np.cumsum(missing)][first].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(counts), pa.array(keys[missing].view(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = tables.value
        for batch in batches:
            for part, texts in text_slices(batch.column("body")):
                word_keys, word_first = _word_keys(texts)
                gram_keys, gram_first = _gram_keys(texts)
                base, cost = words.of(word_keys), grams.of(gram_keys)
                no_word, no_gram = np.isnan(base), np.isnan(cost)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[part],
                        batch.column("learn")[part],
                        pa.array(np.diff(word_first)),
                        pa.array(np.add.reduceat((base > 0).astype(np.int64), word_first[:-1])),
                        pa.array(np.add.reduceat(np.where(no_word, 0, base), word_first[:-1])),
                        pa.array(np.add.reduceat(np.where(no_gram, 0, cost), gram_first[:-1])),
                        lists(word_keys, word_first, no_word),
                        lists(gram_keys, gram_first, no_gram),
                    ],
                    ["id", "learn", "tokens", "known", "base", "cost", "words", "grams"],
                )

    return score


def _most_frequent(values: DataFrame, limit: int) -> tuple[_Values, DataFrame]:
    """The values of the most frequent keys, at most ``limit``, for tasks to
    hold, and the rest as a table. Counts are cut at steps of a quarter of a
    power of two, so the driver sees a few hundred totals."""
    step = F.floor(4 * F.log2(F.col("n") + 1)).cast("int")
    held, least = 0, None
    for row in sorted(values.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > limit:
            break
        least = row["step"]
    chosen = F.lit(False) if least is None else step >= least
    table = values.where(chosen).select("key", "value").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    return _Values(keys, table["value"].to_numpy()), values.where(~chosen)


def score_texts(
    docs: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_in_memory: int = WORDS_IN_MEMORY,
    grams_in_memory: int = GRAMS_IN_MEMORY,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``learn``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability of the tokens by their smoothed training
    counts) and ``score`` (log10 probability of the text by the PPM model).

    The model and the counts learn from the rows where ``learn`` holds. A null
    text scores as an empty one; a null ``learn`` counts as false. Repeated
    rows are counted, and returned, as often as they occur. With nothing to
    learn from, every byte is equally likely. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("body"))
    spark, texts = docs.sparkSession, rows.select("learn", "body")
    counts = texts.mapInArrow(_count_words, "kind tinyint, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = reliable_checkpoint(counts)
    words = counts.where(F.col("kind") == WORD).select("key", "n", F.log10(F.col("n") + 0.5).alias("value"))
    pairs = np.zeros(1 << 16, np.int64)
    for r in counts.where(F.col("kind") == PAIR).collect():
        pairs[r.key] = r.n
    packed = texts.mapInArrow(_count_grams, "context int, keys binary, counts binary").repartition("context").sortWithinPartitions("context")
    path = fresh_dir(spark, "trie")
    packed.mapInArrow(_coster(low_levels(pairs)), "key bigint, n bigint, value float").write.parquet(path)
    grams = spark.read.parquet(path)
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    word_values, rare_words = _most_frequent(words, words_in_memory)
    gram_values, rare_grams = _most_frequent(grams, grams_in_memory)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    scored = rows.mapInArrow(
        _scorer(spark.sparkContext.broadcast((word_values, gram_values))),
        f"id {id_type}, learn boolean, tokens bigint, known bigint, base double, cost double, words array<bigint>, grams array<bigint>",
    )
    scored = reliable_checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))

    def missing(column: str, values: DataFrame) -> DataFrame:
        return scored.select("row", F.explode(column).alias("key")).join(values, "key")

    known = (F.col("n") > 0).cast("bigint")
    more = missing("words", rare_words).select("row", known.alias("known"), F.col("value").alias("base"), F.lit(0.0).alias("cost"))
    more = more.unionByName(
        missing("grams", rare_grams).select(
            "row", F.lit(0).cast("bigint").alias("known"), F.lit(0.0).alias("base"), F.col("value").cast("double").alias("cost")
        )
    )
    more = more.groupBy("row").agg(F.sum("known").alias("k"), F.sum("base").alias("b"), F.sum("cost").alias("c"))
    zero = F.lit(0)
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        "learn",
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("k", zero)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", zero) - F.col("tokens") * float(np.log10(total + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("cost") + F.coalesce("c", zero)).alias("score"),
    )
