"""Secrets in texts: known shapes, and strings that are random by statistics.

Three patterns find values assigned to names such as ``password``, cloud access
keys and long runs of hexadecimal digits. A battery of tests adds strings that
no pattern knows. Every other long token is read in the smallest encoding that
has its characters. Runs between the alphabet's halves and the correlation of
neighbours must allow chance. Its p-value is then the probability that written
language of its length would use the alphabet as evenly (chi-squared) and
change as often between digits, small and capital letters (runs of one class),
both combined by Fisher's method. Short tokens can hardly reach small p-values,
and the Benjamini-Hochberg rule, applied to all tokens of similar length in the
whole table, keeps the share of false finds below ``FALSE_SHARE``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import text_slices
from barlake.sources.workspace import reliable_checkpoint

#: Kinds of span, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.01

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENCODINGS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER,
    _UPPER,
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _DIGITS + _UPPER + _LOWER,
    _DIGITS + _UPPER + _LOWER + "+/",
    _DIGITS + _UPPER + _LOWER + "-_",
    _DIGITS + _UPPER + _LOWER + "+/-_",
)
# Chance that two, and that three, letters of written language are the same.
_PAIR, _TRIPLE = 0.065, 0.0055
# How often the next character is of another class in names and words, at most.
_CHANGE = 0.15
# Two-sided z-value up to which a test allows chance.
_CHANCE = 2.6

_TOKEN_BYTE = np.zeros(256, bool)
_TOKEN_BYTE[[ord(c) for c in _DIGITS + _UPPER + _LOWER + "+/_-"]] = True


def randomness(token: str) -> float:
    """The probability that written language looks as random as ``token``; 1 if
    the order of its characters does not allow chance."""
    token = token.rstrip("=")
    if token.isdigit():
        return 1.0
    alphabet = next(a for a in _ENCODINGS if set(token) <= set(a))
    at = np.array([alphabet.index(c) for c in token], float)
    n, k = len(at), len(alphabet)
    upper = at >= k / 2
    ones = int(upper.sum())
    if ones in (0, n) or at.std() == 0:
        return 1.0
    runs = 1 + np.count_nonzero(upper[1:] != upper[:-1])
    expected = 1 + 2 * ones * (n - ones) / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    off = at - at.mean()
    correlation = float(off[1:] @ off[:-1] / (off @ off)) + 1 / n
    if abs(runs - expected) > _CHANCE * spread + 0.5 or abs(correlation) * math.sqrt(n) > _CHANCE:
        return 1.0
    squares = float((np.unique(at, return_counts=True)[1] ** 2).sum())
    # Chi-squared is k / n * squares - n; only the squares vary.
    mean = n + n * (n - 1) * _PAIR
    variance = 4 * n * (n - 1) * (n - 2) * (_TRIPLE - _PAIR**2) + 2 * n * (n - 1) * (_PAIR - _PAIR**2)
    evenness = 0.5 * math.erfc((mean - squares) / math.sqrt(2 * variance))
    kinds = [(c.isdigit(), c.isupper(), c.islower()) for c in token]
    share = sum(a != b for a, b in zip(kinds, kinds[1:])) / (n - 1)
    changes = 1.0
    if share > _CHANGE:  # Chernoff's bound on the binomial tail
        rest = (1 - share) * math.log((1 - share) / (1 - _CHANGE)) if share < 1 else 0.0
        changes = math.exp(-(n - 1) * (share * math.log(share / _CHANGE) + rest))
    both = max(1e-300, evenness) * max(1e-300, changes)
    return min(1.0, both * (1 - math.log(both)))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the three patterns find, sorted."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= 16]
    return sorted(spans)


def _worth_reading(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Documents that hold an assignment sign or 16 token characters in a row;
    no span can be in any other."""
    signs = np.concatenate([[0], np.cumsum((data == ord(":")) | (data == ord("=")))])
    tokens = np.concatenate([[0], np.cumsum(_TOKEN_BYTE[data])])
    runs = np.zeros(len(data) + 1, np.int64)
    runs[16:] = np.cumsum(tokens[16:] - tokens[:-16] == 16)[: len(runs) - 16] if len(data) >= 16 else 0
    # Runs are counted where they reach 16 bytes; one that began in the text
    # before only costs a needless look.
    return np.flatnonzero((np.diff(runs[offsets]) > 0) | (np.diff(signs[offsets]) > 0))


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())])
_CANDIDATE = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("length", pa.int32()), ("step", pa.int32())])


def _step(p: float) -> int:
    """P-values in quarter powers of ten; higher is rarer."""
    return int(min(1200, -4 * math.log10(max(p, 1e-300))))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = batch.column("body")
        known: list[list] = [[] for _ in range(len(bodies))]
        candidates: list[list] = [[] for _ in range(len(bodies))]
        for part, (data, offsets) in text_slices(bodies):
            for i in _worth_reading(data, offsets) + part.start:
                text = bodies[int(i)].as_py() or ""
                known[i] = spans = known_spans(text)
                # Both are in order: the furthest end of the spans that begin before a
                # token ends says whether one overlaps it.
                later, reached = 0, 0
                for m in _TOKEN.finditer(text):
                    while later < len(spans) and spans[later][0] < m.end():
                        reached, later = max(reached, spans[later][2]), later + 1
                    if reached <= m.start():
                        length = int(math.log2(m.end() - m.start()) * 2)
                        candidates[i].append((m.start(), m.end(), length, _step(randomness(m[0]))))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([[dict(zip(("start", "kind", "stop"), s)) for s in row] for row in known], pa.list_(_SPAN)),
                pa.array(
                    [[dict(zip(("start", "stop", "length", "step"), s)) for s in row] for row in candidates], pa.list_(_CANDIDATE)
                ),
            ],
            ["id", "known", "candidates"],
        )


def _least_steps(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """By length class, the commonest p-value step that still counts as a find
    (Benjamini-Hochberg over the whole table)."""
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy("c.length", "c.step").count().collect()
    totals: dict[int, int] = {}
    for row in counts:
        totals[row["length"]] = totals.get(row["length"], 0) + row["count"]
    least, found = {}, dict.fromkeys(totals, 0)
    for row in sorted(counts, key=lambda r: -r["step"]):
        length = row["length"]
        found[length] += row["count"]
        if 10 ** (-row["step"] / 4) <= false_share * found[length] / totals[length]:
            least[length] = row["step"]
    return least


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``known`` and ``spans``, arrays
    of ``(start, kind, stop)`` in code points, end exclusive, by start and kind
    (an index into ``KINDS``). ``known`` has what the patterns find, ``spans``
    also what the tests add outside it. A null text has no spans. Repeated rows
    stay repeated."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    span = "array<struct<start:bigint,kind:int,stop:bigint>>"
    candidate = "array<struct<start:bigint,stop:bigint,length:int,step:int>>"
    scanned = reliable_checkpoint(rows.mapInArrow(_scan, f"id {id_type}, known {span}, candidates {candidate}"))
    least = _least_steps(scanned, false_share)

    def significant(c: Column) -> Column:
        found = F.lit(False)
        for length, step in sorted(least.items()):
            found = found | ((c["length"] == length) & (c["step"] >= step))
        return found

    added = F.transform(
        F.filter("candidates", significant),
        lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["stop"].alias("stop")),
    )
    return scanned.select(F.col("id").alias(id_col), "known", F.array_sort(F.concat("known", added)).alias("spans"))


def listed(spans: str) -> Column:
    """A span column as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )
