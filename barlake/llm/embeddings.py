"""Near-duplicate embeddings by product quantisation.

Equal vectors collapse to one row first. A coarse quantiser gives every vector
its home list, and a product quantiser codes what is left of it in a few bytes.
A vector is also sent, as a guest, to every later list whose border it is close
to, so that a pair meets in one list only. There each vector looks up its
distances to the coded members in small tables. A code tells how far it lies from
its vector, so the lookup rules out no pair that is close enough; what it lets
through is compared exactly in double precision.

Only the borders can hide a pair. ``BORDER`` sets how many: with 1.5, about one
pair in a hundred of a cosine spread evenly over 0.9 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import whole_runs
from barlake.llm.components import connected_components
from barlake.operators.skew import salted_join
from barlake.sources.workspace import reliable_checkpoint

# Vectors the quantisers learn from, at most about this many.
SAMPLE = 20_000
# Distinct vectors for each coarse list, until the sample can teach no more lists.
PER_LIST = 4_000
MOST_LISTS = 1_000
# Components under one byte of code.
PART = 8
# Guests come from within this many standard deviations of a near copy's offset
# across the border.
BORDER = 1.5
# Vectors of one list that one task compares with as many others.
BLOCK = 8_000
QUERIES_AT_ONCE = 256


class Quantiser(NamedTuple):
    #: Coarse centroids, one row per list.
    centroids: np.ndarray
    #: Codewords for what is left, by part, code and component.
    words: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1, as rows of doubles padded with zeros."""
    lengths = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _centres(points: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Up to ``number`` centres of the points, by Lloyd's algorithm."""
    centres = points[np.random.default_rng(11).permutation(len(points))[:number]]
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _parts(points: np.ndarray) -> np.ndarray:
    """Rows cut into parts of ``PART`` components: part, row, component."""
    short = -points.shape[1] % PART
    return np.pad(points, ((0, 0), (0, short))).reshape(len(points), -1, PART).transpose(1, 0, 2)


def train(units: np.ndarray, lists: int) -> Quantiser:
    centroids = _centres(units, lists)
    left = units - centroids[_nearest(units, centroids)]
    words = np.stack([_centres(part, 256) for part in _parts(left)])
    return Quantiser(centroids.astype(np.float32), words.astype(np.float32))


def _placer(quantiser: Quantiser, width: int, radius: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    centroids, words = quantiser
    apart = np.sqrt(np.maximum(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2), 1e-12))
    border = radius * min(1.0, BORDER / width**0.5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 4096):
                batch = whole.slice(low, 4096)
                units = _matrix(batch.column("vector"), width).astype(np.float32)
                away = (centroids * centroids).sum(axis=1) - 2 * units @ centroids.T
                home = away.argmin(axis=1)
                near = (away - away.min(axis=1, keepdims=True)) / (2 * apart[home]) <= border
                near &= np.arange(len(centroids)) >= home[:, None]
                near[np.arange(len(home)), home] = True
                left = _parts(units - centroids[home])
                codes = np.stack([_nearest(part, w) for part, w in zip(left, words)], axis=1).astype(np.uint8)
                coded = np.stack([w[c] for w, c in zip(words, codes.T)])
                error = np.sqrt(((left - coded) ** 2).sum(axis=(0, 2)))
                row, place = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(place.astype(np.int32)),
                        pa.array(home[row] == place),
                        *(batch.column(c).take(pa.array(row)) for c in ("id", "copies", "vector")),
                        pa.array([c.tobytes() for c in codes], pa.binary()).take(pa.array(row)),
                        pa.array(error[row].astype(np.float32)),
                    ],
                    ["list", "home", "id", "copies", "vector", "code", "error"],
                )

    return place


class _Members(NamedTuple):
    home: np.ndarray
    #: 0 where a part of a list meets itself; else 1 or 2, the part a vector is from.
    side: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    code: np.ndarray
    error: np.ndarray


def _links(m: _Members, centroid: np.ndarray, words: np.ndarray, radius: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member, how many vectors it links to, and a member it is connected
    with that all its connections share."""
    n = len(m.home)
    linked, label = np.zeros(n, np.int64), np.arange(n)
    stored = np.flatnonzero(m.home)
    code, reach = m.code[stored], (radius + m.error[stored] + 1e-4) ** 2
    for low in range(0, n, QUERIES_AT_ONCE):
        asks = np.arange(low, min(n, low + QUERIES_AT_ONCE))
        away = np.zeros((len(stored), len(asks)), np.float32)
        for part, own, column in zip(_parts((m.units[asks] - centroid).astype(np.float32)), words, code.T):
            table = (own * own).sum(axis=1)[:, None] - 2 * own @ part.T + (part * part).sum(axis=1)
            away += table[column]
        close = (away <= reach[:, None]).T
        # A pair of two members is met from its first one.
        close &= ~m.home[asks][:, None] | (asks[:, None] < stored)
        if m.side[0]:
            close &= m.side[asks][:, None] != m.side[stored]
        rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(rows):
            continue
        a, b = asks[rows], stored[columns]
        hit = close[np.ix_(rows, columns)] & (m.units[a] @ m.units[b].T >= least)
        counted = hit.astype(np.float64)
        linked[a] += (counted @ m.copies[b]).astype(np.int64)
        linked[b] += (m.copies[a] @ counted).astype(np.int64)
        for i, to in zip(a, hit):
            joined = np.unique(label[np.append(b[to], i)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return linked, label


def _matcher(quantiser: Quantiser, width: int, radius: float, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block"):
            block = table["block"].to_numpy()
            cuts = np.flatnonzero(np.diff(block, prepend=block[0] - 1, append=block[-1] + 1))
            for low, high in zip(cuts[:-1], cuts[1:]):
                rows = table.slice(low, high - low).combine_chunks()
                members = _Members(
                    *(rows[c].to_numpy() for c in ("home", "side", "copies")),
                    _matrix(rows["vector"].combine_chunks(), width),
                    np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1),
                    rows["error"].to_numpy(),
                )
                linked, label = _links(members, quantiser.centroids[rows["list"][0].as_py()], quantiser.words, radius, least)
                some, ids = np.flatnonzero(linked), rows["id"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(linked[some])], ["a", "b", "linked"]
                )

    return match


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Members and guests of each list in blocks of at most two parts of about
    ``BLOCK``; any two parts of a list meet in one block."""
    # Only vectors of one length can meet.
    placed = placed.withColumn("length", F.size("vector"))
    sizes = placed.groupBy("list", "length").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("parts"))
    rows = placed.join(sizes, ["list", "length"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    side = F.when(low == high, 0).when(F.col("part") == low, 1).otherwise(2)
    block = F.xxhash64("list", "length", low, high)
    return rows.select(block.alias("block"), side.alias("side"), *placed.drop("length").columns)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """One row ``(id_col, n_links, component_id, kept)`` per row of ``rows``.

    Vectors whose cosine is at least ``cosine`` are linked. ``n_links`` counts a
    vector's links, equal vectors included; ``component_id`` is the smallest id
    reachable over links. A vector that is null, empty, zero or has a null or
    infinite component or a NaN has no links, nor have vectors of different
    lengths with each other. Repeated rows count as vectors of their own. A row
    with a null id takes no part and has a null ``component_id``. An empty table
    gives no rows; other columns are ignored.
    """
    vector = F.transform(vector_col, lambda x: x + F.lit(0.0).cast("float"))  # no negative zeros
    usable = F.when(F.col(id_col).isNotNull() & _usable(vector), vector)
    every = rows.select(F.col(id_col).cast("bigint").alias("id"), usable.alias("vector"))
    key = [F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b")]
    distinct = every.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    distinct = reliable_checkpoint(distinct)
    n, width = distinct.agg(F.count("id"), F.max(F.size("vector"))).first()
    classes = distinct.select("id", "copies", *key)
    if n > 1:
        sample = distinct.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n)) < SAMPLE).select("vector").toArrow()
        lists = min(MOST_LISTS, -(-n // PER_LIST))
        quantiser = train(_matrix(sample["vector"].combine_chunks(), width), lists)
        radius = (2 - 2 * cosine) ** 0.5
        schema = f"list int, home boolean, id bigint, copies bigint, vector {distinct.schema['vector'].dataType.simpleString()}, code binary, error float"
        placed = distinct.mapInArrow(_placer(quantiser, width, radius), schema)
        blocks = _in_blocks(placed).repartition("block").sortWithinPartitions("block", "side")
        found = reliable_checkpoint(blocks.mapInArrow(_matcher(quantiser, width, radius, cosine), "a bigint, b bigint, linked bigint"))
    else:
        found = rows.sparkSession.createDataFrame([], "a bigint, b bigint, linked bigint")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    classes = classes.join(links, "id", "left").join(connected_components(found), "id", "left")
    classes = classes.select(
        "key_a", "key_b", F.coalesce("component", "id").alias("component"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("linked")
    )
    keyed = every.select("id", *[F.when(F.col("vector").isNotNull(), k).alias(name) for k, name in zip(key, ("key_a", "key_b"))])
    component = F.coalesce("component", "id")
    return salted_join(keyed, classes, ["key_a", "key_b"], ["id"], how="left").select(
        F.col("id").alias(id_col),
        F.coalesce("linked", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )
