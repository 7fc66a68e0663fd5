"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. Documents with equal sets collapse to
one representative first. Each of ``TREES`` independent trees then branches the
representatives by the smallest hashed token of their sets (one hash function
per tree and level): documents under one node chose the same tokens all the way
down. A node of at most ``SMALL_NODE`` documents is compared exhaustively on
one-byte sketches; a larger one branches again. Two sets of similarity 0.8 stay
together at a level with probability 0.8, so even three levels deep sixteen
trees miss fewer than one pair in ten thousand.

The trees only propose groups. Every link is confirmed on the full shingle
sets, inside each proposed group, and groups follow the confirmed links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import mix, shingle_sets, text_slices, whole_runs
from barlake.llm.components import connected_components
from barlake.sources.workspace import reliable_checkpoint

TREES = 16
LEVELS = 4
SMALL_NODE = 24
# Documents of a proposed group that one task compares; a larger group is
# compared in several blocks.
BLOCK = 2000
# Documents every block of a large group shares.
PIVOTS = 50

_FACTORS = mix(np.arange(1, TREES * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)


def _sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch.column("body")):
                sets = shingle_sets(texts, width)
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                tokens = np.concatenate([*sets, np.zeros(0, np.uint64)])
                starts = (np.cumsum(sizes) - sizes)[filled]
                least = np.zeros((len(sets), TREES * LEVELS), np.uint64)
                keys = np.zeros((2, len(sets)), np.uint64)
                if len(filled):
                    for i, factor in enumerate(_FACTORS):
                        least[filled, i] = np.minimum.reduceat(tokens * factor, starts)
                    keys[0, filled] = np.add.reduceat(tokens, starts)
                    keys[1, filled] = np.add.reduceat(mix(tokens), starts)
                least = mix(least)
                paths = least.reshape(len(sets), TREES, LEVELS).copy()
                paths[:, :, 0] += np.arange(TREES, dtype=np.uint64)
                for level in range(1, LEVELS):
                    paths[:, :, level] = mix(paths[:, :, level] + paths[:, :, level - 1] * np.uint64(3))
                each = np.arange(len(sets) + 1, dtype=np.int32) * (TREES * LEVELS)
                sketches = np.ascontiguousarray((least & np.uint64(255)).astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[rows],
                        batch.column("text")[rows],
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(each), pa.array(paths.reshape(-1).view(np.int64))),
                        pa.Array.from_buffers(pa.binary(), len(sets), [None, pa.py_buffer(each), pa.py_buffer(sketches)]),
                    ],
                    ["id", "text", "shingles", "set_a", "set_b", "paths", "sketch"],
                )

    return sketch


class _Forest:
    """Union-find over row numbers."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def _matcher(least_equal: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare all documents of each node; emit links that connect those whose
    sketches agree in at least ``least_equal`` places."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "node"):
            node, ids = table["node"].to_numpy(), table["id"].to_numpy()
            column = table["sketch"].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
            sketch = np.frombuffer(column.buffers()[2], np.uint8)[begin:][: len(ids) * TREES * LEVELS].reshape(len(ids), -1)
            forest, links = _Forest(len(ids)), []
            for step in range(1, len(ids)):
                at = np.flatnonzero(node[:-step] == node[step:])
                if not len(at):
                    break
                at = at[np.count_nonzero(sketch[at] == sketch[at + step], axis=1) >= least_equal]
                links += [(i, i + step) for i in at.tolist() if forest.join(i, i + step)]
            if links:
                i, j = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

    return match


def _proposed_links(sets: DataFrame, least_equal: int) -> DataFrame:
    """Links ``(a, b)`` between representatives that some tree kept together."""
    deeper = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("paths", t * LEVELS + 1, LEVELS))
    level = sets.select("id", F.explode(deeper).alias("path"))
    small, large = [], None
    for depth in range(1, LEVELS + 1):
        rows = level.select("id", "path", F.element_at("path", depth).alias("node"))
        sizes = rows.groupBy("node").agg(F.count("id").alias("n"), F.min("id").alias("first")).where("n > 1")
        rows = reliable_checkpoint(rows.join(sizes, "node"))
        small.append(rows.where(F.col("n") <= SMALL_NODE).select("node", "id"))
        large = rows.where(F.col("n") > SMALL_NODE)
        if large.isEmpty():
            break
        level = large.select("id", "path")
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.unionByName(more)
    links = (
        nodes.join(sets.select("id", "sketch"), "id")
        .select("node", "id", "sketch")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_matcher(least_equal), "a bigint, b bigint")
    )
    # Under a node that is still large at the last level, all chose the same
    # tokens: propose them as one group.
    return links.unionByName(large.select(F.col("id").alias("a"), F.col("first").alias("b")))


def _linker(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Connect the documents of each block whose full sets are similar enough.

    Grows one group at a time: the intersections of one member with all
    documents not yet reached are counted in one pass over their shingles."""

    def grow(sets: list[np.ndarray]) -> list[int]:
        root = [-1] * len(sets)
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(tokens.max() + 1, np.int32)
        rest = np.arange(len(sets))
        rest_tokens = tokens
        while len(rest):
            first, reached = int(rest[0]), [int(rest[0])]
            root[first] = first
            keep = np.ones(len(rest), bool)
            keep[0] = False
            while reached:
                if not keep.all():
                    rest_tokens = rest_tokens[np.repeat(keep, sizes[rest])]
                    rest = rest[keep]
                if not len(rest):
                    break
                i = reached.pop()
                own = tokens[starts[i] : starts[i] + sizes[i]]
                marked[own] = 1
                at = np.cumsum(sizes[rest]) - sizes[rest]
                both = np.add.reduceat(marked[rest_tokens], at)
                marked[own] = 0
                hit = 100 * both >= percent * (sizes[rest] + sizes[i] - both)
                for j in rest[hit].tolist():
                    root[j] = first
                    reached.append(j)
                keep = ~hit
        return root

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "block"):
            ids, block = table["id"].to_numpy(), table["block"].to_numpy()
            sets = [s for _, texts in text_slices(table["body"]) for s in shingle_sets(texts, width)]
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(ids)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                root = np.array(grow(sets[low:high])) + low
                yield pa.RecordBatch.from_arrays([pa.array(ids[low:high]), pa.array(ids[root])], ["a", "b"])

    return link


def _confirmed_links(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect exactly the documents of each proposed group that
    full sets connect. ``groups``: ``(id, component)``.

    A group within ``BLOCK`` documents is one block. A larger one is cut into
    blocks that share its first documents; whatever those blocks leave outside
    the group's largest part is then compared with every block."""

    def compare(blocks: DataFrame) -> DataFrame:
        rows = blocks.join(texts, "id").select("block", "id", "body")
        rows = rows.repartition("block").sortWithinPartitions("block")
        return rows.mapInArrow(_linker(width, percent), "a bigint, b bigint")

    sizes = groups.groupBy("component").agg(F.count("id").alias("n"))
    groups = groups.join(sizes, "component")
    parts = F.ceil(F.col("n") / (BLOCK // 2)).cast("int")
    small = groups.where(F.col("n") <= BLOCK).select("id", F.xxhash64("component").alias("block"))
    large = groups.where(F.col("n") > BLOCK).withColumn("parts", parts)
    if large.isEmpty():
        return compare(small)
    large = reliable_checkpoint(large.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")))
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("n") / PIVOTS)) == 0
    shared = large.where(pivot).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("component", "part").alias("block")
    blocks = large.select("id", block).unionByName(shared.select("id", block)).distinct()
    links = reliable_checkpoint(compare(small.unionByName(blocks)))
    found = connected_components(links).withColumnRenamed("component", "found")
    large = large.join(found, "id", "left").withColumn("found", F.coalesce("found", "id"))
    counts = large.groupBy("component", "found").agg(F.count("id").alias("members"))
    main = counts.groupBy("component").agg(F.max_by("found", F.struct("members", "found")).alias("main"))
    outside = reliable_checkpoint(large.join(main, "component").where("found <> main").select("component", "id", "parts"))
    if outside.isEmpty():
        return links
    # Every outside document meets every part; many of them are dealt out so
    # that a block stays within its size.
    lots = outside.groupBy("component").agg(F.ceil(F.count("id") / (BLOCK // 2)).cast("int").alias("lots"))
    lot = F.pmod(F.xxhash64("id", F.lit(2)), "lots").cast("int")
    few = outside.join(lots, "component").select(
        "component", "id", lot.alias("lot"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    many = large.join(lots, "component").select(
        "component", "id", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), "part"
    )
    met = few.unionByName(many).select("id", F.xxhash64("component", "lot", "part").alias("block")).distinct()
    return links.unionByName(compare(met))


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``(id, text, shingles, component, keeper)`` per row: a hash of its text, the
    smallest id of its component, and the text hash of the row that stands for the
    component under that id."""
    body = F.col(text_col)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(body).alias("text"), body.alias("body"))
    schema = "id bigint, text bigint, shingles bigint, set_a bigint, set_b bigint, paths array<bigint>, sketch binary"
    sketched = reliable_checkpoint(texts.select("id", "text", "body").mapInArrow(_sketcher(width), schema))
    # One row stands for all with an equal set. Ids may repeat, so each gets a key.
    same, row = ["shingles", "set_a", "set_b"], ["id", "text"]
    firsts = sketched.where("shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min(F.struct(*row)).alias("first"))
    firsts = reliable_checkpoint(firsts.select(*same, "first.*", F.monotonically_increasing_id().alias("key")))
    keys = firsts.select(*row, F.col("key"))
    sets = sketched.drop(*same).join(keys, row).drop(*row).withColumnRenamed("key", "id").dropDuplicates(["id"])
    # Four deviations below the expected agreement of two sets that just qualify.
    places, share = TREES * LEVELS, percent / 100
    least_equal = int(places * share - 4 * (places * share * (1 - share)) ** 0.5)
    proposed = connected_components(_proposed_links(sets, least_equal))
    unique = texts.join(keys, row).select(F.col("key").alias("id"), "body").dropDuplicates(["id"])
    groups = connected_components(_confirmed_links(unique, reliable_checkpoint(proposed), width, percent))
    labels = firsts.join(groups.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    labels = reliable_checkpoint(labels)
    heads = labels.groupBy("component").agg(F.min(F.struct(*row)).alias("head"))
    labels = labels.join(heads, "component").select(*same, F.col("head.id").alias("component"), F.col("head.text").alias("keeper"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketched.select(*row, *same).join(labels, same, "left").select(*row, "shingles", component.alias("component"), "keeper")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row ``(id_col, n_shingles, component_id, kept)`` per row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` per cent of their union; ``component_id`` is the smallest
    id reachable over links. Equal texts share a component. A null text or one
    without words has no shingles and no links. Repeated rows stay repeated, and
    rows of one id with different texts each have their own text's component.
    A row with a null id keeps a row, with a null ``component_id``, and takes
    no part. An empty table gives no rows; other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, width, percent).select(
        F.col("id").alias(id_col),
        F.col("shingles").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(False)).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group does. A document
    is an id with a text: its repeated rows all stay, and another text under the same
    id is judged for itself. Rows with a null id or without words stay too. An empty
    table stays empty."""
    groups = _grouped(docs, id_col, text_col, width, percent)
    dropped = groups.where("keeper IS NOT NULL AND (id <> component OR text <> keeper)").where("id IS NOT NULL")
    dropped = dropped.select(F.col("id").alias("_id"), F.col("text").alias("_text")).distinct()
    same = (docs[id_col].cast("bigint") == dropped["_id"]) & (F.xxhash64(docs[text_col]) == dropped["_text"])
    return docs.join(dropped, same, "left_anti")
