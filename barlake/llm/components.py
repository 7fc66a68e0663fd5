"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.workspace import reliable_checkpoint

LINKS_PER_TASK = 200_000
# Links that one task connects by itself, in some 100 MB.
LINKS_IN_ONE_TASK = 1_000_000


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links in one task."""
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    a, b = map(np.concatenate, zip(*parts))
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label, before = at[: len(a)], at[len(a) :], np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        # The smaller label goes to both ends and to what they were labelled with.
        for end in (a, b, before[a], before[b]):
            np.minimum.at(label, end, least)
        label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], ["id", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id on a link ``(a, b)``; the component is
    its smallest id.

    Up to ``LINKS_IN_ONE_TASK`` links are connected in one task. More take two
    alternating steps until nothing changes: link each id's larger neighbours to
    its smallest one, then its smaller neighbours to the smallest. Every step is an aggregation with map-side combine and an
    equi-join, and the links are kept in the shared checkpoint folder, so a
    lost executor costs one step. Links with a null end and links of an id to
    itself count for nothing.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = reliable_checkpoint(links), None
    while True:
        mark = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] <= LINKS_IN_ONE_TASK:
            return links.select("a", "b").coalesce(1).mapInArrow(_connect, "id bigint, component bigint")
        if mark == before or not mark[0]:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = mark
        # Few links need few tasks, and leave few files behind.
        tasks = 1 + mark[0] // LINKS_PER_TASK
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        inner = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = inner.unionByName(smallest.select("a", F.col("m").alias("b"))).coalesce(tasks)
        links = reliable_checkpoint(links.distinct().coalesce(tasks))
