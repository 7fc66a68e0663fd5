"""Mix sources to target weights by fitting token budgets exactly.

Documents are counted by source and exact length. A source whose target exceeds
its size is taken whole once or twice; what is left of its target is a budget
to fill with documents taken once more. Each length first gives its
proportional share, so that the mix keeps the source's lengths. A subset sum
over the lengths that remain, a bounded knapsack, then fits the rest of the
budget to the token. Which documents of a length are taken is decided by a seeded
hash of their ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.ranks import position_in_group
from barlake.sources.workspace import reliable_checkpoint

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: The mix as a share of all tokens, and the most a source may be repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
# Tokens of a budget that are searched for an exact fit, one bit each for every step.
SEARCHED = 1 << 18


def source_targets(sizes: dict[str | None, int], weights: Iterable[int] = WEIGHTS, share: float = MIX_SHARE) -> dict[str | None, float]:
    """Tokens each source should give. A source stops at ``MOST_REPEATS`` times
    its size; the excess goes to the others by weight until none is above."""
    weights = list(weights)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    open_names = names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] > MOST_REPEATS * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_names}
        targets |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in targets]
    return targets


def _closest_sum(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each length sum up to ``budget``, or as close below it as
    any choice does. Bit ``s`` of ``reach`` says that some choice among the lengths
    seen so far sums up to ``s``; short lengths come first, as they soon reach all."""
    mask, reach, steps, taken = (1 << (budget + 1)) - 1, 1, [], dict.fromkeys(counts, 0)
    for size in sorted(counts):
        n, lot = min(counts[size], budget // size), 1
        while n and not reach >> budget & 1:
            lot = min(lot, n)
            wider = reach | reach << size * lot & mask
            if wider != reach:
                steps.append((size, lot, reach))
            reach, n, lot = wider, n - lot, 2 * lot
    at = reach.bit_length() - 1
    for size, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[size] += lot
            at -= size * lot
    return taken


def fill_budget(budget: int, counts: dict[int, int]) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum up
    to ``budget``. ``counts``: documents by length.

    Where each length's proportional share leaves no exact fit, shares are given back
    until ``SEARCHED`` tokens are open. A budget within ``SEARCHED`` is thus met
    whenever any choice meets it, and else missed by as little as possible."""
    total = sum(size * n for size, n in counts.items())
    sizes = sorted(filter(None, counts), reverse=True)
    usual = next((s for s in sizes if s <= SEARCHED // 8), 0)
    best, least = {}, budget + 1
    for longest, room, shared in ((usual, 4 * usual, budget), (SEARCHED, SEARCHED, max(0, budget - SEARCHED))):
        taken = {size: n * shared // total if total else 0 for size, n in counts.items()}
        left = budget - sum(size * n for size, n in taken.items())
        # Whole documents fill the budget down to what the search is for.
        for size in sizes:
            n = min(counts[size] - taken[size], max(0, left - (room if size <= longest else 0)) // size)
            taken[size], left = taken[size] + n, left - n * size
        spare = {s: counts[s] - taken[s] for s in sizes if s <= min(longest, left) and counts[s] > taken[s]}
        for size, n in _closest_sum(left, spare).items():
            taken[size], left = taken[size] + n, left - n * size
        if left < least:
            best, least = taken, left
        if not left:
            break
    return best


def _fit(targets: dict[str, float]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        """One source's lengths; their number depends on its longest text, not
        on how many documents it has."""
        counts = dict(zip(rows["size"].tolist(), rows["n"].tolist()))
        total = sum(size * n for size, n in counts.items())
        budget = round(targets[rows["source"].iloc[0]])
        passes, rest = divmod(budget, total) if total else (0, 0)
        more = fill_budget(rest, counts)
        return rows.assign(passes=passes, more=[more.get(s, 0) for s in rows["size"]])

    return fit


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Iterable[int] = WEIGHTS,
    share: float = MIX_SHARE,
    row_col: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``size``, ``source_size``,
    ``target`` and ``copies``, how often (0 to ``MOST_REPEATS``) the mix takes
    the document. ``row_col``, a column that tells the rows apart where ids may
    not, is returned as ``row``.

    ``size`` gives a document's tokens; null counts as 0. Documents without a
    source are a source of their own, last in order. Documents of size 0 come
    with every whole pass of their source only. Repeated rows count as often as
    they occur. An empty table gives no rows. The driver holds one total per
    source.
    """
    source = F.when(F.col(source_col).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(source_col)))
    row = [] if row_col is None else [F.col(row_col).alias("row")]
    sized = reliable_checkpoint(
        docs.select(F.col(id_col).alias("id"), source.alias("source"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), *row)
    )
    sizes = {r["source"]: int(r["total"]) for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = source_targets({None if s == "-" else s[1:]: n for s, n in sizes.items()}, weights, share)
    targets = {"-" if s is None else "+" + s: t for s, t in targets.items()}
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    plan = lengths.groupBy("source").applyInPandas(_fit(targets), "source string, size bigint, n bigint, passes bigint, more bigint")
    totals = docs.sparkSession.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()], "source string, source_size bigint, target double")
    chosen = sized.join(reliable_checkpoint(plan.join(totals, "source")), ["source", "size"])
    order = F.xxhash64("id", F.lit(SEED))
    placed = position_in_group(chosen, ["source", "size"], order, "place")
    copies = F.col("passes") + F.when(F.col("place") < F.col("more"), 1).otherwise(0)
    kept = ["row"] if row else []
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"), *kept)


def take_mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it. Rows with
    a null or repeated id are taken each for itself."""
    # Row numbers could differ if they were made anew for each use.
    rows = reliable_checkpoint(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            size.alias("size"),
            F.struct("*").alias("doc"),
        )
    )
    mix = mix_sources(rows, F.col("size"), "id", "source", row_col="row")
    copies = mix.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
    return rows.select("row", "doc").join(copies, "row").select("doc.*")
