"""Joins that stay balanced when one key holds a large share of the rows.

A popular symbol can carry a third of all dashboard requests. Joined on
Symbol, all of them would meet that symbol's bars in one task. ``salted_join``
counts the rows per key on the many side (an aggregation with map-side
combine), gives every key above ``rows_per_task`` several salts, spreads that
key's rows over the salts and copies the few side's rows of that key once per
salt. Keys below the threshold keep a single salt, so an unskewed join costs
one small aggregation more than a plain join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key one task should take at most.
ROWS_PER_TASK = 1_000_000
# Column that numbers the copies of the few side's rows of a key.
SALT = "_salt"


def hot_keys(many: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows in ``many`` and their salt
    count. At most ``rows(many) / rows_per_task`` keys qualify."""
    counts = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > rows_per_task).select(
        *keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: list[str],
    spread_by: list[str],
    condition: Column | None = None,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``many`` joined to ``few`` on equal ``keys`` (and ``condition``, written
    with ``many[...]``/``few[...]`` references), hot keys spread over several
    tasks. ``spread_by`` are columns of ``many`` that tell its rows apart (a
    request id); ``how`` is ``"inner"`` or ``"left"``. Output: the columns of
    ``many``, then those of ``few`` that are not keys.

    ``derive`` computes what is joined from the copied rows of ``few``. It must keep
    the keys and ``SALT``. Windows partitioned by both use the shuffle that the join
    needs anyway.

    Key columns must not be NULL on the ``few`` side; NULL keys of ``many``
    never match, as in a plain equi-join.
    """
    # At most one key in ``rows_per_task`` rows: small enough to send to every task,
    # which spares both sides a shuffle of their own.
    hot = F.broadcast(hot_keys(many, keys, rows_per_task))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    m = many.join(hot, keys, "left").withColumn(
        SALT, F.pmod(F.xxhash64(*spread_by), salts.cast("long")).cast("int")
    ).drop("_salts")
    f = few.join(hot, keys, "left").withColumn(SALT, F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    if derive is not None:
        f = derive(f)
    on = [m[k] == f[k] for k in [*keys, SALT]]
    if condition is not None:
        on.append(condition)
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = m.join(f, cond, how)
    return joined.select(*[m[c] for c in many.columns], *[f[c] for c in f.columns if c not in (*keys, SALT)])
