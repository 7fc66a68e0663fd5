"""Listed symbols that a user may have meant by one that is unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.symbols import typed_symbol
from barlake.operators.serving import unique_requests

MOST_EDITS = 2
SUGGESTIONS = 3


def shortened(text: Column, most_edits: int) -> Column:
    """``text`` and every text left of it after deleting up to ``most_edits``
    characters.

    Two texts within that many edits of each other share at least one of these."""

    def without_one(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = last = F.array(text)
    for _ in range(most_edits):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        found = F.array_union(found, last)
    return found


def symbol_suggestions(requests: DataFrame, symbols: DataFrame, most_edits: int = MOST_EDITS, suggestions: int = SUGGESTIONS) -> DataFrame:
    """For each requested symbol that ``symbols`` (column Symbol) does not have, up to
    ``suggestions`` of those within ``most_edits`` inserted, deleted or replaced
    characters, the closest first and equally close ones in byte order.

    Unknown and known symbols meet in an equality join on their shortened spellings,
    never all with all. Texts too long to be near any symbol are left out before, so
    no long text is shortened. Columns: Typed, requests, rank, Symbol, edits."""
    known = symbols.select("Symbol").where(F.col("Symbol").isNotNull()).distinct()
    typed = unique_requests(requests, ("symbol",)).select(typed_symbol("symbol").alias("Typed"))
    typed = typed.where(F.col("Typed").isNotNull()).groupBy("Typed").agg(F.count(F.lit(1)).alias("requests"))
    unknown = typed.join(known.withColumnRenamed("Symbol", "Typed"), "Typed", "left_anti")
    longest = known.agg(F.max(F.length("Symbol"))).first()[0] or 0
    unknown = unknown.where(F.length("Typed") <= longest + most_edits)
    meeting = unknown.withColumn("_short", F.explode(shortened(F.col("Typed"), most_edits)))
    found = meeting.join(known.withColumn("_short", F.explode(shortened(F.col("Symbol"), most_edits))), "_short")
    found = found.select("Typed", "requests", "Symbol", F.levenshtein("Typed", "Symbol").alias("edits")).where(F.col("edits") <= most_edits).distinct()
    rank = F.row_number().over(Window.partitionBy("Typed").orderBy("edits", "Symbol"))
    return found.withColumn("rank", rank).where(F.col("rank") <= suggestions).select("Typed", "requests", "rank", "Symbol", "edits")
