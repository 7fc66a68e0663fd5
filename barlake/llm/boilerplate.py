"""Boilerplate lines of web pages by their frequency within a site.

Menus, notices and footers repeat on the pages of one host. For each host, the
pages that contain a line are divided by all pages of the host, and lines above
a boilerplate ratio are dropped from its pages. Text that many sites quote is
left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The share of a host's pages above which a line is boilerplate, and the pages
#: it must be on at least, so that a host of one or two pages keeps its text.
#: Large hosts rotate their footers and notices, each on a few pages in a hundred.
RATIO = 0.01
LEAST_PAGES = 3

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
_BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|header|footer|title|body|html|pre|blockquote)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible lines of a page, one per block of text, without blank ones."""
    text = F.regexp_replace(F.regexp_replace(html, _UNSEEN, "\n"), _BREAKS, "\n")
    lines = F.split(F.regexp_replace(text, r"<[^>]*>", ""), r"[ \t\r]*\n[ \t\r\n]*")
    return F.filter(lines, lambda line: F.length(F.trim(line)) > 0)


def drop_boilerplate(
    pages: DataFrame,
    lines: Column,
    id_col: str = "page_id",
    url_col: str = "url",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``text`` (its other lines,
    joined by line ends), ``n_lines`` and ``n_dropped``.

    ``lines`` gives a page's lines as an array; null means none. Pages whose
    address is null or names no host count as one host. Repeated rows count, and
    are returned, as often as they occur. An empty table gives no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    # The one-row generator keeps the lines from being taken anew for every use.
    found = F.explode(F.array(F.coalesce(lines, F.array().cast("array<string>"))))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), found.alias("lines"))
    # Two 64-bit hashes stand for a line.
    names = F.transform("lines", lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")))
    named = rows.select("id", "host", F.explode(F.array_distinct(names)).alias("line"))
    counts = named.groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line")).where(F.col("with_line") >= least_pages)
    totals = pages.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("all_pages"))
    common = counts.join(totals, "host").where(F.col("with_line") > ratio * F.col("all_pages"))
    # At most (lines of a page / ratio) lines of a host are above the ratio.
    dropped = common.groupBy("host").agg(F.collect_set("line").alias("dropped"))
    # Plain numbers are searched many times faster than pairs of them.
    dropped = dropped.select("host", F.col("dropped.a").alias("a"), F.col("dropped.b").alias("b"))
    kept = F.filter("lines", lambda line: ~(F.array_contains("a", F.xxhash64(line)) & F.array_contains("b", F.xxhash64(F.lit(1), line))))
    kept = F.when(F.col("a").isNull(), F.col("lines")).otherwise(kept)
    return rows.join(dropped, "host", "left").select("id", "lines", F.explode(F.array(kept)).alias("kept")).select(
        F.col("id").alias(id_col),
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
    )
