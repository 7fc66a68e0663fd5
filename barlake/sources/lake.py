"""Silver and gold storage.

Silver is Parquet partitioned by ``Symbol``, each symbol's rows sorted by
date. The symbol comes back from the folder name, so reads declare the schema
and it stays a string. Writes cluster rows by symbol with a rebalance, which
lets adaptive execution split a symbol that holds an outsized share of rows
instead of sending it all to one task.

Gold tables are rebuilt in full (overwrite), except the summary's incremental
refresh, which stores the summary in hash buckets of the symbol and rewrites
only the buckets of the symbols that changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.bronze import same_location
from barlake.sources.tables import SILVER_COLUMNS, SILVER_SCHEMA
from barlake.sources.workspace import reliable_checkpoint

SUMMARY_BUCKETS = 64
_SWITCHES = "number bigint, tables string, run_date date, token string"


LAYOUTS = ("by_symbol", "clustered")


def write_silver(bars: DataFrame, path: str, layout: str = "by_symbol") -> str:
    """Replace the silver table at ``path``: nothing of an earlier table
    survives, and symbols absent from ``bars`` disappear.

    ``by_symbol`` writes one folder per symbol. ``clustered`` writes no
    folders: rows are range-partitioned on (Symbol, Date) and sorted, so a
    whole market lands in a few large files whose Parquet statistics still
    let a symbol lookup skip the rest, and an outsized symbol spans several
    files instead of one task.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    rows = bars.select(*SILVER_COLUMNS)
    if layout == "clustered":
        rows.repartitionByRange("Symbol", "Date").sortWithinPartitions("Symbol", "Date").write.mode(
            "overwrite"
        ).parquet(path)
        return path
    (
        rows.hint("rebalance", "Symbol")
        .sortWithinPartitions("Symbol", "Date")
        .write.mode("overwrite")
        .partitionBy("Symbol")
        .parquet(path)
    )
    return path


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver table at ``path`` in either layout; every partition folder
    on disk is seen, and the symbol is read as text."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def replace_symbols(bars: DataFrame, path: str) -> str:
    """Rewrite only the symbol partitions present in ``bars``; all other
    symbols' files are left as they are."""
    (
        bars.select(*SILVER_COLUMNS)
        .hint("rebalance", "Symbol")
        .sortWithinPartitions("Symbol", "Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Symbol")
        .parquet(path)
    )
    return path


def clear_symbols(spark: SparkSession, symbols: list[str], path: str) -> None:
    """Leave the given symbols' partitions without rows; all other symbols'
    files stay as they are. The partitions must exist."""
    empty = spark.createDataFrame([], SILVER_SCHEMA).drop("Symbol")
    for symbol in symbols:
        empty.write.mode("overwrite").parquet(f"{path}/Symbol={partition_text(symbol)}")


# What partition folder names escape, beside control characters.
_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def partition_text(value: str) -> str:
    """``value`` as it stands in the name of a partition folder."""
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED or c < " " else c for c in value)


def register_silver_table(spark: SparkSession, path: str, name: str = "silver_ohlcv") -> DataFrame:
    """Register the silver files at ``path`` as table ``name`` in place (no
    copy), partitioned by Symbol, and discover every partition folder."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (Symbol) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*SILVER_COLUMNS)


def publish_silver(spark: SparkSession, source: str, destination: str) -> str:
    """Publish silver at ``destination``, where ``read_published_silver`` finds it.

    The copy is written to a folder of its own and readers are then switched to it,
    so no stale file survives in what they see, and a write that fails leaves them the
    copy before. Folders of earlier copies can be removed once nobody reads them. A
    destination equal to the source is refused."""
    if same_location(source, destination):
        raise ValueError("destination equals source")
    tables = f"copies/{uuid.uuid4().hex}"
    write_silver(read_silver(spark, source), f"{destination}/{tables}/silver")
    switch_tables(spark, destination, tables)
    return destination


def read_published_silver(spark: SparkSession, destination: str) -> DataFrame:
    """The silver last published at ``destination``."""
    return read_silver(spark, f"{current_tables(spark, destination)}/silver")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a model as a fully rebuilt Parquet table and return the stored
    table, which later steps read instead of recomputing the model."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _bucket(symbol_col, buckets: int):
    return F.pmod(F.xxhash64(symbol_col), F.lit(buckets)).cast("int")


def write_summary_buckets(summary: DataFrame, path: str, buckets: int = SUMMARY_BUCKETS) -> str:
    """Store a per-symbol table in ``buckets`` hash partitions of Symbol,
    replacing only the buckets that ``summary`` holds rows for."""
    return _replace_buckets(summary.withColumn("_bucket", _bucket(F.col("Symbol"), buckets)), path)


def _replace_buckets(rows: DataFrame, path: str) -> str:
    (
        rows.repartition("_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(path)
    )
    return path


def read_summary_buckets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("Symbol").isNotNull()).drop("_bucket")


def refresh_summary_buckets(
    spark: SparkSession, new_rows: DataFrame, changed: DataFrame, path: str, buckets: int = SUMMARY_BUCKETS
) -> str:
    """Replace the stored rows of the ``changed`` symbols (column Symbol) with
    ``new_rows``; the rows of every other symbol are kept unchanged.

    Only buckets holding a changed symbol are read and rewritten. The
    combined rows are checkpointed first, because a table cannot be
    overwritten while the same job still reads it. Every touched bucket gets a
    row without a symbol, which readers skip, so that a bucket whose last symbol
    is gone is replaced as well.
    """
    stored = spark.read.parquet(path)
    touched = changed.select(_bucket(F.col("Symbol"), buckets).alias("_bucket")).distinct()
    kept = (
        stored.where(F.col("Symbol").isNotNull())
        .join(touched, "_bucket", "left_semi")
        .join(changed.select("Symbol"), "Symbol", "left_anti")
        .drop("_bucket")
    )
    combined = kept.unionByName(new_rows.select(*kept.columns)).withColumn("_bucket", _bucket(F.col("Symbol"), buckets))
    combined = reliable_checkpoint(combined.unionByName(touched, allowMissingColumns=True))
    return _replace_buckets(combined, path)


SERIES_BUCKETS = 16


def _series_parts() -> dict:
    return {"_bucket": _bucket(F.col("Symbol"), SERIES_BUCKETS), "_year": F.coalesce(F.year("Date"), F.lit(0))}


def write_series(rows: DataFrame, path: str) -> str:
    """Store a table of rows by Symbol and Date in parts of one bucket of symbols and
    one year, replacing the parts that ``rows`` has rows for."""
    (
        rows.withColumns(_series_parts())
        .hint("rebalance", "_bucket", "_year")
        .sortWithinPartitions("_bucket", "_year", "Symbol", "Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket", "_year")
        .parquet(path)
    )
    return path


def read_series(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("Symbol").isNotNull()).drop("_bucket", "_year")


def replace_series_from(rows: DataFrame, since: DataFrame, path: str) -> str:
    """Replace the stored rows of each symbol of ``since`` from its date on with its
    rows in ``rows``; everything before that date, and every other symbol, is kept.

    ``since`` has Symbol and one date. Only parts of those symbols' buckets from the
    earliest such year on are read and written. Each gets a row without a symbol,
    which readers skip, so that a part whose last row is gone is replaced too."""
    stored = rows.sparkSession.read.schema(rows.withColumns(_series_parts()).schema).parquet(path)
    since = since.toDF("Symbol", "_since")
    changed = since.withColumn("_bucket", _bucket(F.col("Symbol"), SERIES_BUCKETS))
    from_year = changed.groupBy("_bucket").agg(F.min(F.year("_since")).alias("_from"))
    touched = stored.join(from_year, "_bucket").where(F.col("_year") >= F.col("_from")).drop("_from")
    kept = touched.where(F.col("Symbol").isNotNull()).join(since, "Symbol", "left")
    kept = kept.where(F.col("_since").isNull() | (F.col("Date") < F.col("_since"))).select(*stored.columns)
    combined = kept.unionByName(rows.withColumns(_series_parts())).unionByName(touched.select("_bucket", "_year").distinct(), allowMissingColumns=True)
    # A table cannot be overwritten while the same job still reads it.
    combined = reliable_checkpoint(combined)
    (
        combined.repartition("_bucket", "_year")
        .sortWithinPartitions("_bucket", "_year", "Symbol", "Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket", "_year")
        .parquet(path)
    )
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """True if something is stored at ``path``."""
    try:
        spark.read.schema("any int").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _switches(spark: SparkSession, root: str) -> DataFrame:
    # A lake that nothing was switched in yet has no such folder.
    path = f"{root}/current"
    return spark.read.schema(_SWITCHES).parquet(path) if exists(spark, path) else spark.createDataFrame([], _SWITCHES)


def switch_tables(spark: SparkSession, root: str, tables: str, run_date: dt.date | None = None) -> None:
    """Make ``tables``, a folder of ``silver`` and ``gold`` below ``root``, the one that
    readers of the lake use from now on.

    The switch is one small file, written after all tables are complete: a run that
    stops before leaves readers with the tables they had."""
    last = _switches(spark, root).agg(F.max("number")).first()[0] or 0
    row = [(last + 1, tables, run_date, uuid.uuid4().hex)]
    spark.createDataFrame(row, _SWITCHES).coalesce(1).write.mode("append").parquet(f"{root}/current")


def current_tables(spark: SparkSession, root: str, run_date: dt.date | None = None) -> str:
    """The folder that readers of the lake at ``root`` use: the last one switched to
    (for ``run_date`` if given), or ``root`` itself if there is none."""
    rows = _switches(spark, root)
    rows = rows if run_date is None else rows.where(F.col("run_date") == F.lit(run_date))
    newest = rows.orderBy(F.desc("number"), "token").first()
    return f"{root}/{newest.tables}" if newest and newest.tables else root


def was_switched_to(spark: SparkSession, root: str, tables: str) -> bool:
    return not _switches(spark, root).where(F.col("tables") == tables).isEmpty()
