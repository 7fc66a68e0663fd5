"""Reading the lake's input tables from a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table. Schemas are declared
for the bar tables so that a symbol such as ``007421`` is never read as a
number and column types do not drift with the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Symbol", T.StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Tables whose schema is pinned on read.
_SCHEMAS = {"daily_bars": SILVER_SCHEMA, "bar_snapshots": SNAPSHOT_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder ``tables_dir``."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def silver_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver table (``daily_bars``), dirt included."""
    return read_table(spark, tables_dir, "daily_bars")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows;
    otherwise returned as it is, for a shuffled join. The check reads at most
    ``max_rows + 1`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """A table scan ``df`` over at least as many partitions as the cluster
    has cores.

    Parsing is CPU-bound: text read as fewer splits than cores (a small file
    with one row group) would be parsed by few tasks. A large input already
    has enough splits and is returned as it is, without a shuffle. Call it on
    a scan: counting the partitions of a plan with shuffles would run them."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except NotImplementedError:  # a remote session exposes neither
        return df
    return df if splits >= cores else df.repartition(cores)
