"""Plain partitioned Parquet tables registered in the session catalog.

For tables that need no versions (a side table, a runner's output).  Rows are
rebalanced on the partition keys before the write, so each partition is
written by one task (or a few, when adaptive execution splits a large one)
instead of receiving a small file from every upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from orderlake.session import listing_parallelism, spread_small_writes


#: Columns by whose single values orders are looked up.
LOOKUP_COLUMNS = ("customer_id",)
#: Shuffle partitions that rows are dealt out to before a partitioned write, at least.
#: Above 2,000, Spark keeps only average sizes of small ones.
KEY_SHARDS = 2000


def gathered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Brings the rows of each table partition together for a partitioned write.

    Adaptive execution merges small shuffle partitions into tasks and splits large ones,
    and each part of a split one writes a file for every table partition in it.  Many
    small shuffle partitions hold few table partitions each, so only a table partition
    that is itself too large for one task gets several files, however large the table is.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.enabled") != "true":
        return df.hint("rebalance", *by)
    return df.hint("rebalance", max(KEY_SHARDS, int(conf.get("spark.sql.shuffle.partitions"))), *by)


def bloom_filters(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Writer options that give each Parquet row group a Bloom filter on these columns.

    Spark's reader then skips row groups that can't hold a value it is asked for, also
    where the value lies between the smallest and the largest.  A filter is as large as
    its row group needs: the writer keeps filters of halving sizes and stores the
    smallest that does.  Columns that ``df`` lacks are left out.
    """
    columns = [c for c in columns if c in df.columns]
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}
    if columns:
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
    return options | {f"parquet.bloom.filter.candidates.number#{c}": "14" for c in columns}


def without_side_files(spark: SparkSession) -> dict[str, str]:
    """Writer options that spare files on a local or mounted disk their ``.crc`` file.

    Parquet pages carry checksums of their own, which readers check on request
    (``parquet.page.verify-checksum.enabled``).  Without Hadoop's native library, each
    new file costs a process that sets its permissions, which takes longer than writing
    a small partition.  Other file systems, and one that the session names for
    ``file:`` paths itself, are left as they are.
    """
    if spark.sparkContext._jsc.hadoopConfiguration().get("fs.file.impl"):
        return {}
    return {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true"}


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("country", "order_date"),
                      lookup_columns: Sequence[str] = LOOKUP_COLUMNS) -> str:
    """Creates a new partitioned Parquet table at ``path`` (which must not exist)."""
    with spread_small_writes(df.sparkSession):
        (gathered(df, by).write.mode("errorifexists").partitionBy(*by)
         .options(**bloom_filters(df, lookup_columns)).parquet(path))
    return path


def scan_partitioned(spark: SparkSession, path: str, schema, where: Column | None = None,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Reads a partitioned table with a known schema, a filter and a projection.

    The schema types the partition columns (no inference, so ``'010'`` stays
    a string); filters on them become partition filters.
    """
    with listing_parallelism(spark):
        df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def register_table(spark: SparkSession, name: str, path: str, schema,
                   partition_by: Sequence[str] = ("country", "order_date"),
                   database: str | None = None) -> str:
    """Registers an external partitioned Parquet table by name and finds its partitions."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        name = f"{database}.{name}"
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException as error:
        # Such a table's folders are listed on read.  Any other error would leave it looking empty.
        if error.getCondition() != "NOT_A_PARTITIONED_TABLE":
            raise
    return name

