"""Reading and writing back-office tables in a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Read a table in parallel: ``num_partitions`` range queries over a numeric ``partition_column``.

    Filters and column selections on the result are pushed into the database queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()


def write_table_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
                     num_partitions: int | None = None, properties: dict | None = None) -> None:
    """Batch-insert ``df`` into ``table``; each partition writes through its own connection."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
