"""Writing a report as a file with a header row and columns in a fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_report(df: DataFrame, path: str, columns=None, labels=None, fmt: str = "csv",
                  mode: str = "errorifexists") -> str:
    """Write ``df`` with ``columns`` in order, optionally relabelled, as CSV (with header), JSON or Parquet.

    The write is distributed: one file per partition under ``path``.
    """
    cols = list(columns or df.columns)
    out = df.select(*cols)
    if labels:
        for c, label in zip(cols, labels):
            out = out.withColumnRenamed(c, label)
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(fmt)
    return path
