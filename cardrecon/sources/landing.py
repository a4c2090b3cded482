"""Landing feed files: listing, naming facts and framed detail lines.

A landing folder is read with Spark's ``binaryFile`` source into the same shape as the
``feed_files`` table: ``file_name, modified_at, size_bytes, body``.  Each file is one row;
its lines are split and numbered inside that row with array functions, so framing needs
no shuffle and no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cardrecon.functions.files import file_date, is_feed_name, is_gzipped, kind_from_name, logical_name


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """List and read a landing folder as (file_name, modified_at, size_bytes, body)."""
    raw = spark.read.format("binaryFile").load(path)
    return raw.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                      F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"),
                      F.col("content").alias("body"))


def describe_files(files: DataFrame) -> DataFrame:
    """Logical name, gzip flag, file date and kind of each file, from its name."""
    return files.select("file_name", logical_name().alias("logical_name"), is_gzipped().alias("gzipped"),
                        file_date().alias("file_date"), kind_from_name().alias("kind"))


def gunzip_batches(at: int):
    """A function for ``mapInArrow`` that decompresses the gzip bodies in column ``at``; an unreadable body gives NULL.

    Files are handed on one at a time, so a task never holds more than one decompressed body.  Built inside a
    function so its code travels with the task and executors need no import of this package.
    """
    import gzip
    import zlib

    import pyarrow as pa

    def one(b):
        if b is None:
            return None
        try:
            return gzip.decompress(b)
        except (OSError, EOFError, zlib.error):
            return None

    def unpacked(batches):
        for batch in batches:
            body = batch.schema.field(at)
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                yield row.set_column(at, body, pa.array([one(row.column(at)[0].as_py())], body.type))

    return unpacked


def decoded_text(files: DataFrame) -> DataFrame:
    """``files`` with ``text`` in place of the body: gunzipped when the name ends in .gz, decoded as UTF-8, bad bytes as U+FFFD.

    Only gzipped files go through the decompression helper; plain bodies are decoded by
    Spark directly.  ``text`` is NULL when a gzip body is unreadable.
    """
    schema = StructType([StructField(f.name, f.dataType) for f in files.schema])  # bodies may become null
    gz = files.filter(is_gzipped()).mapInArrow(gunzip_batches(files.columns.index("body")), schema)
    both = gz.unionByName(files.filter(~is_gzipped()))
    return both.withColumn("text", F.make_valid_utf8(F.col("body").cast("string"))).drop("body")


def nonblank_lines(text_col="text"):
    """Array of the lines of a text split on LF (one CR before it removed), blank lines dropped."""
    return F.filter(F.split(F.col(text_col), r"\r?\n"), lambda x: ~x.rlike(r"^\s*$"))


def framed_files(files: DataFrame) -> DataFrame:
    """Feed-named files with ``lines`` (non-blank lines) and ``n_lines``; ``lines`` is NULL when unreadable."""
    feed = files.filter(is_feed_name())
    return (decoded_text(feed).withColumn("lines", nonblank_lines())
            .withColumn("n_lines", F.size("lines")).drop("text"))


def read_framed_lines(files: DataFrame, keep=()) -> DataFrame:
    """Detail lines of every readable feed file: header and trailer dropped, numbered from the header.

    Files with fewer than three non-blank lines give no rows.  Columns: file_name, line_no,
    text, plus any ``keep`` columns of the file.
    """
    framed = framed_files(files).filter(F.col("n_lines") >= 3)
    exploded = framed.select("file_name", *keep, "n_lines", F.posexplode("lines").alias("_pos", "text"))
    return (exploded.filter((F.col("_pos") > 0) & (F.col("_pos") < F.col("n_lines") - 1))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "text", *keep))


def detect_file_kind(files: DataFrame) -> DataFrame:
    """Kind by name, and strict kind that also requires the header to match the feed family."""
    framed = framed_files(files)
    header = F.get(F.col("lines"), 0)
    name = F.col("file_name")
    sales_header = header.startswith("HR")
    payout_header = header.contains("HEADER")
    strict = (F.when(sales_header & name.contains("CCN"), F.lit("CCN"))
              .when(sales_header & name.contains("CDN"), F.lit("CDN"))
              .when(payout_header & name.contains("LCN"), F.lit("LCN"))
              .when(payout_header & name.contains("LDN"), F.lit("LDN")))
    return framed.select("file_name", F.upper(F.substring_index(name, "_", 1)).alias("kind_by_name"),
                         strict.alias("kind_strict")).withColumn("rejected", F.col("kind_strict").isNull())


def discover_new_files(files: DataFrame, file_log: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Feed files not loaded successfully (by logical name) within [as_of - days, as_of]."""
    recent = (file_log.filter((F.col("state") == "PROCESADO")
                              & F.to_date("loaded_at").between(F.date_sub(F.lit(as_of).cast("date"), days),
                                                               F.lit(as_of).cast("date")))
              .select(F.col("file_name").alias("_logged")).distinct())
    feed = files.filter(is_feed_name()).withColumn("logical_name", logical_name())
    new = feed.join(recent, F.col("logical_name") == F.col("_logged"), "left_anti")
    return new.select("file_name", "logical_name", is_gzipped().alias("gzipped"), "size_bytes",
                      F.col("modified_at").cast("timestamp").alias("modified_at"))


def selected_rows(files: DataFrame, name=None, start=None, end=None, kinds=None) -> DataFrame:
    """The landing rows, bodies included, of the files that :func:`select_files` picks."""
    return files.join(select_files(files, name, start, end, kinds).select("file_name"), "file_name", "left_semi")


def select_files(files: DataFrame, name=None, start=None, end=None, kinds=None) -> DataFrame:
    """Files by exact physical or logical name, or else by the date in the name; then by kind."""
    d = files.select("file_name", logical_name().alias("_logical"), file_date().alias("file_date"),
                     kind_from_name().alias("kind"))
    if name is not None:
        d = d.filter((F.col("file_name") == name) | (F.col("_logical") == name))
    else:
        d = d.filter(is_feed_name() & F.col("file_date").between(F.lit(start), F.lit(end)))
    if kinds is not None:
        d = d.filter(F.col("kind").isin(list(kinds)))
    return d.select("file_name", "file_date", "kind")
