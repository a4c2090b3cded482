"""Loading landing feed files: per-file outcome and the rows each file stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrecon.config import CREDIT_SALE, DEBIT_SALE, FEED_KINDS
from cardrecon.functions.files import is_feed_name, kind_from_name, logical_name
from cardrecon.operators.coupons import extract_coupons, lookup_erp
from cardrecon.operators.dims import bounded_broadcast
from cardrecon.sources.feeds import bad_date_any_kind, parse_lines
from cardrecon.sources.landing import decoded_text, nonblank_lines

REPORT_COLUMNS = ["file_name", "logical_name", "kind", "outcome", "rows_loaded", "rows_bad", "message"]

MSG_UNKNOWN_KIND = "unknown feed kind"
MSG_UNREADABLE = "unreadable gzip body"
MSG_TOO_SHORT = "fewer than 3 non-blank lines"


def _classified(files: DataFrame, file_log: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Considered files with logical name, kind and skip flag.

    A file is skipped when its logical name was loaded successfully, or when another file
    with that logical name (in this batch, or ``seen`` earlier) was modified before it.
    """
    feed = (files.filter(is_feed_name())
            .withColumn("logical_name", logical_name()).withColumn("kind", kind_from_name()))
    logged = (file_log.filter(F.col("state") == "PROCESADO").select(F.col("file_name").alias("_logged")).distinct())
    names = feed.select("logical_name", "modified_at", "file_name")
    if seen is not None:
        names = names.unionByName(seen.select("logical_name", "modified_at", "file_name"))
    first = names.groupBy(F.col("logical_name").alias("_ln")).agg(
        F.min(F.struct("modified_at", "file_name")).alias("_first"))
    feed = (feed.join(logged, F.col("logical_name") == F.col("_logged"), "left")
            .join(first, F.col("logical_name") == F.col("_ln"), "left")
            .withColumn("_skip", F.col("_logged").isNotNull() | (F.col("_first.file_name") != F.col("file_name")))
            .drop("_logged", "_ln", "_first"))
    return feed


def _framed_report_rows(files: DataFrame, file_log: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per considered file with outcome, message, its non-blank ``lines`` and counts.

    Each file row is decoded, split and checked once; bad-date lines are counted with array
    functions inside the row, so the report needs no explode and no join back.  Skipped
    files are not decoded.
    """
    feed = _classified(files, file_log, seen)
    feed = feed.withColumn("body", F.when(~F.col("_skip"), F.col("body")))
    framed = decoded_text(feed).drop("body")
    framed = framed.withColumn("lines", nonblank_lines()).withColumn("n_lines", F.size("lines")).drop("text")
    error = (F.when(~F.col("kind").isin(*FEED_KINDS) | F.col("kind").isNull(), F.lit(MSG_UNKNOWN_KIND))
             .when(F.col("lines").isNull(), F.lit(MSG_UNREADABLE))
             .when(F.col("n_lines") < 3, F.lit(MSG_TOO_SHORT)))
    framed = (framed.withColumn("message", F.when(~F.col("_skip"), error))
              .withColumn("outcome", F.when(F.col("_skip"), F.lit("skipped"))
                          .when(F.col("message").isNotNull(), F.lit("error")).otherwise(F.lit("processed"))))
    processed = F.col("outcome") == "processed"
    detail = F.slice("lines", 2, F.col("n_lines") - 2)
    bad = F.size(F.filter(detail, lambda x: bad_date_any_kind(F.col("kind"), x)))
    return (framed
            .withColumn("rows_loaded", F.when(processed, F.col("n_lines") - 2).otherwise(F.lit(0)).cast("long"))
            .withColumn("rows_bad", F.when(processed, bad).otherwise(F.lit(0)).cast("long")))


def _detail_lines(framed: DataFrame) -> DataFrame:
    processed = framed.filter(F.col("outcome") == "processed")
    ex = processed.select("file_name", "kind", "n_lines", F.posexplode("lines").alias("_pos", "text"))
    return (ex.filter((F.col("_pos") > 0) & (F.col("_pos") < F.col("n_lines") - 1))
            .select("file_name", "kind", (F.col("_pos") + 1).cast("int").alias("line_no"), "text"))


def parsed_by_kind(lines: DataFrame) -> dict:
    """Parse the detail lines of each kind with its layout (keeping file_name, line_no, bad_date)."""
    return {k: parse_lines(lines.filter(F.col("kind") == k), k, keep=("file_name", "line_no", "bad_date"))
            for k in FEED_KINDS}


def plan_load(files: DataFrame, file_log: DataFrame, seen: DataFrame | None = None, materialize=None):
    """Classify the files and cut their detail lines.

    Returns ``(report, lines)``: ``report`` has one row per considered file; ``lines`` holds
    the detail lines of processed files (file_name, kind, line_no, text, bad_date).
    ``materialize`` (e.g. a reliable checkpoint) may store the decoded files once so that
    the report and every table written from the lines reuse them.
    """
    framed = _framed_report_rows(files, file_log, seen)
    if materialize is not None:
        framed = materialize(framed)
    report = framed.select(*REPORT_COLUMNS)
    lines = _detail_lines(framed).withColumn("bad_date", bad_date_any_kind())
    return report, lines


def ingest_report(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """Per considered landing file: processed, skipped or error, with loaded and bad line counts."""
    return plan_load(files, file_log)[0]


def coupon_report(files: DataFrame, file_log: DataFrame, erp_payments: DataFrame) -> DataFrame:
    """The outcome of loading ``files``, with how many of each file's sales have a coupon and how many the ERP knows.

    Coupons are counted per file before the ERP lookup, so a common auth code costs one row a file.
    """
    report, lines = plan_load(files, file_log)
    parsed = parsed_by_kind(lines)
    sales = [parsed[k].select("file_name", F.lit(k).alias("kind"), "unique_no", "auth_code") for k in (CREDIT_SALE, DEBIT_SALE)]
    coupons = (extract_coupons(sales[0].unionByName(sales[1]), keep=("file_name",))
               .groupBy("file_name", "coupon").agg(F.count(F.lit(1)).alias("n")))
    counts = (lookup_erp(coupons, "coupon", erp_payments).groupBy("file_name")
              .agg(F.sum("n").alias("with_coupon"), F.sum(F.when(F.col("erp_found"), F.col("n"))).alias("found")))
    with_coupon, found = F.coalesce("with_coupon", F.lit(0)), F.coalesce("found", F.lit(0))
    return (report.join(counts, "file_name", "left")
            .select("file_name", "kind", "outcome", "rows_loaded", with_coupon.alias("with_coupon"), found.alias("found"),
                    (with_coupon - found).alias("not_found")))


SALE_STAGE_COLUMNS = [("sale_id", "long"), ("kind", "string"), ("sale_date", "date"), ("pay_date", "date"),
                      ("merchant_id", "long"), ("amount_minor", "long"), ("installments", "int"),
                      ("unique_no", "string"), ("auth_code", "string"), ("status", "string"),
                      ("status_at", "timestamp"), ("cost_center", "string"), ("customer_name", "string"),
                      ("file_name", "string"), ("loaded_at", "timestamp")]
PAYOUT_STAGE_COLUMNS = [("settlement_id", "long"), ("kind", "string"), ("merchant_id", "long"),
                        ("parent_merchant_id", "long"), ("process_date", "string"), ("sale_date", "date"),
                        ("pay_date", "date"), ("amount_minor", "long"), ("unique_no", "string"),
                        ("auth_code", "string"), ("installment_no", "int"), ("installments", "int"),
                        ("retention_code", "string"), ("file_name", "string"), ("loaded_at", "timestamp")]
LOG_COLUMNS = [("log_id", "long"), ("file_name", "string"), ("kind", "string"), ("state", "string"),
               ("error", "string"), ("rows_loaded", "long"), ("loaded_at", "timestamp")]


def _conform(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` in order, casting, with NULL for columns the input lacks."""
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns])


def _file_offsets(report: DataFrame, kinds) -> DataFrame:
    """Per processed file of ``kinds``: the running count of rows before it (files in name order).

    One row per file, so the window runs over the file list only, never over lines.
    """
    from pyspark.sql import Window

    files = report.filter((F.col("outcome") == "processed") & F.col("kind").isin(*kinds)) \
        .select("file_name", "logical_name", "rows_loaded")
    w = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("_offset", F.coalesce(F.sum("rows_loaded").over(w), F.lit(0)))


def _staged(parsed: dict, report: DataFrame, kinds, id_col: str, base_id: int, loaded_at) -> DataFrame:
    offsets = bounded_broadcast(_file_offsets(report, kinds).withColumnRenamed("file_name", "_of"))
    out = None
    for k in kinds:
        part = parsed[k].drop("bad_date").withColumn("kind", F.lit(k))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    out = out.join(offsets, F.col("file_name") == F.col("_of"))
    ts = F.lit(loaded_at).cast("timestamp")
    return (out.withColumn(id_col, F.lit(base_id) + F.col("_offset") + F.col("line_no") - 1)
            .withColumn("file_name", F.col("logical_name"))
            .withColumn("loaded_at", ts).withColumn("status_at", ts))


def _max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


def load_changes(files: DataFrame, file_log: DataFrame, sales: DataFrame, payouts: DataFrame, loaded_at,
                 seen: DataFrame | None = None):
    """Everything a load writes, as DataFrames.

    Returns a dict with ``report`` (per-file outcome), ``sales`` and ``payouts`` (rows to
    stage, sales as PENDIENTE), ``file_log`` (one entry per processed or failed file) and
    ``quarantine`` (failed files and lines with a bad date, with a reason).  ``sales`` and
    ``payouts`` are the current staged tables, used for new ids.
    """
    from cardrecon.session import reliable_checkpoint

    report, lines = plan_load(files, file_log, seen, materialize=reliable_checkpoint)
    parsed = parsed_by_kind(lines)
    staged_sales = _staged(parsed, report, ("CCN", "CDN"), "sale_id", _max_id(sales, "sale_id"), loaded_at)
    staged_sales = _conform(staged_sales.withColumn("status", F.lit("PENDIENTE")), SALE_STAGE_COLUMNS)
    staged_payouts = _staged(parsed, report, ("LCN", "LDN"), "settlement_id", _max_id(payouts, "settlement_id"),
                             loaded_at)
    staged_payouts = _conform(staged_payouts, PAYOUT_STAGE_COLUMNS)
    logged = report.filter(F.col("outcome").isin("processed", "error"))
    from pyspark.sql import Window

    base = _max_id(file_log, "log_id")
    log = (logged.withColumn("_n", F.row_number().over(Window.orderBy("file_name")))
           .select((F.lit(base) + F.col("_n")).alias("log_id"), F.col("logical_name").alias("file_name"), "kind",
                   F.when(F.col("outcome") == "processed", F.lit("PROCESADO")).otherwise(F.lit("ERROR")).alias("state"),
                   F.col("message").alias("error"),
                   F.when(F.col("outcome") == "processed", F.col("rows_loaded")).alias("rows_loaded"),
                   F.lit(loaded_at).cast("timestamp").alias("loaded_at")))
    log = _conform(log, LOG_COLUMNS)
    bad_lines = None
    for k, df in parsed.items():
        part = df.filter(F.col("bad_date")).select("file_name", "line_no", F.lit(f"{k} line with an impossible date")
                                                   .alias("reason"))
        bad_lines = part if bad_lines is None else bad_lines.unionByName(part)
    failed = report.filter(F.col("outcome") == "error").select("file_name", F.lit(None).cast("int").alias("line_no"),
                                                                F.col("message").alias("reason"))
    quarantine = failed.unionByName(bad_lines).withColumn("quarantined_at", F.lit(loaded_at).cast("timestamp"))
    return {"report": report, "sales": staged_sales, "payouts": staged_payouts, "file_log": log,
            "quarantine": quarantine}


def _overtaken(store, files: DataFrame, seen_table: str) -> DataFrame | None:
    """Copies loaded earlier of files of which an older copy arrives only now: (file_name, logical_name), or None.

    Of two copies with one logical name the one modified first counts, whichever arrives first.
    """
    if seen_table not in store.tables():
        return None
    age = F.struct("modified_at", "file_name")
    arriving = files.filter(is_feed_name()).groupBy(logical_name().alias("logical_name")).agg(F.min(age).alias("_arriving"))
    loaded = store.read("load_report").filter(F.col("outcome") != "skipped").select("file_name")
    overtaken = (store.read(seen_table).join(loaded, "file_name").join(arriving, "logical_name")
                 .filter(F.col("_arriving") < age).select("file_name", "logical_name"))
    return None if overtaken.isEmpty() else overtaken


def _without_copies(store, copies: DataFrame) -> dict:
    """The store's tables as if ``copies`` had been skipped: without their rows and log entries.

    A copy's log entry is the last one of its name, and its rows were staged at that entry's time.
    """
    log = store.read("file_log")
    entries = (log.join(copies.select(F.col("logical_name").alias("file_name")), "file_name", "left_semi")
               .groupBy("file_name").agg(F.max(F.struct("log_id", "loaded_at")).alias("_last")).select("file_name", "_last.*"))
    staged = entries.select("file_name", "loaded_at")
    copy = copies.select("file_name")
    report = store.read("load_report").join(copy.withColumn("_copy", F.lit(True)), "file_name", "left")
    skipped = {"outcome": F.lit("skipped"), "rows_loaded": F.lit(0).cast("long"), "rows_bad": F.lit(0).cast("long"), "message": F.lit(None).cast("string")}
    return {"file_log": log.join(entries.select("log_id"), "log_id", "left_anti").select(log.columns),
            "card_sales": store.read("card_sales").join(staged, ["file_name", "loaded_at"], "left_anti").select(store.read("card_sales").columns),
            "payouts": store.read("payouts").join(staged, ["file_name", "loaded_at"], "left_anti").select(store.read("payouts").columns),
            "quarantine": store.read("quarantine").join(copy, "file_name", "left_anti"),
            "load_report": report.select(*[F.when(F.col("_copy"), skipped[c]).otherwise(F.col(c)).alias(c) if c in skipped else F.col(c) for c in REPORT_COLUMNS])}


def load_files(store, files: DataFrame, loaded_at, batch_id: str, seen_table: str | None = None) -> DataFrame:
    """Load landing files into a :class:`cardrecon.store.TableStore` in one commit and return the report.

    The store must hold ``card_sales``, ``payouts`` and ``file_log``.  A batch id already committed is skipped; a file already
    logged as processed is skipped, so reruns load nothing new.  The report (and, with ``seen_table``, the files seen) is
    committed too.  With ``seen_table``, files may arrive in any order: if a copy of a loaded file turns out to be the older one,
    it replaces the loaded copy's rows and log entry in the same commit.
    """
    seen = store.read(seen_table) if seen_table and seen_table in store.tables() else None
    overtaken = _overtaken(store, files, seen_table) if seen_table else None
    replaces = _without_copies(store, overtaken) if overtaken is not None else {}
    current = lambda name: replaces[name] if name in replaces else store.read(name)
    ch = load_changes(files, current("file_log"), current("card_sales"), current("payouts"), loaded_at, seen)
    report = ch["report"]
    appends = {"card_sales": ch["sales"], "payouts": ch["payouts"], "file_log": ch["file_log"],
               "quarantine": ch["quarantine"], "load_report": report}
    if seen_table:
        appends[seen_table] = files.select("file_name", logical_name().alias("logical_name"), "modified_at")
    store.commit(batch_id, appends=appends, replaces=replaces)
    return report
