"""Ready-to-run jobs ``(spark, folder) -> DataFrame`` over the text, page and vector tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrecon.llm import archives, bpe, codes, jaccard, licenses, mixing, quality, repetitions, secrets, urls, vectors
from cardrecon.llm.joins import join_by_hot_key
from cardrecon.session import checkpoint_dir, reliable_checkpoint
from cardrecon.tables import read_table

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
LEAST_QUALITY = 0.3
CHANGED_WORDS = 0.05


def vocabulary(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bpe.Vocabulary:
    """The multilingual byte-level vocabulary from ``folder`` (by default the one TOKENIZER_DIR names)."""
    return bpe.Vocabulary(bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, how many of each kind, and a digest to compare runs by."""
    docs = read_table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, secrets.KINDS)), s["kind"] + 1), s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(spans, name), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    return vectors.nearest_by_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        (F.col("_size") * F.col("_copies")).alias("taken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to."""
    coded = bpe.encode_and_decode(read_table(spark, folder, "documents"), vocabulary())
    ids = F.translate(F.col("ids").cast("string"), "[] ", "")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels for pages that show a labelled document: the number at the end of the path is its id."""
    number = F.regexp_extract(urls.path_of(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    shown = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id")).where("doc_id is not null")
    return shown.join(labels, "doc_id").select("page_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's url, by the listed rules and by what labelled pages show."""
    pages = read_table(spark, folder, "pages")
    return urls.judge_urls(pages, URL_RULES, page_labels(pages, read_table(spark, folder, "labels")))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.95)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice and licence text in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def quality_weights(docs: DataFrame, labels: DataFrame):
    """The quality classifier, learnt from the labels that aren't held out."""
    return quality.train(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score(docs, quality_weights(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """How often every document repeats itself in a row, its most repeated run, and digests of all runs and of the text without them."""
    found = repetitions.find_repetitions(docs)
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    top = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, r: F.when(more(best, r), r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("top", top)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all usable vectors, what each loses, and a digest of the codebooks."""
    coded, digest = codes.compress_vectors(read_table(spark, folder, "embeddings"), vectors.finite(F.col("embedding")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a new WARC archive of all pages says about each when read back: size and digest of its payload, and where it is stored."""
    archive = f"{checkpoint_dir(spark)}/pages-{uuid.uuid4().hex}"
    archives.write_archive(read_table(spark, folder, "pages"), archive)
    read = reliable_checkpoint(archives.read_archive(spark, archive).select(
        "record_id", "record_type", "refers_to", F.col("payload_digest").alias("told"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")))
    stored = read.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = join_by_hot_key(read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest"), stored, "refers_to", "record_id")
    return (read.where("record_type = 'response'").unionByName(revisits.where("told = payload_digest"))
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))
