"""Named jobs of the text operators: each takes a SparkSession and the folder holding the
input tables (``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard.llm import bpe, contamination, fill_in_middle, language, quality, secrets, sharding, url_filter, warc
from feedguard.llm.near_duplicates import near_duplicate_groups
from feedguard.llm.search import ranked_documents
from feedguard.llm.token_counts import token_counts
from feedguard.llm.top_matches import quantised, top_matches, usable
from feedguard.session import run_dir

# Quality from which a document is predicted to be good.
GOOD_FROM = 0.3
TOKENIZER = "byte_bpe_50k.json"
# Tokens that a training sequence holds.
SEQUENCE_TOKENS = 1024
# Hosts and paths that a crawl may or may not use.
URL_RULES = "host string, path string, verdict string", [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, chosen by their id,
    is held out of training, so accuracy can be measured on it."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that contaminates it."""
    found = contamination.contaminated_words(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", n_bytes)
    counted = token_counts(docs, bpe.tokenizer_file(TOKENIZER), run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of both."""
    tokenizer = bpe.tokenizer_file(TOKENIZER)
    encoded = bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(bpe.joined_ids(), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts that keep equal texts together."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", sharding.size_column().alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), "text")
    return sharding.balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document, by kind and place."""
    found = secrets.scan(_table(spark, base_dir, "documents").select("doc_id", "text"), run_dir(spark, "secrets"))
    kinds = [F.size(F.filter("spans", secrets.of_kind(r.kind))).cast("long").alias(f"n_{r.kind}") for r in secrets.RULES]
    listed = secrets.span_list(F.col("spans"))
    return found.select("doc_id", *kinds, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the crawl's rules allow or block every page, and by which rule."""
    schema, rows = URL_RULES
    judged = url_filter.judge(_table(spark, base_dir, "pages").select("page_id", "url"), spark.createDataFrame(rows, schema))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every vector whose id is a multiple of 20."""
    table = _table(spark, base_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_matches(vectors, vectors.where("id % 20 = 0"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives and read back: type, size and digest of every record.
    Stored payloads are measured anew as they were read."""
    folder = run_dir(spark, "archives")
    read = warc.read_archives(warc.write_archives(_table(spark, base_dir, "pages"), folder), folder)
    return read.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document and whether it is predicted to be good. A fifth of the documents,
    chosen by their id, is held out of training, so accuracy can be measured on it."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = quality.train(docs.where("not held_out"), _table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", "held_out", quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form and restored again: lengths and digests of both."""
    moved = fill_in_middle.rearrange(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return fill_in_middle.restore(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    found = ranked_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")
