"""Turn raw documents into token sequences for training.

``run`` applies the stages in order. Each takes what its predecessor kept, and its result is
written as Parquet and read again, so a stage that fails can be repeated on its own and
nothing before it is computed twice. Every row is judged by its own text, also where ids are
missing or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedguard.llm import bpe, contamination, language, secrets
from feedguard.llm.common import stored
from feedguard.llm.jobs import TOKENIZER
from feedguard.llm.near_duplicates import near_duplicate_groups
from feedguard.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as they have no letters, and fill in the
    language where none was given. The model is fitted on a sample of labelled documents;
    if there are none, languages stay as they are."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``row``, unique to each row. The table is stored, so that keys never change."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), run_dir(spark, "keyed"), "rows")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id; missing ids come last."""
    keyed = with_row_keys(spark, docs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    groups = near_duplicate_groups(keyed, "row").join(keyed.select("row", "doc_id"), "row").groupBy("component_id")
    first = groups.agg(F.min(order).alias("first")).select("first.row")
    return keyed.join(first, "row", "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items in a twentieth of their words or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = with_row_keys(spark, docs)
    hit = contamination.contaminated_words(keyed, benchmark, "row").where(contamination.is_contaminated()).select("row")
    return keyed.join(hit, "row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens inside the texts; every document stays."""
    found = secrets.scan(docs, run_dir(spark, "secrets"))
    changed = F.size("spans") > 0
    text = F.when(changed, secrets.masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``restored`` tells whether decoding gives the text back."""
    tokenizer = bpe.tokenizer_file(TOKENIZER)
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return docs
