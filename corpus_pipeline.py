"""Clean a corpus of documents and encode it for training, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the documents that it keeps. ``run`` applies
all stages; every result is written to the shared folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import bpe, decontaminate, language, line_dedup, ngram_join
from retailstar.llm.shingles import small
from retailstar.sources.tables import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a letter; one that comes without a language gets the one found.

    Where no document names its language, none can be learned, and ``lang`` stays null.
    """
    model = language.train(language.training_rows(docs, F.lit(True)))
    found = F.nullif(language.identify_language(F.col("text"), model)["language"], F.lit(language.UNDETERMINED))
    kept = docs.withColumn("_language", found).where(F.col("_language").isNotNull() | F.col("text").rlike(r"\p{L}"))
    return kept.withColumn("lang", F.coalesce("lang", "_language")).drop("_language")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    kept = cleaned.where((F.col("n_dropped") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).drop("n_dropped")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-equal documents keep the one with the least ``doc_id``, and of repeated rows one."""
    groups = materialize(ngram_join.shingle_groups(docs.select("doc_id", "text"), length=5, percent=80), "near_copies")
    dropped = small(groups.where("doc_id <> component_id").select("doc_id").distinct())
    repeated = small(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    left = docs.join(dropped, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.benchmark_passages(docs, benchmark, docs.columns)
    return found.where(~decontaminate.contaminated(F.size("hit_words"), F.col("n_words"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    tokens = bpe.byte_pair_encoding(F.col("text"), bpe.default_tokenizer())
    return docs.select("doc_id", "lang", "source", tokens.alias("tokens")).select(
        "doc_id", "lang", "source", (F.octet_length("tokens.token_ids") / 4).cast("long").alias("n_tokens"), "tokens.token_ids", "tokens.decoded"
    )


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("n-gram join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
