"""Jobs over a folder of corpus tables: each applies one operation of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (
    bpe, decontaminate, language, lexical_search, line_dedup, main_text, ngram_join, phrases, quality, secret_scan, sharding, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> F.Column:
    """Fold of a document from 0 on, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside of benchmark passages, and of which items."""
    found = decontaminate.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    n_hit = F.size("hit_words")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"), F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles of each document and the group of near-equal documents that it belongs to."""
    return ngram_join.shingle_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, and a checksum of those found by pattern."""
    found = _table(spark, folder, "documents").select(
        "doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.default_ranks()).alias("found")
    )

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(counted(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", sharding.text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; every fifth fold is held out of training."""
    documents, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    rows = toxicity.training_rows(documents, _table(spark, folder, "labels"), ~held_out)
    scored = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), toxicity.train(rows)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; one fold of four is held out of training."""
    documents, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    model = language.train(language.training_rows(documents, ~held_out))
    return documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        language.identify_language(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with checksums of its token ids and of the text decoded from them."""
    return _table(spark, folder, "documents").select(
        "doc_id", bpe.byte_pair_encoding(F.col("text"), bpe.default_tokenizer()).alias("tokens")
    ).select(
        "doc_id", (F.octet_length("tokens.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.token_ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat earlier ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select("doc_id", "text", "n_dropped")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, folder, "pages")
    weights = main_text.learn_weights(main_text.labelled_pages(pages))
    return pages.select("page_id", "url", main_text.extract_main_text(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of each language among those with 100 occurrences or more."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))


def nearest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; every fifth fold is held out of training."""
    documents, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    rows = quality.training_rows(documents, _table(spark, folder, "labels"), ~held_out)
    scored = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        quality.quality_score(F.col("text"), quality.train(rows)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
