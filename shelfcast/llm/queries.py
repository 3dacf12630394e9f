"""Queries over the corpus tables: each reads its tables from a folder and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontamination, filter_audit, language_model, languages, licenses, mixing, phrases, quality,
    secrets, simhash, tokens, toxicity, warc)
from shelfcast.session import run_dir

TOKEN_LIMIT = 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def id_hash(modulus: int) -> Column:
    """A document's share of a split by id: the CRC of the id as text, modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count(spark, F.col("text")).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and return what the archives hold of each."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices or texts every document holds, with the best likeness of each."""
    return licenses.find_licenses(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word frequencies and by partial matching, learned from six in seven."""
    return language_model.score_texts(read(spark, data_dir, "documents"), held_out=id_hash(7) == 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones in four of five parts."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    training = read(spark, data_dir, "labels").where(id_hash(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, training)
    return toxicity.toxicity_score(model, docs).select(
        "doc_id", (id_hash(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether its own text and its source let it stay."""
    return quality.judge_documents(read(spark, data_dir, "documents")).select("doc_id", "quality.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each form in every document, and where they all are."""
    found = secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        sha256_hex(secrets.spans_text(F.col("secrets"), kinds=3)).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    found = decontamination.find_benchmark_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.item_ids").cast("long").alias("n_items"),
        sha256_hex(F.array_join("leaks.item_ids", ",")).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.matches.n_words"), F.lit(0)).alias("longest_match"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix of all sources takes from every document."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "slots")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones in three of four parts."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(id_hash(4) != 2))
    return languages.predict_language(model, docs.select("doc_id", "text")).select(
        "doc_id", (id_hash(4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.find_phrases(read(spark, data_dir, "documents").select("lang", "text"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, and the good and toxic documents among it."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "source", filter_audit.text_digest(F.col("text")).alias("digest"),
        filter_audit.text_statistics(F.col("text")).alias("text"))
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    words, text = F.col("text.words"), F.col("text")
    failures = {
        "A": words < 200,
        "B": 100 * text["distinct_words"] < 50 * words,
        "C": 100 * text["capitals"] > 2 * text["characters"],
        "D": text["marks"] > 0,
        "E": F.col("repeats"),
    }
    return filter_audit.audit_filters(
        filter_audit.with_repeats(docs).join(labels, "doc_id", "left"), failures, part=F.col("source"), doc_id=F.col("doc_id"),
        groups={"good": F.col("good") == 1, "toxic": F.col("toxic") == 1})
