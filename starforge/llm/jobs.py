"""Named corpus jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    credentials, filter_audit, language_id, mixing, nearest, repeats, segmentations, simhash, sketches, token_counts,
    toxicity, url_rules, whitening)

# The publisher's rules for crawled pages: host, start of the path, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """The fold of a document, fixed by its id: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes, with sources weighted 3:1:2."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_passes=2,
                               keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that a toxicity model may learn from; the others are held out."""
    return _table(spark, folder, "labels").where(_fold(3) != 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, learning_labels(spark, folder))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document holds."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"), length=50, keep=["doc_id"])
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return cleaned.select(
        "row.doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    learned = language_id.learn_dictionaries(docs.where("NOT held_out"))
    margin = language_id.learn_margin(docs.where("NOT held_out"))
    judged = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), learned, margin).alias("found"))
    return judged.select("doc_id", "held_out", "found.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector of the embeddings."""
    table = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), limit=2048)


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited text and with the next document."""
    return sketches.edited_fingerprints(_table(spark, folder, "documents"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different sampled segmentations of every document, with their probabilities, piece ids and decoded text."""
    return segmentations.sample_segmentations(
        _table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), decode=True)


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and names, endpoints and random strings that belong to one credential."""
    found = credentials.find_credentials(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(credentials.as_text(F.col("plain")), 256).alias("base_sha256"),
        credentials.as_text(F.array_sort(F.concat("plain", "linked"))).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions of largest variance, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents in all 120 orders."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
