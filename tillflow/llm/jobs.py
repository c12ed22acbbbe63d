"""Corpus jobs over the stored ``documents``, ``labels`` and ``embeddings`` tables.

Each job is a function of (spark, root) like those in :mod:`tillflow.plans`.
Texts and spans themselves come from the operators; these jobs report one row
per document, with digests where a result would repeat the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    byte_bpe,
    exact_dedup,
    hard_negatives,
    kd_shards,
    language_net,
    near_copies,
    projected_search,
    secret_ledger,
    source_divergence,
    source_mix,
    subword_lm,
    toxic_passages,
    weak_quality,
)
from tillflow.sources.tables import read_table


def held_out(parts: int, part: int = 1) -> Column:
    """One in ``parts`` documents, picked by doc_id: those no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it stays."""
    return weak_quality.score_quality(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and keys in every text: counts, spans and their digest."""
    found = secret_ledger.find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("spans", 256).alias("base_sha256"), "spans")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.find_near_copies(read_table(spark, root, "documents")).select(
        "doc_id", "class_id", F.col("links").alias("n_links"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near equal bytes."""
    placed = kd_shards.kd_shards(read_table(spark, root, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text, learned from two thirds of the labelled documents."""
    docs, out = read_table(spark, root, "documents"), held_out(3)
    model = toxic_passages.fit(docs, read_table(spark, root, "labels").where(~out))
    return toxic_passages.score_toxicity(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return projected_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def token_digests(docs: DataFrame) -> DataFrame:
    """Each document encoded and decoded again: token count and digests of both."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every whole text through the tokenizer and back."""
    return token_digests(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return source_mix.mix_sources(read_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every text, learned from four fifths of the documents."""
    out = held_out(5)
    return subword_lm.score_documents(read_table(spark, root, "documents"), ~out).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def hard_negative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    One label in seven is taken to be wrong: rows whose vec_id is divisible by
    7 count as members of the next class.
    """
    vectors = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def source_wording(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's wording lies from the others of its language, and its telling terms."""
    return source_divergence.audit_sources(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text, learned from three quarters of the documents."""
    docs, out = read_table(spark, root, "documents"), held_out(4, 2)
    net = language_net.fit(docs.where(~out))
    return language_net.identify(docs, net).select("doc_id", out.alias("held_out"), "lang_pred", "score")
