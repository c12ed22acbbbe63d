"""From raw documents to a tokenized training corpus, stage by stage.

Every stage takes (spark, docs, root) and returns a DataFrame, which is stored
and read again before the next one starts; all but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import exact_dedup, near_copies, source_mix, weak_quality
from tillflow.llm.common import save
from tillflow.llm.jobs import token_digests
from tillflow.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return weak_quality.drop_junk(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix takes them."""
    return source_mix.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
