"""Reading the stored tables of a tillflow warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``: the four point-of-sale tables (``till_lines``,
``refund_log``, ``card_payouts``, ``product_master``), the ``merchants``
directory, and the landing tables ``csv_uploads``, ``provider_pages`` and
``advice_texts``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillflow import MERCHANT
from tillflow.session import join_path


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet reader.

    In a table partitioned by merchant, ids made of digits stay text.
    """
    path = table_path(root, name)
    table = spark.read.parquet(path)
    if dict(table.dtypes).get(MERCHANT, "string") == "string":
        return table
    columns = [StructField(f.name, StringType()) if f.name == MERCHANT else f for f in table.schema]
    return spark.read.schema(StructType(columns)).parquet(path)


@dataclass(frozen=True)
class PosTables:
    """The four point-of-sale tables of one or many merchants."""

    lines: DataFrame
    products: DataFrame
    refunds: DataFrame
    payouts: DataFrame


def read_pos_tables(spark: SparkSession, root: str) -> PosTables:
    return PosTables(
        lines=read_table(spark, root, "till_lines"),
        products=read_table(spark, root, "product_master"),
        refunds=read_table(spark, root, "refund_log"),
        payouts=read_table(spark, root, "card_payouts"),
    )
