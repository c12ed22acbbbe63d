"""Jobs that turn saved provider responses into canonical tables.

Each feed job scans the saved pages, keeps records inside the page's request
window (and, for Square, the merchant's location and sale sources),
normalizes them, and writes the merchant's sale lines, catalog and stand-in
payouts partitioned by merchant, replacing that merchant's earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.operators import providers as pv
from tillflow.operators import reorder, reports, settlement
from tillflow.schemas import CANONICAL_LINE_COLUMNS
from tillflow.session import join_path, new_run_dir
from tillflow.sources.provider_pages import scan_provider_records as scan_records
from tillflow.sources.sinks import write_by_merchant
from tillflow.sources.tables import read_table, table_path


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_pages")


def _merchants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchants")


def write_feed(lines: DataFrame, catalog: DataFrame | None, provider: str, out_root: str) -> None:
    """Write a feed's lines, catalog and stand-in payouts under ``out_root``."""
    spark = lines.sparkSession
    lines_path = join_path(out_root, f"{provider}_lines")
    write_by_merchant(lines, lines_path)
    written = spark.read.parquet(lines_path)
    if catalog is not None:
        write_by_merchant(catalog, join_path(out_root, f"{provider}_catalog"))
    payouts = settlement.provider_settlement(written.withColumn("provider", F.lit(provider)))
    write_by_merchant(payouts, join_path(out_root, f"{provider}_payouts"))


def ingest_feeds(spark: SparkSession, root: str, out_root: str) -> None:
    """Make ``out_root``, a new folder, a warehouse of the provider merchants.

    Holds their sale lines from every provider, stand-in payouts, own cost
    rows, directory entries and no refunds, so every question can be asked of it.
    """
    stored = table_path(out_root, "till_lines")
    pv.provider_feed_lines(_pages(spark, root), _merchants(spark, root)).write.parquet(stored)
    lines = spark.read.parquet(stored)
    sellers = lines.select(MERCHANT).distinct()
    tables = {
        "card_payouts": settlement.provider_settlement(lines),
        "product_master": read_table(spark, root, "product_master").join(sellers, MERCHANT, "left_semi"),
        "merchants": _merchants(spark, root).join(sellers, MERCHANT, "left_semi"),
        "refund_log": read_table(spark, root, "refund_log").where(F.lit(False)),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(out_root, name))


def scan_provider_records(spark: SparkSession, root: str) -> DataFrame:
    return scan_records(_pages(spark, root))


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    return pv.filter_period(_pages(spark, root))


def square_location_filter(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    kept = pv.square_location_filter(pv.square_orders(pages), pages, _merchants(spark, root))
    return kept.select("page_id", "position", MERCHANT, F.col("r.id").alias("order_id"),
                       F.col("r.location_id").alias("location_id"),
                       F.col("r.source.name").alias("source_name"))


def square_transactions(spark: SparkSession, root: str) -> DataFrame:
    return pv.square_lines(pv.square_orders(_pages(spark, root)))


def square_products(spark: SparkSession, root: str) -> DataFrame:
    return pv.square_products(_pages(spark, root))


def stripe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return pv.stripe_lines(pv.stripe_charges(_pages(spark, root)))


def stripe_charge_fees(spark: SparkSession, root: str) -> DataFrame:
    return pv.stripe_charge_fees(pv.stripe_charges(_pages(spark, root)))


def stripe_catalog(spark: SparkSession, root: str) -> DataFrame:
    return pv.stripe_catalog(_pages(spark, root))


def shopify_discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    alloc = pv.shopify_discount_allocation(pv.shopify_orders(_pages(spark, root)))
    return alloc.select("page_id", "position", F.col("item_position").cast("int"), MERCHANT,
                        F.col("r.id").alias("order_id"), "line_gross", "subtotal", "discount")


def shopify_transactions(spark: SparkSession, root: str) -> DataFrame:
    return pv.shopify_lines(pv.shopify_orders(_pages(spark, root)))


def shopify_products(spark: SparkSession, root: str) -> DataFrame:
    return pv.shopify_products(_pages(spark, root))


def sumup_transactions(spark: SparkSession, root: str) -> DataFrame:
    return pv.sumup_lines(pv.sumup_transactions_records(_pages(spark, root)))


def square_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    out = new_run_dir(spark, "square-feed")
    write_feed(pv.square_feed_lines(pages, _merchants(spark, root)), pv.square_products(pages),
               "square", out)
    return spark.read.parquet(join_path(out, "square_lines")).select(*pv.LINE_OUTPUT)


def stripe_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    out = new_run_dir(spark, "stripe-feed")
    write_feed(pv.stripe_feed_lines(pages), pv.stripe_catalog(pages), "stripe", out)
    write_by_merchant(pv.stripe_charge_fees(pv.stripe_charges(pages)),
                      join_path(out, "stripe_charge_fees"))
    return spark.read.parquet(join_path(out, "stripe_lines")).select(*pv.LINE_OUTPUT)


def shopify_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    out = new_run_dir(spark, "shopify-feed")
    write_feed(pv.shopify_feed_lines(pages), pv.shopify_products(pages), "shopify", out)
    return spark.read.parquet(join_path(out, "shopify_lines")).select(*pv.LINE_OUTPUT)


def sumup_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    out = new_run_dir(spark, "sumup-feed")
    write_feed(pv.sumup_feed_lines(pages), None, "sumup", out)
    return spark.read.parquet(join_path(out, "sumup_lines")).select(*pv.LINE_OUTPUT)


def provider_catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "provider-catalog")
    path = join_path(out, "provider_products")
    write_by_merchant(pv.provider_catalog(_pages(spark, root)), path)
    return spark.read.parquet(path).select(MERCHANT, "provider", *pv.CATALOG_COLUMNS)


def provider_daily_settlement(spark: SparkSession, root: str) -> DataFrame:
    lines = pv.provider_feed_lines(_pages(spark, root), _merchants(spark, root))
    return settlement.provider_settlement(lines)


def provider_feeds_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of provider merchants from their feeds, own cost rows and stand-in payouts.

    The normalized feed lines are written once to a run folder; the snapshot,
    its sellers and the stand-in payouts all read that table, so the saved
    responses are parsed a single time.
    """
    out = join_path(new_run_dir(spark, "feeds-snapshot"), "provider_lines")
    pv.provider_feed_lines(_pages(spark, root), _merchants(spark, root)).write.parquet(out)
    lines = spark.read.parquet(out)
    canonical = lines.select(*CANONICAL_LINE_COLUMNS)
    sellers = canonical.select(MERCHANT).distinct()
    products = read_table(spark, root, "product_master").join(sellers, MERCHANT, "left_semi")
    payouts = settlement.provider_settlement(lines)
    refunds = read_table(spark, root, "refund_log").where(F.lit(False))
    return reports.executive_snapshot(canonical, products, refunds, payouts)


def square_products_cost_gap(spark: SparkSession, root: str) -> DataFrame:
    """How many square sale lines find a cost row, and the reorder plan that results.

    The normalized lines are written once to a run folder and every count
    reads that table.
    """
    pages = _pages(spark, root)
    out = join_path(new_run_dir(spark, "square-cost-gap"), "square_lines")
    pv.square_lines(pv.square_orders(pages)).select(*CANONICAL_LINE_COLUMNS).write.parquet(out)
    lines = spark.read.parquet(out)
    sellers = lines.select(MERCHANT).distinct()
    products = read_table(spark, root, "product_master").join(sellers, MERCHANT, "left_semi")
    ids = products.where(F.col("product_id").isNotNull()).select(MERCHANT, "product_id").distinct()
    costed = lines.join(ids.withColumn("_hit", F.lit(1)), [MERCHANT, "product_id"], "left")
    per = costed.groupBy(MERCHANT).agg(F.count(F.lit(1)).alias("lines"),
                                       F.count("_hit").alias("costed_lines"))
    items = pv.square_products(pages).groupBy(MERCHANT).agg(
        F.count(F.lit(1)).alias("catalog_items"))
    plan = reorder.reorder_plan(lines, products, budget=500).groupBy(MERCHANT).agg(
        F.count(F.lit(1)).alias("plan_rows"))
    out = per.join(items, MERCHANT, "left").join(plan, MERCHANT, "left")
    return out.select(MERCHANT, F.col("lines").cast("bigint"),
                      F.col("costed_lines").cast("bigint"),
                      F.coalesce("catalog_items", F.lit(0)).cast("bigint").alias("catalog_items"),
                      F.coalesce("plan_rows", F.lit(0)).cast("bigint").alias("plan_rows"))
