"""Saved payment-provider API responses: envelopes, record schemas and scans.

``provider_pages`` holds one row per saved response page.  A page is parsed
with ``from_json`` against a declared schema of its envelope and records,
and ``posexplode`` turns the envelope array into one row per record with its
0-based ``position``.  A body that does not parse, or lacks its envelope,
yields no records; JSON nulls and absent fields both read as null.  Filters
on provider and entity reach the Parquet scan before any JSON is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Envelope key of each (provider, entity); None marks a bare top-level array.
ENVELOPES = {
    ("square", "locations"): "locations",
    ("square", "objects"): "objects",
    ("square", "orders"): "orders",
    ("stripe", "charges"): "data",
    ("stripe", "products"): "data",
    ("stripe", "prices"): "data",
    ("shopify", "orders"): "orders",
    ("shopify", "products"): "products",
    ("sumup", "transactions"): None,
}

# Money read from JSON keeps six places so rounding to cents happens once, half to even.
AMOUNT = "decimal(24,6)"
CENTS = "struct<amount: bigint>"

RECORD_SCHEMAS = {
    ("square", "locations"): "struct<id: string, name: string>",
    ("square", "objects"): (
        "struct<id: string, type: string, item_data: struct<name: string, category_name: string,"
        f" variations: array<struct<item_variation_data: struct<price_money: {CENTS}>>>>>"),
    ("square", "orders"): (
        "struct<id: string, created_at: string, location_id: string, source: struct<name: string>,"
        " line_items: array<struct<uid: string, name: string, category_name: string,"
        f" quantity: string, base_price_money: {CENTS}, total_discount_money: {CENTS},"
        f" total_tax_money: {CENTS}>>>"),
    ("stripe", "charges"): (
        "struct<id: string, created: bigint, amount: bigint, description: string,"
        " metadata: map<string, string>, application_fee_amount: bigint,"
        " payment_method_details: struct<type: string>>"),
    ("stripe", "products"): "struct<id: string, name: string, metadata: map<string, string>>",
    ("stripe", "prices"): "struct<product: string, unit_amount: bigint>",
    ("shopify", "orders"): (
        f"struct<id: string, created_at: string, total_discounts: {AMOUNT},"
        f" subtotal_price: {AMOUNT}, line_items: array<struct<id: string, product_id: string,"
        f" title: string, vendor: string, quantity: bigint, price: {AMOUNT},"
        f" tax_lines: array<struct<price: {AMOUNT}>>>>>"),
    ("shopify", "products"): (
        f"struct<title: string, product_type: string, variants: array<struct<id: string,"
        f" price: {AMOUNT}>>>"),
    ("sumup", "transactions"): (
        f"struct<id: string, timestamp: string, amount: {AMOUNT}, currency: string,"
        f" product_summary: string, payment_type: string, tip_amount: {AMOUNT}>"),
}

PAGE_COLUMNS = ["page_id", "merchant_id", "provider", "entity", "period_start", "period_end"]


def _envelope_schema(provider: str, entity: str, record: str) -> str:
    key = ENVELOPES[(provider, entity)]
    return f"array<{record}>" if key is None else f"struct<{key}: array<{record}>>"


def _records_array(provider: str, entity: str, record: str):
    parsed = F.from_json(F.col("body"), _envelope_schema(provider, entity, record))
    key = ENVELOPES[(provider, entity)]
    return parsed if key is None else parsed[key]


def provider_records(pages: DataFrame, provider: str, entity: str) -> DataFrame:
    """Typed records of one provider entity: page columns, ``position`` and struct ``r``."""
    record = RECORD_SCHEMAS[(provider, entity)]
    mine = pages.where((F.col("provider") == provider) & (F.col("entity") == entity))
    return mine.select(*PAGE_COLUMNS, F.posexplode(_records_array(provider, entity, record))
                       .alias("position", "r")).withColumn("position", F.col("position").cast("int"))


def scan_provider_records(pages: DataFrame) -> DataFrame:
    """Every record of every known envelope as JSON text, one row per record.

    One pass over the pages: each page parses only its own envelope.
    """
    records = None
    for (provider, entity) in ENVELOPES:
        match = (F.col("provider") == provider) & (F.col("entity") == entity)
        arr = _records_array(provider, entity, "string")
        records = F.when(match, arr) if records is None else records.when(match, arr)
    return pages.select("page_id", "merchant_id", "provider", "entity",
                        F.posexplode(records).alias("position", "record")).select(
        "page_id", "merchant_id", "provider", "entity", F.col("position").cast("int"), "record")
