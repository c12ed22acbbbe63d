"""Declared schemas of the four point-of-sale tables and their required columns."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Required columns of each uploaded table, as the upload check demands them.
REQUIRED_COLUMNS = {
    "transactions": ["date", "transaction_id", "product_id", "product_name", "category",
                     "quantity", "unit_price", "gross_sales", "discount", "net_sales", "tax",
                     "line_total", "payment_type", "tip_amount"],
    "refunds": ["original_transaction_id", "refund_date", "refund_amount"],
    "payouts": ["covering_sales_date", "gross_card_volume", "processor_fees",
                "net_payout_amount", "payout_date"],
    "products": ["product_id", "product_name", "category", "cogs"],
}

# Columns a file may add beyond the required ones and still keep.
OPTIONAL_COLUMNS = {
    "transactions": [],
    "refunds": ["refund_id", "reason"],
    "payouts": [],
    "products": ["unit_price"],
}

KINDS = ("transactions", "refunds", "payouts", "products")

# Stored table name for each upload kind.
TABLE_OF_KIND = {
    "transactions": "till_lines",
    "refunds": "refund_log",
    "payouts": "card_payouts",
    "products": "product_master",
}

DATE_COLUMNS = {"date", "refund_date", "covering_sales_date", "payout_date"}
MONEY_COLUMNS = {"unit_price", "gross_sales", "discount", "net_sales", "tax", "line_total",
                 "tip_amount", "refund_amount", "gross_card_volume", "processor_fees",
                 "net_payout_amount", "cogs"}
INTEGER_COLUMNS = {"quantity"}


def _field(name: str) -> T.StructField:
    if name in DATE_COLUMNS:
        return T.StructField(name, T.DateType())
    if name in MONEY_COLUMNS:
        return T.StructField(name, MONEY)
    if name in INTEGER_COLUMNS:
        return T.StructField(name, T.LongType())
    if name == "line_no":
        return T.StructField(name, T.IntegerType())
    return T.StructField(name, T.StringType())


def kind_columns(kind: str) -> list[str]:
    """Every column a loaded upload of this kind carries, in table order."""
    order = {
        "transactions": REQUIRED_COLUMNS["transactions"],
        "refunds": ["refund_id", "original_transaction_id", "refund_date", "refund_amount",
                    "reason"],
        "payouts": REQUIRED_COLUMNS["payouts"],
        "products": ["product_id", "product_name", "category", "cogs", "unit_price"],
    }
    return order[kind]


def kind_schema(kind: str) -> T.StructType:
    """Schema of a loaded upload: merchant_id plus the kind's columns."""
    return T.StructType([T.StructField("merchant_id", T.StringType())]
                        + [_field(c) for c in kind_columns(kind)])


TILL_LINES = T.StructType(
    [T.StructField("merchant_id", T.StringType())]
    + [_field(c) for c in ["date", "transaction_id", "line_no", "product_id", "product_name",
                           "category", "quantity", "unit_price", "gross_sales", "discount",
                           "net_sales", "tax", "line_total", "payment_type", "tip_amount"]])
REFUND_LOG = T.StructType(
    [T.StructField("merchant_id", T.StringType())]
    + [_field(c) for c in ["refund_id", "original_transaction_id", "refund_date",
                           "refund_amount", "reason"]])
CARD_PAYOUTS = T.StructType(
    [T.StructField("merchant_id", T.StringType())]
    + [_field(c) for c in REQUIRED_COLUMNS["payouts"]])
PRODUCT_MASTER = T.StructType(
    [T.StructField("merchant_id", T.StringType())]
    + [_field(c) for c in ["product_id", "product_name", "category", "cogs", "unit_price"]])

TABLE_SCHEMAS = {
    "till_lines": TILL_LINES,
    "refund_log": REFUND_LOG,
    "card_payouts": CARD_PAYOUTS,
    "product_master": PRODUCT_MASTER,
}

# Canonical sale-line columns produced by the provider normalizers.
CANONICAL_LINE_COLUMNS = ["merchant_id", "date", "transaction_id", "product_id", "product_name",
                          "category", "quantity", "unit_price", "gross_sales", "discount",
                          "net_sales", "tax", "line_total", "payment_type", "tip_amount"]
