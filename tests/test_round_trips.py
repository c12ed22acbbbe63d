"""Uploads of any width, texts that CSV could confuse, and profits with unknown operands."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillflow.operators import margins, pricing, reorder
from tillflow.schemas import REQUIRED_COLUMNS
from tillflow.sources import csv_uploads as cu

UPLOAD = "upload_id long, merchant_id string, kind string, file_name string, uploaded_at timestamp, content string"


@pytest.mark.parametrize("width", [70, 300])
def test_required_columns_may_stand_past_many_others(spark, width):
    required = REQUIRED_COLUMNS["products"]
    extra = [f"x{i}" for i in range(width - len(required))]
    # made-up catalog file: the required columns come last
    line = ",".join(["1"] * len(extra) + ["7" if c == "cogs" else f'"{c}, ""a"""' for c in required])
    content = ",".join(extra + required) + "\r\n" + line + "\r\n\r\n"
    uploads = spark.createDataFrame([(1, "m", "products", "p.csv", dt.datetime(2025, 1, 1), content)], UPLOAD)
    assert cu.csv_header_check(uploads).first().accepted
    row = cu.loaded_tables(uploads)["products"].first()
    assert row.product_id == 'product_id, "a"' and row.cogs == 7


def test_a_quoted_line_feed_stays_in_its_cell(spark):
    required = REQUIRED_COLUMNS["products"]
    content = ",".join(required) + "\n" + ",".join("1" if c == "cogs" else '"a\nb"' for c in required) + "\n"
    uploads = spark.createDataFrame([(1, "m", "products", "p.csv", dt.datetime(2025, 1, 1), content)], UPLOAD)
    rows = cu.loaded_tables(uploads)["products"].collect()
    assert [r.product_id for r in rows] == ["a\nb"]


def test_summed_profit_equals_the_lines_with_unknown_operands(spark, sf001):
    from pyspark.sql import functions as F

    from tillflow.sources.tables import read_pos_tables
    t = read_pos_tables(spark, sf001)
    lines = t.lines
    for i, name in enumerate(("quantity", "unit_price", "discount")):
        lines = lines.withColumn(name, F.when(F.crc32(F.col("transaction_id")) % 7 != i, F.col(name)))
    each = (margins.line_margins(lines, t.products).where("product_id IS NOT NULL AND product_name IS NOT NULL")
            .groupBy("merchant_id", "product_id", "product_name").agg(F.sum("gross_profit").alias("gp")))
    want = {tuple(r)[:3]: r.gp or 0 for r in each.collect()}
    got = {(r.merchant_id, r.product_id, r.product_name): r.gp for r in margins.sku_margins(lines, t.products).collect()}
    assert got == want


def test_plans_at_asked_budgets_equal_the_merchants_own(spark, sf001):
    from pyspark.sql import functions as F

    from tillflow.sources.tables import read_pos_tables, read_table
    t = read_pos_tables(spark, sf001)
    merchants = read_table(spark, sf001, "merchants")
    asked = merchants.select(F.xxhash64("merchant_id").alias("request_id"), "merchant_id",
                             F.col("reorder_budget").alias("budget"))
    got = reorder.reorder_plan_at_budget(t.lines, t.products, asked).drop("request_id")
    want = reorder.reorder_plan(t.lines, t.products, merchants)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_every_fifteenth_line_is_discounted_before_category_vat(spark):
    lines = spark.createDataFrame(
        [("m", dt.date(2025, 1, 1), "t", i, "p", "Cibo" if i % 2 else None, 1, Decimal("10.00")) for i in range(1, 16)],
        "merchant_id string, date date, transaction_id string, line_no int, product_id string, category string, "
        "quantity long, unit_price decimal(18,2)")
    rows = {r.line_no: r for r in pricing.price_lines_sumup(lines).collect()}
    assert (rows[14].discount, rows[14].tax, rows[14].line_total) == (0, Decimal("2.20"), Decimal("12.20"))
    assert (rows[15].discount, rows[15].net_sales, rows[15].tax) == (Decimal("0.50"), Decimal("9.50"), Decimal("0.95"))
