"""Reading CSV files by header name, with the upload conversion rules."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from tillflow.sources.csv_files import MissingColumnsError, ingest_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_messy_products_file(spark, scratch):
    # a made-up upload: index column, blank header, reordered columns, NA tokens, id with zeros
    path = _write(scratch, "products.csv",
                  "Unnamed: 0,cogs,product_name,,product_id,category,unit_price\r\n"
                  '0,0.40,"Espresso, small",x,007,Cafe,2.00\r\n'
                  "1,NA,Latte,y,008,Cafe,N/A\r\n"
                  "2,0.405,Tea,z,009,Cafe,1.80\r\n")
    rows = ingest_csv(spark, path, "products", merchant_id="m1").orderBy("product_id").collect()
    assert [r.product_id for r in rows] == ["007", "008", "009"]
    assert rows[0].product_name == "Espresso, small" and rows[0].cogs == Decimal("0.40")
    assert rows[1].cogs is None and rows[1].unit_price is None and rows[1].bad_columns == []
    assert rows[2].cogs is None and rows[2].bad_columns == ["cogs"]
    assert {r.merchant_id for r in rows} == {"m1"}


def test_quantities_and_dates(spark, scratch):
    header = ("date,transaction_id,product_id,product_name,category,quantity,unit_price,"
              "gross_sales,discount,net_sales,tax,line_total,payment_type,tip_amount\n")
    path = _write(scratch, "tx.csv", header
                  + "2025-01-08,1,A,a,c,2.0,1.00,2.00,0,2.00,0.20,2.20,CARD,abc\n"
                  + "08/01/2025,2,B,b,c,1.5,1.00,1.50,0,1.50,0.15,1.65,CASH,0\n")
    rows = ingest_csv(spark, path, "transactions", merchant_id="m").orderBy("transaction_id").collect()
    assert rows[0].quantity == 2 and rows[0].date == datetime.date(2025, 1, 8)
    assert rows[0].tip_amount is None and rows[0].bad_columns == ["tip_amount"]
    assert rows[1].quantity is None and rows[1].date is None
    assert sorted(rows[1].bad_columns) == ["date", "quantity"]


def test_missing_column_is_named(spark, scratch):
    path = _write(scratch, "refunds.csv", "original_transaction_id,refund_amount\n1,2.00\n")
    with pytest.raises(MissingColumnsError, match="refund_date"):
        ingest_csv(spark, path, "refunds")


def test_a_quoted_cell_may_hold_a_line_break(spark, scratch):
    path = _write(scratch, "products.csv",  # made up for the test
                  'product_id,product_name,category,cogs\r\n1,"Cake\nof the day",Cafe,1.50\r\n2,Tea,Cafe,0.30\r\n')
    rows = ingest_csv(spark, path, "products", merchant_id="m1").orderBy("product_id").collect()
    assert [(r.product_name, r.category, r.cogs) for r in rows] == [
        ("Cake\nof the day", "Cafe", Decimal("1.50")), ("Tea", "Cafe", Decimal("0.30"))]
