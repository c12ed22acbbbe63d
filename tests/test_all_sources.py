"""One run over uploads, provider feeds and till tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tillflow.plans import all_sources, feeds, nightly
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.sources import csv_uploads as cu
from tillflow.sources.tables import read_table, table_path
from tillflow.sources.versions import current_folder, new_version

LANDED = ("csv_uploads", "provider_pages", "merchants", *TABLE_SCHEMAS)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _merchants(df):
    return {r.merchant_id for r in df.select("merchant_id").distinct().collect()}


def test_every_source_supplies_its_merchants(spark, odd, scratch):
    overview = {r.merchant_id: r for r in all_sources.run_all_sources(spark, odd, scratch).collect()}
    uploads = read_table(spark, odd, "csv_uploads")
    status = cu.upload_status(uploads)
    loaded = status.where("status = 'loaded'")
    out = current_folder(spark, scratch)
    lines = read_table(spark, out, "till_lines")
    columns = [c for c in lines.columns if c not in ("supplied_by", "line_no")]
    assert _bag(lines.where("supplied_by = 'upload'").select(columns)) == _bag(
        cu.loaded_tables(uploads, status)["transactions"].select(columns))
    payouts = read_table(spark, out, "card_payouts").where("supplied_by = 'feed'").drop("supplied_by")
    assert _bag(payouts) == _bag(feeds.provider_daily_settlement(spark, odd).select(payouts.columns).join(
        loaded.where("kind = 'payouts'"), "merchant_id", "left_anti"))

    fed = _merchants(lines.where("supplied_by = 'feed'"))
    assert fed and {r.lines_from for r in overview.values()} == {"upload", "feed", "till"}
    assert all(overview[m].lines_from == "feed" for m in fed)
    elsewhere = _merchants(loaded) | fed
    stored = {r.merchant_id: tuple(r) for r in nightly.merchant_overview(spark, odd).collect()
              if r.merchant_id not in elsewhere}
    assert stored
    for merchant, row in stored.items():
        assert overview[merchant].lines_from == "till"
        assert (merchant, *tuple(overview[merchant])[2:]) == row


@pytest.fixture()
def small(spark, odd, scratch):
    """Builds a folder of tables with the given till lines and uploaded files, both made up for the tests."""
    def build(name: str, lines: list[tuple], files: list[tuple]) -> str:
        root = f"{scratch}/{name}"
        for table in LANDED:
            read_table(spark, odd, table).where("false").write.parquet(table_path(root, table))
        schema = TABLE_SCHEMAS["till_lines"]
        rows = spark.createDataFrame(lines, "merchant_id string, transaction_id string, product_id string, amount int")
        filled = {"merchant_id": "merchant_id", "transaction_id": "transaction_id", "product_id": "product_id",
                  "product_name": "product_id", "date": "date'2025-01-01'", "quantity": "1"}
        money = dict.fromkeys(("unit_price", "gross_sales", "net_sales", "line_total"), "amount")
        rows.selectExpr(*[f"cast({(filled | money).get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}"
                          for f in schema]).write.mode("overwrite").parquet(table_path(root, "till_lines"))
        landed = spark.createDataFrame(files, "upload_id long, merchant_id string, kind string, content string")
        landed.selectExpr("upload_id", "merchant_id", "kind", "'f.csv' file_name",
                          "timestamp'2025-02-01 00:00:00' uploaded_at", "content").write.mode("overwrite").parquet(
            table_path(root, "csv_uploads"))
        return root

    return build


HEADER = ("date,transaction_id,product_id,product_name,category,quantity,unit_price,gross_sales,"
          "discount,net_sales,tax,line_total,payment_type,tip_amount\n")


def test_empty_uploads_win_and_merchants_disappear(spark, small, scratch):
    lines = [("a", "r1", "p", 5), ("b", "r1", "p", 7), ("c", "r1", "p", 9)]
    undated = "01/02/2025,r9,p,Tea,Drinks,2,3.00,6.00,0,6.00,0,6.00,CASH,0\n"
    costs = "product_id,product_name,category,cogs\np,Tea,Drinks,1.00\n"
    first = small("first", lines, [(1, "b", "transactions", HEADER), (2, "c", "transactions", HEADER + undated),
                                   (3, "c", "products", costs)])
    target = f"{scratch}/lasting"
    found = {r.merchant_id: r for r in all_sources.run_all_sources(spark, first, target).collect()}
    assert set(found) == {"a", "c"}
    # no date of this file can be read, so the pace of sales is unknown
    assert (found["c"].lines_from, found["c"].gross_sales, found["c"].spent, found["c"].clearance_cash) == (
        "upload", 6, 0, 0)
    assert found["c"].first_product is None
    second = small("second", lines[1:2], [])
    with new_version(spark, target) as folder:
        all_sources.merge_sources(spark, second, folder)
    left = read_table(spark, current_folder(spark, target), "till_lines").collect()
    assert [(r.merchant_id, r.supplied_by, r.gross_sales) for r in left] == [("b", "till", 7)]


def test_a_stopped_run_leaves_the_old_tables(spark, scratch):
    assert current_folder(spark, scratch) == scratch
    for value in (1, 2):
        with new_version(spark, scratch) as folder:
            spark.range(value).write.parquet(f"{folder}/t")
    with pytest.raises(RuntimeError), new_version(spark, scratch) as folder:
        spark.range(9).write.parquet(f"{folder}/t")
        raise RuntimeError("stopped")
    assert spark.read.parquet(f"{current_folder(spark, scratch)}/t").count() == 2
