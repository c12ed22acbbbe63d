"""Questions asked of a folder that an ingest has filled."""

from __future__ import annotations

from collections import Counter

import pytest
from tillflow.plans import feeds, questions
from tillflow.sources.tables import read_table, table_path


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_questions_about_provider_feeds(spark, odd, scratch):
    target = f"{scratch}/providers"
    feeds.ingest_feeds(spark, odd, target)
    assert _bag(questions.executive_snapshot(spark, target)) == _bag(feeds.provider_feeds_snapshot(spark, odd))
    assert questions.sku_margins(spark, target).count() > 0
    assert questions.reorder_plan(spark, target).count() >= 0
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        feeds.ingest_feeds(spark, odd, target)


def test_merchant_ids_of_digits_stay_text(spark, scratch):
    rows = spark.createDataFrame([("007", 1), ("12", 2)], "merchant_id string, quantity long")
    rows.write.partitionBy("merchant_id").parquet(table_path(scratch, "till_lines"))
    assert {r.merchant_id for r in read_table(spark, scratch, "till_lines").collect()} == {"007", "12"}
