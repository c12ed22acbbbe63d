"""The nightly job: all four cash questions for every merchant in one run.

It writes each answer as its own table (snapshot, drains, lowest margins,
reorder plan and summary, clearance estimate and total), then joins the
written answers into one overview row per merchant.  Every table is
overwritten whole on each run, so a rerun replaces each merchant's results
and never appends; the tables are not split into per-merchant folders, which
would multiply small files.  Derived answers are built from the
written tables, which also cuts the lineage of the long plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.operators import clearance, margins, reorder, reports
from tillflow.operators.summary import LineSummary
from tillflow.session import join_path, new_run_dir
from tillflow.sources.tables import read_pos_tables, read_table

OVERVIEW_COLUMNS = ["merchant_id", "transactions", "gross_sales", "card_sales", "cash_sales",
                    "refunds", "processor_fees", "top_drain", "top_drain_amount", "budget",
                    "spent", "remaining", "first_product", "clearance_cash"]


def _save(df: DataFrame, out: str, name: str) -> DataFrame:
    """Overwrite one answer table whole; every merchant's rows are replaced."""
    path = join_path(out, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_nightly(lines: DataFrame, products: DataFrame, refunds: DataFrame, payouts: DataFrame,
                merchants: DataFrame | None, out: str) -> DataFrame:
    """Write every answer under ``out`` and return the overview read back.

    The sale lines are summarized once and saved; every answer is derived
    from that summary, so the line table is scanned a single time.
    """
    lines = LineSummary.of(lines).save(join_path(out, "line_summary"))
    snapshot = _save(reports.executive_snapshot(lines, products, refunds, payouts), out,
                     "executive_snapshot")
    drains = _save(reports.cash_drains(lines, products, refunds, payouts), out, "cash_drains")
    lowest = _save(margins.lowest_margin_skus(lines, products), out, "lowest_margin_skus")
    report = _save(reports.cash_drain_report_from(drains, lowest), out, "cash_drain_report")
    plan = _save(reorder.reorder_plan(lines, products, merchants), out, "reorder_plan")
    summary = _save(reorder.reorder_summary_from(plan, reorder.budgets_for(lines, merchants)),
                    out, "reorder_summary")
    estimate = _save(clearance.clearance_estimate(lines, products), out, "clearance_estimate")
    total = _save(clearance.clearance_total_from(estimate, lines.sellers()),
                  out, "clearance_total")
    overview = (snapshot.select(MERCHANT, "transactions", "gross_sales", "card_sales",
                                "cash_sales", "refunds", "processor_fees")
                .join(report.select(MERCHANT, "top_drain", "top_drain_amount"), MERCHANT, "left")
                .join(summary.select(MERCHANT, "budget", "spent", "remaining", "first_product"),
                      MERCHANT, "left")
                .join(total.select(MERCHANT, F.col("total").alias("clearance_cash")), MERCHANT,
                      "left"))
    return _save(overview.select(*OVERVIEW_COLUMNS), out, "merchant_overview").select(
        *OVERVIEW_COLUMNS)


def merchant_overview(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly job over the stored tables into a fresh folder; return the overview."""
    t = read_pos_tables(spark, root)
    out = new_run_dir(spark, "nightly")
    return run_nightly(t.lines, t.products, t.refunds, t.payouts,
                       read_table(spark, root, "merchants"), out)
