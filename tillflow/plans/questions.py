"""The cash questions as jobs over a warehouse folder.

Each function takes a session and the folder holding the stored tables (see
:mod:`tillflow.sources.tables`) and returns the answer as a lazy DataFrame,
so callers choose whether to show, write or join it further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import MERCHANT
from tillflow.operators import (advice, approx, baskets, briefs, cash_flow, clearance, forecast, health,
                                margins, pricing, refunds, reorder, reports, sampling, scenarios, settlement)
from tillflow.session import join_path, new_run_dir
from tillflow.sources.sinks import written
from tillflow.sources.tables import read_pos_tables, read_table


def line_margins(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return margins.line_margins(t.lines, t.products)


def executive_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reports.executive_snapshot(t.lines, t.products, t.refunds, t.payouts)


def cash_drains(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reports.cash_drains(t.lines, t.products, t.refunds, t.payouts)


def sku_margins(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return margins.sku_margins(t.lines, t.products)


def lowest_margin_skus(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return margins.lowest_margin_skus(t.lines, t.products)


def sales_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_period(read_table(spark, root, "till_lines"))


def sku_profit_velocity(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reorder.sku_profit_velocity(t.lines, t.products).drop("days")


def reorder_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reorder.reorder_ranking(t.lines, t.products)


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reorder.reorder_plan(t.lines, t.products, read_table(spark, root, "merchants"))


def reorder_plan_at_budget(spark: SparkSession, root: str) -> DataFrame:
    """Reorder plans for the budgets that merchants ask about."""
    t = read_pos_tables(spark, root)
    return reorder.reorder_plan_at_budget(t.lines, t.products, read_table(spark, root, "budget_requests"))


def reorder_summary(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reorder.reorder_summary(t.lines, t.products, read_table(spark, root, "merchants"))


def reorder_budget_sweep(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reorder.reorder_budget_sweep(t.lines, t.products)


def sku_unit_velocity(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return clearance.sku_unit_velocity(t.lines, t.products).drop("days")


def median_unit_price(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return clearance.median_unit_price(t.lines, t.products)


def slow_movers(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return clearance.slow_movers(t.lines, t.products).drop("days")


def clearance_estimate(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return clearance.clearance_estimate(t.lines, t.products)


def clearance_total(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cash a clearance frees; the estimate of each product is written under ``out``."""
    t = read_pos_tables(spark, root)
    estimate = written(clearance.clearance_estimate(t.lines, t.products),
                        join_path(out or new_run_dir(spark, "clearance"), "clearance_estimate"))
    return clearance.clearance_total_from(estimate, t.lines.select(MERCHANT).distinct())


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_breakdown(read_table(spark, root, "till_lines"))


def business_totals(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reports.business_totals(t.lines, t.refunds, t.payouts)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(read_table(spark, root, "till_lines"))


def data_status(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return reports.data_status(read_table(spark, root, "merchants"), t.lines, t.refunds,
                               t.payouts, t.products)


def cash_drain_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The report; the ranked drains and worst products behind it are written under ``out``."""
    t = read_pos_tables(spark, root)
    out = out or new_run_dir(spark, "cash-drains")
    drains = written(reports.cash_drains(t.lines, t.products, t.refunds, t.payouts), join_path(out, "cash_drains"))
    lowest = written(margins.lowest_margin_skus(t.lines, t.products), join_path(out, "lowest_margin_skus"))
    return reports.cash_drain_report_from(drains, lowest)


def daily_settlement(spark: SparkSession, root: str) -> DataFrame:
    return settlement.daily_settlement(read_table(spark, root, "till_lines"))


def payout_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return settlement.payout_reconciliation(read_table(spark, root, "till_lines"),
                                            read_table(spark, root, "card_payouts"))


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_lines(read_table(spark, root, "till_lines"), preset="square")


def price_lines_sumup(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_lines_sumup(read_table(spark, root, "till_lines"))


def category_vat(spark: SparkSession, root: str) -> DataFrame:
    return pricing.category_vat(read_table(spark, root, "till_lines"))


def extract_vat(spark: SparkSession, root: str) -> DataFrame:
    return pricing.extract_vat(read_table(spark, root, "till_lines"))


def systematic_refund_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.systematic_refund_sample(read_table(spark, root, "till_lines"))


def fraction_refund_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.fraction_refund_sample(read_table(spark, root, "till_lines"))


def sales_drop_scenario(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return scenarios.sales_drop_scenario(t.lines, t.products, t.refunds, t.payouts,
                                         read_table(spark, root, "merchants"))


def approx_distinct_receipts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_receipts(read_table(spark, root, "till_lines"))


def approx_median_unit_price(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_unit_price(read_table(spark, root, "till_lines"))


def advice_sections(spark: SparkSession, root: str) -> DataFrame:
    return advice.advice_sections(read_table(spark, root, "advice_texts"))


def merchant_briefs(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return briefs.merchant_briefs(t.lines, t.products, t.refunds, t.payouts,
                                  read_table(spark, root, "merchants"))


def category_margin_mix(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return margins.category_margin_mix(t.lines, t.products)


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    t = read_pos_tables(spark, root)
    return refunds.refund_rate_by_product(t.lines, t.refunds)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that sell on the same receipt, for bundles."""
    return baskets.bought_together(read_table(spark, root, "till_lines"))


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for the last seven days of each merchant, beside what was really sold."""
    return forecast.daily_sales_forecast(read_table(spark, root, "till_lines"))


def daily_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Money in and out per day, with a running balance."""
    t = read_pos_tables(spark, root)
    return cash_flow.daily_cash_flow(t.lines, t.payouts, t.refunds)


def table_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Faults in the tables that distort other answers."""
    t = read_pos_tables(spark, root)
    return health.table_health_report(t.lines, t.products, t.refunds)
