"""Reorder planning: profit velocity per product and a budgeted purchase plan.

The plan walks a merchant's products from the best gross profit per day
down, buying up to five days of sales of each while money lasts, and keeps
walking past products it cannot afford so that cheaper ones further down are
still bought.  Ranked products stream through a task in order, and each batch
is bought in a few rounds of running sums (see :func:`buy_along`), so a
catalog of any length needs neither an array of its own nor a step per product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import EXACT, ceil_div, cents, div_half_even, from_cents, money
from tillflow.operators.summary import summarize

DEFAULT_BUDGET = 500
COVER_DAYS = 5
BUDGET_LADDER = (50, 100, 250, 500, 1000, 2500)


def sku_profit_velocity(lines, products: DataFrame) -> DataFrame:
    """Units and gross profit per day of each costed product.

    One row per (merchant, product id, name, cost): a product listed with two
    costs forms two rows.  Days come from the merchant's whole sales period.
    """
    summary = summarize(lines)
    sales = (summary.sales
             .where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()))
    costs = (products.where(F.col("product_id").isNotNull() & F.col("cogs").isNotNull())
             .select(MERCHANT, "product_id", "cogs"))
    per_cost_row = sales.join(costs, [MERCHANT, "product_id"], "inner").select(
        MERCHANT, "product_id", "product_name", "cogs", "qty",
        (F.col("qp_dn") - F.col("disc_dn") - F.col("q_dn") * F.col("cogs")).alias("gp_row"))
    grouped = per_cost_row.groupBy(MERCHANT, "product_id", "product_name", "cogs").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        money(F.coalesce(F.sum("gp_row"), F.lit(0))).alias("gp"))
    days = summary.period().select(MERCHANT, "days")
    return (grouped.join(days, MERCHANT, "left")
            .withColumn("qty_per_day", F.col("qty").cast("double") / F.col("days"))
            .withColumn("gp_per_day", F.col("gp").cast("double") / F.col("days"))
            .select(MERCHANT, "product_id", "product_name", "cogs", "qty", "gp",
                    "qty_per_day", "gp_per_day", "days"))


def rank_order() -> list:
    """Best gross profit per day first, then units per day, then the product keys."""
    return [F.col("gp_per_day").desc(), F.col("qty_per_day").desc(),
            F.col("product_id"), F.col("product_name"), F.col("cogs")]


def reorder_ranking(lines, products: DataFrame, keep_days: bool = False) -> DataFrame:
    """Costed products ranked by gross profit per day, then units per day."""
    velocity = sku_profit_velocity(lines, products)
    ranked = velocity.withColumn(
        "rank", F.row_number().over(Window.partitionBy(MERCHANT).orderBy(*rank_order())))
    cols = [MERCHANT, "rank", "product_id", "product_name", "cogs", "qty", "gp",
            "qty_per_day", "gp_per_day"]
    return ranked.select(*cols, *(["days"] if keep_days else []))


def merchant_budgets(merchants: DataFrame | None, default=DEFAULT_BUDGET) -> DataFrame | None:
    if merchants is None:
        return None
    return merchants.select(MERCHANT, money(F.col("reorder_budget")).alias("budget"))


def buy_along(costs: np.ndarray, targets: np.ndarray, money_left: int) -> tuple[np.ndarray, int]:
    """Units bought of each product in turn, and the money left, all in cents.

    While the money left lies between a power of two and its double, every
    cheaper product is affordable, so a running sum buys them all.  A round
    ends when less than that power is left, which buying a single dearer
    product brings about at once.  There are no more rounds than the budget
    has binary digits.
    """
    units = np.zeros(len(costs), np.int64)
    at = 0
    while at < len(costs) and money_left > 0:
        power = 1 << (money_left.bit_length() - 1)
        cost, target = costs[at:], np.minimum(targets[at:], money_left // costs[at:] + 1)
        cheap = cost < power
        spend = np.where(cheap, target * cost, 0)
        before = money_left - np.cumsum(spend) + spend
        ends = np.where(cheap, before - spend < power, cost <= before)
        last = int(ends.argmax()) if ends.any() else len(cost)
        units[at:at + last] = np.where(cheap, target, 0)[:last]
        if last == len(cost):
            return units, money_left - int(spend.sum())
        bought = min(int(target[last]), int(before[last]) // int(cost[last]))
        units[at + last] = bought
        money_left = int(before[last]) - bought * int(cost[last])
        at += last + 1
    return units, money_left


def _walk(keys: list[str]):
    """A task function over rows sorted by walk and rank; a walk may go on in the next batch."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, left = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.select(keys).to_pandas()
            costs, targets, budgets = (batch[c].to_numpy() for c in ("cogs_c", "target", "budget_c"))
            starts = np.flatnonzero((names != names.shift()).any(axis=1))
            units = np.zeros(batch.num_rows, np.int64)
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
                name = tuple(names.iloc[start])
                if name != current:
                    current, left = name, int(budgets[start])
                units[start:end], left = buy_along(costs[start:end], targets[start:end], left)
            yield batch.set_column(batch.schema.get_field_index("target"), "target", pa.array(units)).filter(
                pa.array(units > 0))

    return walk


def plan_purchases(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Purchases from ranked products that carry ``budget`` and ``days``.

    ``keys`` identify one walk (the merchant, plus the budget for a sweep).
    Returns the bought products with ``buy`` units.  Without any dated sale the
    pace of sales is unknown and nothing is bought.
    """
    target = F.when(F.col("qty") > 0,
                    F.greatest(F.lit(1).cast(EXACT),
                               ceil_div(F.col("qty") * COVER_DAYS, F.col("days"))))
    walks = (ranked.where((F.col("cogs") > 0) & (F.col("cogs") <= F.col("budget")) & F.col("days").isNotNull())
             .select(*keys, "rank", "product_id", "product_name", "cogs", "gp", "qty",
                     cents(F.col("cogs")).cast("bigint").alias("cogs_c"),
                     F.coalesce(target, F.lit(1)).cast("bigint").alias("target"),
                     cents(F.col("budget")).cast("bigint").alias("budget_c"))
             .repartition(*keys).sortWithinPartitions(*keys, "rank"))
    bought = walks.mapInArrow(_walk(keys), walks.schema)
    return bought.drop("cogs_c", "budget_c").withColumnRenamed("target", "buy")


def plan_rows(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Plan rows with step numbers, spend and weekly profit uplift."""
    rows = plan_purchases(ranked, keys)
    uplift_c = div_half_even(F.col("buy") * cents(F.col("gp")),
                             F.greatest(F.lit(1), F.col("qty")))
    step = F.row_number().over(Window.partitionBy(*keys).orderBy("rank"))
    return rows.select(
        *keys, step.alias("step"), "product_id", "product_name",
        F.col("cogs").alias("unit_cogs"),
        F.col("buy").cast("bigint").alias("suggested_qty"),
        money(F.col("buy") * F.col("cogs")).alias("budget_spend"),
        from_cents(uplift_c).alias("est_gp_uplift_week"))


def _with_budget(ranked: DataFrame, merchants: DataFrame | None, budget=None) -> DataFrame:
    default = money(F.lit(DEFAULT_BUDGET if budget is None else budget))
    if merchants is None or budget is not None:
        return ranked.withColumn("budget", default)
    budgets = merchant_budgets(merchants)
    return (ranked.join(budgets, MERCHANT, "left")
            .withColumn("budget", F.coalesce(F.col("budget"), default)))


def reorder_plan(lines, products: DataFrame, merchants: DataFrame | None = None,
                 budget=None) -> DataFrame:
    """Per merchant, units of its best products to buy within its budget.

    The budget is the merchant's ``reorder_budget`` (500.00 when unknown), or
    ``budget`` for every merchant when given.
    """
    ranked = _with_budget(reorder_ranking(lines, products, keep_days=True), merchants, budget)
    return plan_rows(ranked, [MERCHANT])


def reorder_plan_at_budget(lines, products: DataFrame, requests: DataFrame) -> DataFrame:
    """A whole reorder plan for every row of ``requests`` (request_id, merchant_id, budget).

    A null budget means 500.00.  Requests stand alone, also several of one
    merchant; one without an affordable product or sale lines has no rows.
    """
    asked = requests.select("request_id", MERCHANT, F.coalesce(
        money(F.col("budget")), money(F.lit(DEFAULT_BUDGET))).alias("budget")).where("budget > 0")
    ranked = reorder_ranking(lines, products, keep_days=True).join(asked, MERCHANT)
    return plan_rows(ranked, ["request_id", MERCHANT])


def budgets_for(lines, merchants: DataFrame | None, budget=None) -> DataFrame:
    """The budget of every merchant with sales lines."""
    sellers = summarize(lines).sellers()
    return _with_budget(sellers, merchants, budget)


def reorder_summary_from(plan: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spend, money left, first product and weekly profit of each merchant's plan."""
    agg = plan.groupBy(MERCHANT).agg(
        money(F.sum("budget_spend")).alias("spent"),
        F.count(F.lit(1)).alias("products_bought"),
        F.sum("suggested_qty").alias("units"),
        money(F.sum("est_gp_uplift_week")).alias("est_weekly_profit"),
        F.min_by("product_name", "step").alias("first_product"))
    out = budgets.join(agg, MERCHANT, "left")
    spent = money(F.coalesce(F.col("spent"), F.lit(0)))
    return out.select(
        MERCHANT, "budget", spent.alias("spent"),
        money(F.col("budget") - spent).alias("remaining"),
        F.when(F.col("budget") > 0,
               spent.cast("double") / F.col("budget").cast("double") * 100).alias("pct_used"),
        "first_product",
        F.coalesce(F.col("products_bought"), F.lit(0)).cast("bigint").alias("products_bought"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        money(F.coalesce(F.col("est_weekly_profit"), F.lit(0))).alias("est_weekly_profit"))


def reorder_summary(lines, products: DataFrame, merchants: DataFrame | None = None,
                    budget=None) -> DataFrame:
    summary = summarize(lines)
    plan = reorder_plan(summary, products, merchants, budget)
    return reorder_summary_from(plan, budgets_for(summary, merchants, budget))


def reorder_budget_sweep(lines, products: DataFrame,
                         ladder: tuple[int, ...] = BUDGET_LADDER) -> DataFrame:
    """Plan outcomes per merchant for each budget of a ladder.

    The ladder is attached with ``explode`` of a literal array, so each ranked
    product row fans out to one row per budget without a join.
    """
    summary = summarize(lines)
    ladder_col = F.array(*[money(F.lit(b)) for b in ladder])
    ranked = (reorder_ranking(summary, products, keep_days=True)
              .withColumn("budget", F.explode(ladder_col)))
    plan = plan_rows(ranked, [MERCHANT, "budget"])
    agg = plan.groupBy(MERCHANT, "budget").agg(
        money(F.sum("budget_spend")).alias("spent"),
        F.count(F.lit(1)).alias("products_bought"),
        F.sum("suggested_qty").alias("units"),
        money(F.sum("est_gp_uplift_week")).alias("est_weekly_profit"))
    grid = summary.sellers().withColumn("budget", F.explode(ladder_col))
    out = grid.join(agg, [MERCHANT, "budget"], "left")
    spent = money(F.coalesce(F.col("spent"), F.lit(0)))
    return out.select(
        MERCHANT, "budget", spent.alias("spent"), money(F.col("budget") - spent).alias("remaining"),
        F.coalesce(F.col("products_bought"), F.lit(0)).cast("bigint").alias("products_bought"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        money(F.coalesce(F.col("est_weekly_profit"), F.lit(0))).alias("est_weekly_profit"))
