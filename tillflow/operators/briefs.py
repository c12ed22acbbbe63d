"""Per-merchant text briefs, ready to hand to a language model in batch.

One brief per merchant with sales: the period and headline totals, sales by
payment type, the best sellers, the best-selling catalog items with cost and
price, and the result of the question asked.  Labels come in English
(default), Italian or Spanish, chosen by the merchant's ``language``.  Every
list in a brief is bounded: payment types are few, and best sellers and
catalog items are top-k lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.operators import clearance, reorder, reports

# Labels of a brief in each supported language.
LABELS = {
    "English": {"title": "Business summary", "period": "Period", "days": "days",
                "receipts": "Receipts", "lines": "Sale lines",
                "revenue": "Revenue (tax included)", "discounts": "Discounts",
                "refunds": "Refunds", "fees": "Processor fees",
                "payments": "Sales by payment type", "top": "Best sellers (units)",
                "catalog": "Best-selling catalog items (category, cost, price)",
                "result": "Result"},
    "Italian": {"title": "Riepilogo attività", "period": "Periodo", "days": "giorni",
                "receipts": "Scontrini", "lines": "Righe di vendita",
                "revenue": "Incasso (IVA inclusa)", "discounts": "Sconti",
                "refunds": "Rimborsi", "fees": "Commissioni",
                "payments": "Vendite per metodo di pagamento", "top": "Più venduti (unità)",
                "catalog": "Articoli più venduti a catalogo (categoria, costo, prezzo)",
                "result": "Risultato"},
    "Spanish": {"title": "Resumen del negocio", "period": "Periodo", "days": "días",
                "receipts": "Tickets", "lines": "Líneas de venta",
                "revenue": "Ingresos (impuestos incluidos)", "discounts": "Descuentos",
                "refunds": "Reembolsos", "fees": "Comisiones",
                "payments": "Ventas por método de pago", "top": "Más vendidos (unidades)",
                "catalog": "Artículos de catálogo más vendidos (categoría, coste, precio)",
                "result": "Resultado"},
}
QUESTIONS = ("executive_summary", "cash_drains", "reorder", "free_up_cash")


def _label(key: str) -> Column:
    lang = F.coalesce(F.col("language"), F.lit("English"))
    expr = F.lit(LABELS["English"][key])
    for language, labels in LABELS.items():
        if language != "English":
            expr = F.when(lang == language, F.lit(labels[key])).otherwise(expr)
    return expr


def _eur(c: Column) -> Column:
    return F.concat(F.lit("€"), F.format_number(c, 2))


def _question_result(question: str, lines: DataFrame, products: DataFrame, refunds: DataFrame,
                     payouts: DataFrame, merchants: DataFrame | None) -> DataFrame:
    if question == "cash_drains":
        rep = reports.cash_drain_report(lines, products, refunds, payouts)
        return rep.select(MERCHANT, F.concat_ws(" ", "headline", "quick_win", "action")
                          .alias("result"))
    if question == "reorder":
        s = reorder.reorder_summary(lines, products, merchants)
        return s.select(MERCHANT, F.format_string(
            "budget %s, spend %s on %d products (%d units), first %s, weekly profit %s",
            F.col("budget").cast("string"), F.col("spent").cast("string"),
            "products_bought", "units", F.coalesce("first_product", F.lit("-")),
            F.col("est_weekly_profit").cast("string")).alias("result"))
    if question == "free_up_cash":
        t = clearance.clearance_total(lines, products)
        return t.select(MERCHANT, F.format_string(
            "clearing %d slow movers frees %s", "products", F.col("total").cast("string"))
            .alias("result"))
    if question == "executive_summary":
        s = reports.executive_snapshot(lines, products, refunds, payouts)
        return s.select(MERCHANT, F.format_string(
            "items %d, card %s, cash %s, tips %s, net payouts %s", "items_sold",
            F.col("card_sales").cast("string"), F.col("cash_sales").cast("string"),
            F.col("tips").cast("string"), F.col("net_payouts").cast("string")).alias("result"))
    raise ValueError(f"unknown question {question!r}; use one of {QUESTIONS}")


def merchant_briefs(lines: DataFrame, products: DataFrame, refunds: DataFrame,
                    payouts: DataFrame, merchants: DataFrame | None = None,
                    question: str = "executive_summary", top_k: int = 3,
                    catalog_k: int = 10) -> DataFrame:
    """One brief per merchant with sales lines: ``merchant_id, language, question, brief``."""
    totals = reports.business_totals(lines, refunds, payouts)
    pay = reports.payment_breakdown(lines).groupBy(MERCHANT).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("payment_type", "amount"))),
        lambda x: F.concat(x["payment_type"], F.lit(" "), _eur(x["amount"]))), "; ")
        .alias("payments"))
    top = reports.top_products(lines, top_k).groupBy(MERCHANT).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "product_name", "units"))),
        lambda x: F.concat(x["product_name"], F.lit(" ("), x["units"].cast("string"),
                           F.lit(")"))), "; ").alias("top"))
    sold = (lines.where(F.col("product_id").isNotNull())
            .groupBy(MERCHANT, "product_id").agg(F.sum("quantity").alias("units")))
    items = (products.where(F.col("product_id").isNotNull())
             .join(sold, [MERCHANT, "product_id"], "inner")
             .withColumn("_r", F.row_number().over(Window.partitionBy(MERCHANT).orderBy(
                 F.col("units").desc(), "product_id", "product_name", "cogs")))
             .where(F.col("_r") <= catalog_k))
    catalog = items.groupBy(MERCHANT).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_r", "product_name", "category", "cogs",
                                             "unit_price"))),
        lambda x: F.format_string("%s (%s, %s, %s)", F.coalesce(x["product_name"], F.lit("?")),
                                  F.coalesce(x["category"], F.lit("?")),
                                  F.coalesce(x["cogs"].cast("string"), F.lit("?")),
                                  F.coalesce(x["unit_price"].cast("string"), F.lit("?")))),
        "; ").alias("catalog"))
    result = _question_result(question, lines, products, refunds, payouts, merchants)
    lang = (merchants.select(MERCHANT, "language") if merchants is not None
            else totals.select(MERCHANT).withColumn("language", F.lit(None).cast("string")))
    joined = (totals.join(pay, MERCHANT, "left").join(top, MERCHANT, "left")
              .join(catalog, MERCHANT, "left").join(result, MERCHANT, "left")
              .join(lang, MERCHANT, "left"))
    nl = F.lit("\n")
    brief = F.concat(
        _label("title"), nl,
        _label("period"), F.lit(": "), F.coalesce(F.col("first_day").cast("string"), F.lit("?")),
        F.lit(" - "), F.coalesce(F.col("last_day").cast("string"), F.lit("?")), F.lit(" ("),
        F.coalesce(F.col("days").cast("string"), F.lit("?")), F.lit(" "), _label("days"),
        F.lit(")"), nl,
        _label("receipts"), F.lit(": "), F.format_number("transactions", 0), F.lit("; "),
        _label("lines"), F.lit(": "), F.format_number("line_count", 0), nl,
        _label("revenue"), F.lit(": "), _eur(F.col("revenue")), nl,
        _label("discounts"), F.lit(": "), _eur(F.col("discounts")), nl,
        _label("refunds"), F.lit(": "), _eur(F.col("refunds")), nl,
        _label("fees"), F.lit(": "), _eur(F.col("fees")), nl,
        _label("payments"), F.lit(": "), F.coalesce("payments", F.lit("-")), nl,
        _label("top"), F.lit(": "), F.coalesce("top", F.lit("-")), nl,
        _label("catalog"), F.lit(": "), F.coalesce("catalog", F.lit("-")), nl,
        _label("result"), F.lit(" ("), F.lit(question), F.lit("): "),
        F.coalesce("result", F.lit("-")))
    return joined.select(MERCHANT, F.coalesce("language", F.lit("English")).alias("language"),
                         F.lit(question).alias("question"), brief.alias("brief"))
