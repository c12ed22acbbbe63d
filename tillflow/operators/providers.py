"""Normalizing provider records into canonical sale lines and catalog rows.

Field rules per provider (``a ?? b`` is b when a is absent or JSON null):

* square orders: one line per line item; money arrives in cents;
* stripe charges: one line per charge, product fields from metadata, tax 8%
  added on top;
* shopify orders: one line per line item; the order discount is spread over
  the lines in proportion to line gross;
* sumup transactions: one line per payment, 22% VAT taken out of the amount.

Instants keep the calendar date of their own offset (the first ten
characters of the ISO text); epoch seconds use the UTC date.  A bad date is
null and the line stays.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import MERCHANT
from tillflow.functions.money import EXACT, div_half_even, from_cents, money, round_money
from tillflow.schemas import CANONICAL_LINE_COLUMNS, MONEY
from tillflow.sources.provider_pages import provider_records

LINE_OUTPUT = ["page_id", "position", "item_position"] + CANONICAL_LINE_COLUMNS
CATALOG_COLUMNS = ["product_id", "product_name", "category", "cogs", "unit_price"]

# Payment sources of Square orders that count as sales.
SQUARE_SOURCES = ["SQUARE_POS", "EXTERNAL_API", "ECOMMERCE_API"]
STRIPE_TAX = Decimal("0.08")
SUMUP_VAT = Decimal("0.22")


def iso_day(text: Column) -> Column:
    """The yyyy-mm-dd date in the first ten characters, or null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


# --- square -----------------------------------------------------------------

def square_orders(pages: DataFrame) -> DataFrame:
    return provider_records(pages, "square", "orders")


def square_locations(pages: DataFrame, merchants: DataFrame | None) -> DataFrame:
    """The ``location`` whose orders count, for every merchant that has one.

    It is ``merchants.square_location_id`` or else the first one listed on
    the merchant's earliest saved locations page.
    """
    first_page = (pages.where((F.col("provider") == "square") & (F.col("entity") == "locations"))
                  .groupBy(MERCHANT).agg(F.min("page_id").alias("first_page")))
    listed = (provider_records(pages, "square", "locations").where(F.col("position") == 0)
              .join(first_page, MERCHANT).where(F.col("page_id") == F.col("first_page"))
              .select(MERCHANT, F.col("r.id").alias("listed_location")))
    if merchants is not None:
        chosen = (merchants.select(MERCHANT, "square_location_id")
                  .join(listed, MERCHANT, "full_outer")
                  .select(MERCHANT, F.coalesce("square_location_id", "listed_location")
                          .alias("location")))
    else:
        chosen = listed.withColumnRenamed("listed_location", "location")
    return chosen.where(F.col("location").isNotNull())


def square_location_filter(orders: DataFrame, pages: DataFrame,
                           merchants: DataFrame | None) -> DataFrame:
    """Orders from the merchant's chosen location and a point-of-sale or API source."""
    return (orders.join(square_locations(pages, merchants), MERCHANT, "inner")
            .where((F.col("r.location_id") == F.col("location"))
                   & F.col("r.source.name").isin(*SQUARE_SOURCES))
            .drop("location"))


def square_lines(orders: DataFrame, *extra: Column) -> DataFrame:
    """One canonical line per line item of each order (money in cents), then ``extra`` columns."""
    items = orders.select("*", F.posexplode(F.col("r.line_items")).alias("item_position", "li"))
    qty = F.coalesce(F.col("li.quantity").try_cast("bigint"), F.lit(1).cast("bigint"))
    unit = _zero(F.col("li.base_price_money.amount")).cast(EXACT) / 100
    gross = unit * qty
    disc = _zero(F.col("li.total_discount_money.amount")).cast(EXACT) / 100
    tax = _zero(F.col("li.total_tax_money.amount")).cast(EXACT) / 100
    order_id = F.coalesce(F.col("r.id"), F.lit(""))
    return items.select(
        "page_id", "position", F.col("item_position").cast("int"), MERCHANT,
        iso_day(F.col("r.created_at")).alias("date"),
        order_id.alias("transaction_id"),
        F.coalesce(F.col("li.uid"), F.concat(order_id, F.lit("_"), F.col("item_position")))
        .alias("product_id"),
        F.coalesce(F.col("li.name"), F.lit("Unknown Item")).alias("product_name"),
        F.coalesce(F.col("li.category_name"), F.lit("Unknown")).alias("category"),
        qty.alias("quantity"),
        money(unit).alias("unit_price"),
        money(gross).alias("gross_sales"),
        money(disc).alias("discount"),
        money(gross - disc).alias("net_sales"),
        money(tax).alias("tax"),
        money(gross - disc + tax).alias("line_total"),
        F.lit("CARD").alias("payment_type"),
        money(F.lit(0)).alias("tip_amount"), *extra)


def square_products(pages: DataFrame) -> DataFrame:
    """Catalog rows of ``ITEM`` objects: price of the first variation, else 0; cost 0."""
    objs = provider_records(pages, "square", "objects").where(F.col("r.type") == "ITEM")
    first = F.try_element_at(F.col("r.item_data.variations"), F.lit(1))
    price = _zero(first["item_variation_data"]["price_money"]["amount"]).cast(EXACT) / 100
    return objs.select(
        MERCHANT, "page_id", "position",
        F.col("r.id").alias("product_id"),
        F.coalesce(F.col("r.item_data.name"), F.lit("Unknown")).alias("product_name"),
        F.coalesce(F.col("r.item_data.category_name"), F.lit("Unknown")).alias("category"),
        money(F.lit(0)).alias("cogs"),
        money(price).alias("unit_price"))


# --- stripe -----------------------------------------------------------------

def stripe_charges(pages: DataFrame) -> DataFrame:
    return provider_records(pages, "stripe", "charges")


def _meta(key: str) -> Column:
    return F.try_element_at(F.col("r.metadata"), F.lit(key))


def stripe_lines(charges: DataFrame, tax_rate: Decimal = STRIPE_TAX) -> DataFrame:
    """One canonical line per charge; every amount rounded to cents half to even."""
    gross_c = _zero(F.col("r.amount")).cast(EXACT)
    qty = F.coalesce(_meta("quantity").try_cast("bigint"), F.lit(1).cast("bigint"))
    rate_num, rate_den = tax_rate.as_integer_ratio()
    unit_c = F.when(qty > 0, div_half_even(gross_c, qty)).otherwise(gross_c)
    tax_c = div_half_even(gross_c * rate_num, F.lit(rate_den))
    total_c = div_half_even(gross_c * (rate_den + rate_num), F.lit(rate_den))
    method = F.coalesce(F.col("r.payment_method_details.type"), F.lit("card"))
    return charges.select(
        "page_id", "position", F.lit(0).alias("item_position"), MERCHANT,
        epoch_day(_zero(F.col("r.created"))).alias("date"),
        F.coalesce(F.col("r.id"), F.lit("")).alias("transaction_id"),
        F.coalesce(_meta("product_id"), F.col("r.id")).alias("product_id"),
        F.coalesce(_meta("product_name"), F.col("r.description"), F.lit("Unknown Item"))
        .alias("product_name"),
        F.coalesce(_meta("category"), F.lit("Unknown")).alias("category"),
        qty.alias("quantity"),
        from_cents(unit_c).alias("unit_price"),
        from_cents(gross_c).alias("gross_sales"),
        money(F.lit(0)).alias("discount"),
        from_cents(gross_c).alias("net_sales"),
        from_cents(tax_c).alias("tax"),
        from_cents(total_c).alias("line_total"),
        F.when(method == "card", F.lit("CARD")).otherwise(F.lit("OTHER")).alias("payment_type"),
        money(F.lit(0)).alias("tip_amount"))


def stripe_charge_fees(charges: DataFrame) -> DataFrame:
    """Fee per charge: the platform fee when set and non-zero, else 2.9% + 0.30."""
    platform = F.col("r.application_fee_amount")
    standard_c = div_half_even(_zero(F.col("r.amount")).cast(EXACT) * 29 + 30000, F.lit(1000))
    fee_c = F.when(platform.isNotNull() & (platform != 0), platform.cast(EXACT)).otherwise(standard_c)
    return charges.select("page_id", "position", MERCHANT, F.col("r.id").alias("charge_id"),
                          from_cents(fee_c).alias("fee"))


def stripe_catalog(pages: DataFrame) -> DataFrame:
    """Each product paired with each of its prices; products without a price drop out."""
    products = provider_records(pages, "stripe", "products")
    prices = (provider_records(pages, "stripe", "prices")
              .select(MERCHANT, F.col("r.product").alias("_product"),
                      F.col("r.unit_amount").alias("_unit_amount")))
    pairs = products.join(prices, (products[MERCHANT] == prices[MERCHANT])
                          & (F.col("r.id") == F.col("_product")), "inner")
    return pairs.select(
        products[MERCHANT].alias(MERCHANT), "page_id", "position",
        F.col("r.id").alias("product_id"),
        F.coalesce(F.col("r.name"), F.lit("Unknown")).alias("product_name"),
        F.coalesce(F.try_element_at(F.col("r.metadata"), F.lit("category")), F.lit("Unknown"))
        .alias("category"),
        money(F.lit(0)).alias("cogs"),
        money(_zero(F.col("_unit_amount")).cast(EXACT) / 100).alias("unit_price"))


# --- shopify ----------------------------------------------------------------

def shopify_orders(pages: DataFrame) -> DataFrame:
    return provider_records(pages, "shopify", "orders")


def _micro(c: Column) -> Column:
    """An amount with at most six places as a whole number of millionths."""
    return (c * 1000000).cast(EXACT)


def _item_gross(li: Column) -> Column:
    return _zero(li["price"]) * F.coalesce(li["quantity"], F.lit(1))


def _signed_div_half_even(num: Column, den: Column) -> Column:
    return F.when(den > 0, div_half_even(num, den)).when(den < 0, div_half_even(-num, -den))


def shopify_discount_allocation(orders: DataFrame, basis: str = "subtotal") -> DataFrame:
    """Order discount spread over line items in proportion to line gross.

    The share of a line is discount x line gross / subtotal; an absent
    subtotal gives each line the whole discount, a zero one falls back to
    the sum of line gross.  ``basis="lines"`` always divides by the sum of
    line gross, so shares add up to the discount.  Computed on the order's
    item array, so no shuffle.
    """
    if basis not in ("subtotal", "lines"):
        raise ValueError("basis must be 'subtotal' or 'lines'")
    line_sum = F.aggregate(F.col("r.line_items"), F.lit(0).cast("decimal(38,6)"),
                           lambda acc, li: acc + _item_gross(li))
    items = orders.select("*", line_sum.alias("_lines_gross"),
                          F.posexplode(F.col("r.line_items")).alias("item_position", "li"))
    line_gross = _item_gross(F.col("li"))
    sub = F.col("r.subtotal_price")
    subtotal = (F.when(sub.isNull(), line_gross)
                .when(sub == 0, F.col("_lines_gross"))
                .otherwise(sub))
    if basis == "lines":
        subtotal = F.col("_lines_gross")
    disc = _zero(F.col("r.total_discounts"))
    # discount x gross / subtotal in cents, from amounts scaled to whole millionths
    share_c = _signed_div_half_even(_micro(disc) * _micro(line_gross),
                                    _micro(subtotal) * 10000)
    discount = F.when(line_gross > 0, F.coalesce(share_c, F.lit(0))).otherwise(F.lit(0))
    return items.select(
        "*", round_money(line_gross).alias("line_gross"), round_money(subtotal).alias("subtotal"),
        from_cents(discount).alias("discount"))


def shopify_lines(orders: DataFrame) -> DataFrame:
    """One canonical line per line item with its allocated discount."""
    alloc = shopify_discount_allocation(orders)
    qty = F.coalesce(F.col("li.quantity"), F.lit(1).cast("bigint"))
    price = _zero(F.col("li.price"))
    gross = price * qty
    tax = F.coalesce(F.aggregate(F.col("li.tax_lines"), F.lit(0).cast("decimal(38,6)"),
                                 lambda acc, t: acc + _zero(t["price"])), F.lit(0))
    net = gross - F.col("discount")
    order_id = F.coalesce(F.col("r.id"), F.lit(""))
    return alloc.select(
        "page_id", "position", F.col("item_position").cast("int"), MERCHANT,
        iso_day(F.col("r.created_at")).alias("date"),
        order_id.alias("transaction_id"),
        F.coalesce(F.col("li.product_id"),
                   F.concat(order_id, F.lit("_"), F.coalesce(F.col("li.id"), F.lit(""))))
        .alias("product_id"),
        F.coalesce(F.col("li.title"), F.lit("Unknown Item")).alias("product_name"),
        F.coalesce(F.col("li.vendor"), F.lit("Unknown")).alias("category"),
        qty.alias("quantity"),
        price.cast(MONEY).alias("unit_price"),
        round_money(gross).alias("gross_sales"),
        F.col("discount"),
        round_money(net).alias("net_sales"),
        round_money(tax).alias("tax"),
        round_money(net + tax).alias("line_total"),
        F.lit("CARD").alias("payment_type"),
        money(F.lit(0)).alias("tip_amount"))


def shopify_products(pages: DataFrame) -> DataFrame:
    """One catalog row per product variant, cost 0."""
    products = provider_records(pages, "shopify", "products")
    variants = products.select("*", F.posexplode(F.col("r.variants")).alias("variant_position", "v"))
    return variants.select(
        MERCHANT, "page_id", "position", F.col("variant_position").cast("int"),
        F.col("v.id").alias("product_id"),
        F.coalesce(F.col("r.title"), F.lit("Unknown")).alias("product_name"),
        F.coalesce(F.col("r.product_type"), F.lit("Unknown")).alias("category"),
        money(F.lit(0)).alias("cogs"),
        _zero(F.col("v.price")).cast(MONEY).alias("unit_price"))


# --- sumup ------------------------------------------------------------------

def sumup_transactions_records(pages: DataFrame) -> DataFrame:
    return provider_records(pages, "sumup", "transactions")


def sumup_lines(txns: DataFrame, vat: Decimal = SUMUP_VAT) -> DataFrame:
    """One canonical line per payment, quantity 1, VAT extracted from the amount."""
    amount = _micro(_zero(F.col("r.amount")))
    num, den = vat.as_integer_ratio()
    whole = from_cents(div_half_even(amount, F.lit(10000)))
    tax_c = div_half_even(amount * num, F.lit((den + num) * 10000))
    net_c = div_half_even(amount * den, F.lit((den + num) * 10000))
    kind = F.upper(F.coalesce(F.col("r.payment_type"), F.lit("CARD")))
    rid = F.coalesce(F.col("r.id"), F.lit(""))
    return txns.select(
        "page_id", "position", F.lit(0).alias("item_position"), MERCHANT,
        iso_day(F.col("r.timestamp")).alias("date"),
        rid.alias("transaction_id"),
        F.concat(F.lit("sumup_"), rid).alias("product_id"),
        F.coalesce(F.col("r.product_summary"), F.lit("Vendita POS")).alias("product_name"),
        F.lit("Vendita").alias("category"),
        F.lit(1).cast("bigint").alias("quantity"),
        whole.alias("unit_price"),
        whole.alias("gross_sales"),
        money(F.lit(0)).alias("discount"),
        from_cents(net_c).alias("net_sales"),
        from_cents(tax_c).alias("tax"),
        whole.alias("line_total"),
        F.when(kind.isin("CARD", "CONTACTLESS"), F.lit("CARD")).otherwise(F.lit("CASH"))
        .alias("payment_type"),
        _zero(F.col("r.tip_amount")).cast(MONEY).alias("tip_amount"))


# --- request window -----------------------------------------------------------

def record_day(provider: str) -> Column:
    if provider == "stripe":
        return F.when(F.col("r.created").isNotNull(), epoch_day(F.col("r.created")))
    field = "r.timestamp" if provider == "sumup" else "r.created_at"
    return iso_day(F.col(field))


def in_period(records: DataFrame, provider: str) -> DataFrame:
    """Records whose day lies in their page's request window; unknown times drop out."""
    day = record_day(provider)
    return records.where(day.isNotNull() & (day >= F.col("period_start"))
                         & (day <= F.col("period_end")))


SALE_ENTITIES = {"square": "orders", "stripe": "charges", "shopify": "orders",
                 "sumup": "transactions"}


def filter_period(pages: DataFrame) -> DataFrame:
    """Sale records of all four providers that fall in their request window."""
    parts = []
    for provider, entity in SALE_ENTITIES.items():
        recs = provider_records(pages, provider, entity)
        parts.append(in_period(recs, provider).select(
            "page_id", "position", MERCHANT, "provider", F.col("r.id").alias("record_id"),
            record_day(provider).alias("day")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- feeds --------------------------------------------------------------------

def square_feed_lines(pages: DataFrame, merchants: DataFrame | None) -> DataFrame:
    orders = square_location_filter(in_period(square_orders(pages), "square"), pages, merchants)
    return square_lines(orders)


def stripe_feed_lines(pages: DataFrame) -> DataFrame:
    return stripe_lines(in_period(stripe_charges(pages), "stripe"))


def shopify_feed_lines(pages: DataFrame) -> DataFrame:
    return shopify_lines(in_period(shopify_orders(pages), "shopify"))


def sumup_feed_lines(pages: DataFrame) -> DataFrame:
    return sumup_lines(in_period(sumup_transactions_records(pages), "sumup"))


def provider_feed_lines(pages: DataFrame, merchants: DataFrame | None) -> DataFrame:
    """Canonical lines of all four feeds with a ``provider`` column."""
    feeds = {"square": square_feed_lines(pages, merchants), "stripe": stripe_feed_lines(pages),
             "shopify": shopify_feed_lines(pages), "sumup": sumup_feed_lines(pages)}
    out = None
    for provider, lines in feeds.items():
        part = lines.select(F.lit(provider).alias("provider"), *LINE_OUTPUT)
        out = part if out is None else out.unionByName(part)
    return out


def provider_catalog(pages: DataFrame) -> DataFrame:
    """Square, stripe and shopify catalogs in one canonical product table."""
    parts = [square_products(pages).select(MERCHANT, F.lit("square").alias("provider"),
                                           *CATALOG_COLUMNS),
             stripe_catalog(pages).select(MERCHANT, F.lit("stripe").alias("provider"),
                                          *CATALOG_COLUMNS),
             shopify_products(pages).select(MERCHANT, F.lit("shopify").alias("provider"),
                                            *CATALOG_COLUMNS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
