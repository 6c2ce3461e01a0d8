"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart import schemas

# Line totals are exact decimals: a Python float would turn the result into a double.
HUNDREDTH = Decimal("0.01")
LINE_TOTAL_TYPE = "decimal(14,2)"
SALES_TYPE = "decimal(24,2)"


def whole_units(price: Column) -> Column:
    """Round a decimal price to a whole number, halves away from zero (2.50 -> 3, -2.50 -> -3)."""
    return F.round(price, 0).cast("int")


def line_total(quantity: Column, price: Column, discount: Column) -> Column:
    """quantity * price minus the discount in hundredths of a currency unit, NULL if any input is."""
    return (quantity.cast("decimal(12,0)") * price - discount * F.lit(HUNDREDTH)).cast(LINE_TOTAL_TYPE)


def sales(total: Column) -> Column:
    """Sum of line totals, NULL when every total is NULL."""
    return F.sum(total).cast(SALES_TYPE)


def weekday_name(day: Column) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    return F.date_format(day, "EEEE")


def joined_list(value: str, sep: str, order_by: str, copies: Column, among: list[str]) -> Column:
    """Values, each `copies` times, to be joined by `sep` in ascending `order_by`; repeats kept, NULLs skipped, NULL if none.

    The result is a packed text, which `with_texts` writes out. `among` names
    all columns that the aggregate lists, so that Spark gathers the rows of a
    group once for all lists.
    """
    rows = F.collect_list(F.struct(F.col(order_by).alias("_at"), copies.cast("int").alias("_copies"), *among))
    found = F.transform(F.filter(rows, lambda r: r[value].isNotNull()),
                        lambda r: F.struct(r["_at"].alias("at"), r[value].alias("value"), r["_copies"].alias("copies")))
    parts = F.transform(F.sort_array(found), lambda v: F.struct(v["value"].alias("value"), v["copies"].alias("copies")))
    return F.when(F.count(value) > 0, F.struct(F.lit(sep).alias("separator"), parts.alias("parts")))


def count_rows(copies: Column) -> Column:
    """Number of rows of a group, each counted `copies` times."""
    return F.sum(copies).cast("bigint")


def count_where(predicate: Column, copies: Column) -> Column:
    """Number of rows where the predicate is true, each counted `copies` times; 0, never NULL."""
    return F.coalesce(F.sum(F.when(predicate, copies)), F.lit(0)).cast("bigint")


def count_items(copies: Column, item: str = "id_order_item") -> Column:
    """Number of rows with an item id, each counted `copies` times; 0, never NULL."""
    return count_where(F.col(item).isNotNull(), copies)


def scorecard(copies: Column, status: str = "status", payment: str = "payment_method",
              shipping: str = "shipping_method", discount: str = "discount",
              total: str = "total", item: str = "id_order_item") -> list[Column]:
    """The twelve measures both scorecards report, in their output order; each row counts `copies` times."""
    st, pay, ship = F.col(status), F.col(payment), F.col(shipping)
    return [
        count_items(copies, item).alias("num_of_items"),
        sales(F.col(total) * copies).alias("total_sales"),
        count_where(st.isin(*schemas.SUCCESSFUL_STATUSES), copies).alias("successful_orders"),
        count_where(st.isin(*schemas.UNSUCCESSFUL_STATUSES), copies).alias("unsuccessful_orders"),
        count_where(pay == "Credit Card", copies).alias("credit_card"),
        count_where(pay == "PayPal", copies).alias("paypal"),
        count_where(pay == "Bank Transfer", copies).alias("bank_transfer"),
        count_where(pay == "Cash", copies).alias("cash"),
        count_where(ship == "Express", copies).alias("express_shipping"),
        count_where(ship == "Standard", copies).alias("standard_shipping"),
        count_where(ship == "Pickup", copies).alias("pickup_shipping"),
        count_where(F.col(discount) != 0, copies).alias("num_of_discounts"),
    ]


SCORECARD_COLUMNS = [
    "num_of_items", "total_sales", "successful_orders", "unsuccessful_orders",
    "credit_card", "paypal", "bank_transfer", "cash",
    "express_shipping", "standard_shipping", "pickup_shipping", "num_of_discounts",
]


def rollup_scorecard() -> list[Column]:
    """Re-aggregate partial scorecards: counts add up, sales add up (NULL stays NULL)."""
    out = [F.sum("num_of_items").cast("bigint").alias("num_of_items"),
           sales(F.col("total_sales")).alias("total_sales")]
    out += [F.sum(c).cast("bigint").alias(c) for c in SCORECARD_COLUMNS[2:]]
    return out
