"""Rows that break the staging rules, set apart so that the others can be loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.joins import hot_keys, salted_left_join
from ordermart.operators import quality
from ordermart.storage import TableStore

#: Staging views, parents before their children, with their keys.
KEYS = {"stg_people": "id_person", "stg_departments": "id_department", "stg_products": "id_product",
        "stg_order_items": "id_order_item", "stg_status_logs": "id_status"}


def _failure(rule: quality.Rule):
    value = F.col(rule.column)
    broken = {quality.NOT_NULL: value.isNull(), quality.ACCEPTED_VALUES: ~value.isin(*rule.values),
              quality.NON_NEGATIVE: value < 0, quality.POSITIVE: value.isNull() | (value <= 0)}[rule.check]
    return F.when(broken, F.struct(F.lit(rule.column).alias("column_name"), F.lit(rule.check).alias("check")))


def quarantine(store: TableStore, views: dict[str, DataFrame]) -> DataFrame:
    """Store the good and the bad rows of each staging view; one row per bad row and failed rule.

    A reference must lead to a good parent row, so a bad person makes their
    products bad, and so on. Rows that share a key count once. Good rows are
    stored as `good_<view>`, bad ones as `bad_<view>`, whole and with `reasons`.
    """
    found = []
    for model, key in KEYS.items():
        rows = views[model].dropDuplicates([key])
        rules = [r for r in quality.rules_of([model]) if r.check != quality.UNIQUE]
        links = [r for r in rules if r.check == quality.RELATIONSHIPS]
        marked = rows.withColumn("reasons", F.array(*[_failure(r) for r in rules if r not in links]))
        hot = hot_keys(rows, [r.column for r in links]) if links else {}
        for rule in links:
            parent, field = rule.parent
            good = store.read(f"good_{parent}").select(F.col(field).alias(rule.column), F.lit(True).alias("_good"))
            marked = salted_left_join(marked, good, rule.column, hot[rule.column], spread_by=key)
            orphan = F.col(rule.column).isNotNull() & F.col("_good").isNull()
            reason = F.when(orphan, F.struct(F.lit(rule.column).alias("column_name"), F.lit(rule.check).alias("check")))
            marked = marked.withColumn("reasons", F.concat("reasons", F.array(reason))).drop("_good")
        marked = marked.withColumn("reasons", F.filter("reasons", lambda r: r.isNotNull())).select(*rows.columns, "reasons")
        bad = store.replace(f"bad_{model}", marked.where(F.size("reasons") > 0))
        store.replace(f"good_{model}", rows.where(F.col(key).isNotNull()).join(bad.select(key), key, "left_anti").select(*rows.columns))
        found.append(bad.select(F.lit(model).alias("model"), F.col(key).alias("row_id"), F.explode("reasons").alias("r")).select("model", "row_id", "r.*"))
    return reduce(DataFrame.unionByName, found)
