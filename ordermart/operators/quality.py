"""Data-quality checks: each returns its violations; a rule passes when it finds none.

Evaluation is shaped for large tables:

* all row-level rules of one model (not-null, non-negative, positive) are
  counted in a single aggregate pass of ``count_if`` expressions;
* all uniqueness and accepted-values rules of one model share one scan
  and one shuffle of (rule, value) pairs, partially aggregated before the
  shuffle; only per-rule counts come out;
* all relationship rules that point at the same parent key share one
  left-anti join from the child values to the parent keys.

Nothing is collected but the final one row per rule. Of packed tables each
row counts as often as it repeats.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ordermart import schemas
from ordermart.functions.concurrency import run_concurrently
from ordermart.functions.repeats import repeats, unpacked

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"
NON_NEGATIVE = "non_negative"
POSITIVE = "positive"
ROW_LEVEL = (NOT_NULL, NON_NEGATIVE, POSITIVE)


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    check: str
    values: tuple[str, ...] = field(default=())
    parent: tuple[str, str] | None = None


# -- single checks, returning the violating rows ---------------------------
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the allowed list, with their counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    keys = parent.select(F.col(field_name).alias("_parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below 0; NULL passes."""
    return df.where(F.col(column) < 0)


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is 0 or below, or NULL."""
    return df.where((F.col(column) <= 0) | F.col(column).isNull())


# -- the declared rule set --------------------------------------------------
def _rules() -> list[Rule]:
    nn, uq, av, rel, nonneg, pos = NOT_NULL, UNIQUE, ACCEPTED_VALUES, RELATIONSHIPS, NON_NEGATIVE, POSITIVE
    dept = tuple(schemas.DEPARTMENT_NAMES)
    pay = tuple(schemas.PAYMENT_METHODS)
    ship = tuple(schemas.SHIPPING_METHODS)
    cat = tuple(schemas.CATEGORIES)
    ev = tuple(schemas.EVENT_STATUSES)
    fs = tuple(schemas.FACT_STATUSES)
    R = Rule
    return [
        # staging
        R("stg_departments", "id_department", uq), R("stg_departments", "id_department", nn),
        R("stg_departments", "name", nn), R("stg_departments", "name", av, dept),
        R("stg_departments", "id_head", nn),
        R("stg_departments", "id_head", rel, parent=("stg_people", "id_person")),
        R("stg_order_items", "id_order_item", uq), R("stg_order_items", "id_order_item", nn),
        R("stg_order_items", "id_order", nn),
        R("stg_order_items", "id_product", nn),
        R("stg_order_items", "id_product", rel, parent=("stg_products", "id_product")),
        R("stg_order_items", "id_customer", nn),
        R("stg_order_items", "id_customer", rel, parent=("stg_people", "id_person")),
        R("stg_order_items", "id_manager", nn),
        R("stg_order_items", "id_manager", rel, parent=("stg_people", "id_person")),
        R("stg_order_items", "price", nn), R("stg_order_items", "purchase_date", nn),
        R("stg_order_items", "payment_method", nn), R("stg_order_items", "payment_method", av, pay),
        R("stg_order_items", "shipping_method", nn), R("stg_order_items", "shipping_method", av, ship),
        R("stg_order_items", "quantity", nonneg),
        R("stg_people", "id_person", uq), R("stg_people", "id_person", nn),
        R("stg_people", "role", nn), R("stg_people", "name", nn), R("stg_people", "phone_num", nn),
        R("stg_people", "id_manager", nn), R("stg_people", "start_date", nn),
        R("stg_products", "id_product", uq), R("stg_products", "id_product", nn),
        R("stg_products", "id_warehouse", nn), R("stg_products", "warehouse_city", nn),
        R("stg_products", "warehouse_address", nn), R("stg_products", "responsible_warehouse", nn),
        R("stg_products", "responsible_warehouse", rel, parent=("stg_people", "id_person")),
        R("stg_products", "name", nn), R("stg_products", "category", nn),
        R("stg_products", "category", av, cat), R("stg_products", "price", nn),
        R("stg_products", "price", pos), R("stg_products", "description", nn),
        R("stg_products", "updated_at", nn),
        R("stg_status_logs", "id_order_item", nn),
        R("stg_status_logs", "id_order_item", rel, parent=("stg_order_items", "id_order_item")),
        R("stg_status_logs", "id_status", uq), R("stg_status_logs", "id_status", nn),
        R("stg_status_logs", "status", nn), R("stg_status_logs", "status", av, ev),
        R("stg_status_logs", "status_timestamp", nn),
        # core
        R("dim_customer", "id_customer", uq), R("dim_customer", "id_customer", nn),
        R("dim_customer", "name", nn), R("dim_customer", "phone_num", nn),
        R("dim_customer", "registration_date", nn),
        R("dim_department", "id_department", uq), R("dim_department", "id_department", nn),
        R("dim_department", "name", nn), R("dim_department", "name", av, dept),
        R("dim_department", "head_manager", nn), R("dim_department", "head_manager", uq),
        R("dim_department", "head_manager", rel, parent=("dim_manager", "id_manager")),
        R("dim_manager", "id_manager", uq), R("dim_manager", "id_manager", nn),
        R("dim_manager", "name", nn), R("dim_manager", "id_department", nn),
        R("dim_manager", "id_department", rel, parent=("dim_department", "id_department")),
        R("dim_manager", "phone_num", nn), R("dim_manager", "id_head", nn),
        R("dim_manager", "id_head", rel, parent=("dim_manager", "id_manager")),
        R("dim_manager", "start_date", nn),
        R("dim_product", "id_product", uq), R("dim_product", "id_product", nn),
        R("dim_product", "id_warehouse", nn),
        R("dim_product", "id_warehouse", rel, parent=("dim_warehouse", "id_warehouse")),
        R("dim_product", "name", nn), R("dim_product", "category", nn),
        R("dim_product", "price", nn), R("dim_product", "price", pos),
        R("dim_product", "left_in_stock", nn), R("dim_product", "updated_at", nn),
        R("dim_status_log", "id_order_item", uq), R("dim_status_log", "id_order_item", nn),
        R("dim_status_log", "id_order_item", rel, parent=("stg_order_items", "id_order_item")),
        R("dim_status_log", "id_status", uq), R("dim_status_log", "id_status", nn),
        R("dim_status_log", "status", nn), R("dim_status_log", "status", av, ev),
        R("dim_status_log", "status_timestamp", nn),
        R("dim_warehouse", "id_warehouse", uq), R("dim_warehouse", "id_warehouse", nn),
        R("dim_warehouse", "id_responsible", nn),
        R("dim_warehouse", "id_responsible", rel, parent=("dim_manager", "id_manager")),
        R("dim_warehouse", "address", nn),
        R("fct_order_item", "id_order_item", uq), R("fct_order_item", "id_order_item", nn),
        R("fct_order_item", "id_order", nn), R("fct_order_item", "id_customer", nn),
        R("fct_order_item", "id_customer", rel, parent=("dim_customer", "id_customer")),
        R("fct_order_item", "id_manager", nn),
        R("fct_order_item", "id_manager", rel, parent=("dim_manager", "id_manager")),
        R("fct_order_item", "id_warehouse", nn),
        R("fct_order_item", "id_warehouse", rel, parent=("dim_warehouse", "id_warehouse")),
        R("fct_order_item", "customer_name", nn), R("fct_order_item", "phone_num", nn),
        R("fct_order_item", "manager_name", nn), R("fct_order_item", "department", nn),
        R("fct_order_item", "department", av, dept), R("fct_order_item", "quantity", nonneg),
        R("fct_order_item", "price", nn), R("fct_order_item", "purchased_at", nn),
        R("fct_order_item", "status", nn), R("fct_order_item", "status", av, fs),
        R("fct_order_item", "payment_method", nn), R("fct_order_item", "payment_method", av, pay),
        R("fct_order_item", "shipping_method", nn), R("fct_order_item", "shipping_method", av, ship),
        R("fct_order_item", "discount", nonneg), R("fct_order_item", "left_in_stock", nonneg),
        R("fct_order_item", "total", nonneg),
        # reports
        R("agg_orders", "id_order", uq), R("agg_orders", "id_order", nn),
        R("agg_orders", "num_of_items", nn), R("agg_orders", "customer_name", nn),
        R("agg_orders", "total_for_order", nonneg),
        R("best_day_of_week", "purchased_day_of_week", uq),
        R("best_day_of_week", "total_items", nonneg), R("best_day_of_week", "total_sales", nonneg),
        R("not_in_stock", "id_order", nn),
        R("not_in_stock", "id_order", rel, parent=("fct_order_item", "id_order")),
        R("not_in_stock", "id_manager", nn),
        R("not_in_stock", "id_manager", rel, parent=("dim_manager", "id_manager")),
        R("not_in_stock", "product_name", nn), R("not_in_stock", "department", nn),
        R("not_in_stock", "department", av, dept), R("not_in_stock", "status", nn),
        R("not_in_stock", "status", av, fs),
    ]


RULES: list[Rule] = _rules()
STAGING_MODELS = ("stg_departments", "stg_order_items", "stg_people", "stg_products", "stg_status_logs")


def rules_of(models=None, checks=None) -> list[Rule]:
    """The declared rules, optionally restricted to some models and check kinds."""
    return [r for r in RULES
            if (models is None or r.model in models) and (checks is None or r.check in checks)]


# -- evaluation ---------------------------------------------------------------
def _row_level(df: DataFrame, model: str, rules: list[Rule]) -> DataFrame:
    exprs = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        if r.check == NOT_NULL:
            pred = c.isNull()
        elif r.check == NON_NEGATIVE:
            pred = c < 0
        else:
            pred = (c <= 0) | c.isNull()
        exprs.append(F.coalesce(F.sum(F.when(pred, repeats(df))), F.lit(0)).cast("bigint").alias(f"r{i}"))
    counts = df.agg(*exprs)
    stack = ", ".join(f"'{r.column}', '{r.check}', r{i}" for i, r in enumerate(rules))
    return counts.selectExpr(
        f"'{model}' as model",
        f"stack({len(rules)}, {stack}) as (column_name, check, failures)")


def _unpivot(counts: DataFrame, rules: list[tuple[int, Rule]]) -> DataFrame:
    """Turn one row of per-rule counts (columns r<i>) into one row per rule."""
    stack = ", ".join(f"'{r.model}', '{r.column}', '{r.check}', cast(r{i} as bigint)" for i, r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (model, column_name, check, failures)")


def _grouped_value_checks(df: DataFrame, model: str, rules: list[tuple[int, Rule]]) -> DataFrame:
    """Unique and accepted-values rules of one model in a single scan and shuffle.

    Each row contributes one (rule, value) pair per rule: every non-NULL
    value for a uniqueness rule, only disallowed values for an
    accepted-values rule. Pairs are counted per (rule, value) with partial
    aggregation, then counted per rule: values seen more than once for
    uniqueness, distinct values for accepted values.
    """
    pairs = []
    for i, r in rules:
        c = F.col(r.column)
        v = c if r.check == UNIQUE else F.when(~c.isin(*r.values), c)
        numeric = isinstance(df.schema[r.column].dataType, (LongType, IntegerType))
        pairs.append(F.struct(
            F.lit(i).alias("rule"),
            (v.cast("bigint") if numeric else F.lit(None).cast("bigint")).alias("vn"),
            (F.lit(None).cast("string") if numeric else v.cast("string")).alias("vs"),
            v.isNotNull().alias("present"),
        ))
    exploded = (df.select(F.explode(F.array(*pairs)).alias("p"), repeats(df).alias("copies"))
                .select("p.rule", "p.vn", "p.vs", "p.present", "copies").where(F.col("present")))
    per_value = exploded.groupBy("rule", "vn", "vs").agg(F.sum("copies").alias("n"))
    counts = per_value.agg(*[
        F.count_if((F.col("rule") == i) & ((F.col("n") > 1) if r.check == UNIQUE else F.lit(True))).alias(f"r{i}")
        for i, r in rules])
    return _unpivot(counts, rules)


def _relationship_checks(tables: Mapping[str, DataFrame], parent: tuple[str, str],
                         rules: list[tuple[int, Rule]]) -> DataFrame:
    """All relationship rules pointing at one parent key, with a single anti-join."""
    parent_model, parent_field = parent
    children = None
    for i, r in rules:
        part = tables[r.model].select(F.lit(i).alias("rule"), F.col(r.column).cast("bigint").alias("v"), repeats(tables[r.model]).alias("copies")).where(
            F.col("v").isNotNull())
        children = part if children is None else children.unionByName(part)
    keys = tables[parent_model].select(F.col(parent_field).cast("bigint").alias("_parent_key"))
    # Counted per key first, so a key with many child rows is one row in the join.
    values = children.groupBy("rule", "v").agg(F.sum("copies").alias("n"))
    orphans = values.join(keys, F.col("v") == F.col("_parent_key"), "left_anti")
    counts = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("rule") == i, F.col("n"))), F.lit(0)).alias(f"r{i}") for i, _ in rules])
    return _unpivot(counts, rules)


def _parts(rules: list[Rule], tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    row_level: dict[str, list[Rule]] = {}
    grouped: dict[str, list[tuple[int, Rule]]] = {}
    by_parent: dict[tuple[str, str], list[tuple[int, Rule]]] = {}
    for i, r in enumerate(rules):
        if r.check in ROW_LEVEL:
            row_level.setdefault(r.model, []).append(r)
        elif r.check in (UNIQUE, ACCEPTED_VALUES):
            grouped.setdefault(r.model, []).append((i, r))
        else:
            by_parent.setdefault(r.parent, []).append((i, r))
    parts = [_row_level(tables[m], m, rs) for m, rs in row_level.items()]
    parts += [_grouped_value_checks(tables[m], m, rs) for m, rs in grouped.items()]
    parts += [_relationship_checks(tables, p, rs) for p, rs in by_parent.items()]
    return parts


REPORT_SCHEMA = "model string, column_name string, check string, failures bigint, passed boolean"


def evaluate(rules: list[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: model, column_name, check, failures, passed (lazy).

    Work per model: one aggregate pass for row-level rules and one
    grouped pass for unique and accepted-values rules; one anti-join per
    parent key for relationship rules.
    """
    parts = _parts(rules, tables)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def evaluate_now(rules: list[Rule], tables: Mapping[str, DataFrame], workers: int = 8) -> DataFrame:
    """`evaluate`, computed now with the independent passes submitted as concurrent Spark jobs.

    Each pass is a small job; running them side by side keeps the
    cluster busy instead of paying each job's scheduling latency in turn.
    Only one row per rule reaches the driver.
    """
    parts = _parts(rules, tables)
    results = run_concurrently([p.collect for p in parts], workers)
    rows = [(r["model"], r["column_name"], r["check"], r["failures"], r["failures"] == 0)
            for part in results for r in part]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def evaluate_added(rules: list[Rule], model: str, added: DataFrame, before: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """What `evaluate_now` reports on `model` after `added` joined the rows `before`, which broke none of its rules.

    Only the added rows are read whole; of those before, the unique columns
    are searched for values that the added rows have too.
    """
    added, before = unpacked(added), unpacked(before)
    unique = [r for r in rules if r.check == UNIQUE]
    report = evaluate_now([r for r in rules if r.check != UNIQUE], {**tables, model: added})
    for rule in unique:
        values = added.select(rule.column)
        met = before.select(rule.column).join(values.distinct(), rule.column, "left_semi")
        report = report.unionByName(evaluate_now([rule], {**tables, model: values.unionByName(met)}))
    return report
