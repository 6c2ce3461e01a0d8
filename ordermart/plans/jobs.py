"""The scheduled refresh jobs and the full rebuild, as plain Spark jobs.

* `daily_refresh` loads products, people, the city directory and the
  department seed, builds the staging views and the five daily
  dimensions, checks them, then builds each daily report whose inputs
  all passed their rules (reports wait for the hourly fact).
* `hourly_refresh` loads new order items and the whole status feed,
  then builds the status dimension, the fact and the out-of-stock
  report, checking each model right after it is stored and skipping the
  dependants of a model that failed a rule.
* `full_rebuild` rebuilds all 21 models from the raw tables, ignoring
  stored state, then evaluates the whole rule set.

Every table write is an atomic commit (`ordermart.storage`), every
incremental step is driven by marks read from stored tables, and empty
batches write nothing; a job stopped at any point can simply be rerun
and ends in the same state as one uninterrupted run. Rule outcomes are
recorded in the store (``rule_results_<model>``, latest run only) with the
commit they are about, so the daily job can see whether the fact it reads
passed its checks in the hourly run; a fact stored but not yet checked
counts as not passed.

Each job returns one row per model: model, built, row_count, failed_rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ordermart import schemas
from ordermart.functions.concurrency import run_concurrently
from ordermart.functions.repeats import REPEATS, row_count, unpacked
from ordermart.operators import quality
from ordermart.operators.incremental import newer_than
from ordermart.operators.sinks import matched_recent_keys, merge_recent
from ordermart.plans import core, marts, refresh, staging
from ordermart.plans.core import Dimensions
from ordermart.sources import ingest
from ordermart.sources.ingest import Feed
from ordermart.sources.tables import SourceTables, empty_table, stamp_load_time
from ordermart.storage import TableStore

JOB_RESULT_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("built", BooleanType(), False),
    StructField("row_count", LongType(), True),
    StructField("failed_rules", LongType(), True),
])
REBUILD_RESULT_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("failed_rules", LongType(), True),
])

DAILY_DIMENSIONS = ["dim_customer", "dim_department", "dim_manager", "dim_product", "dim_warehouse"]
DAILY_STAGING = ["stg_products", "stg_people", "stg_geo_directory", "stg_departments"]
DAILY_REPORTS = ["agg_orders", "daily_sales", "best_day_of_week", "top_products_by_orders",
                 "unsuccessful_items", "stats_by_manager", "stats_by_department"]
REPORT_INPUTS = {
    "agg_orders": ["fct_order_item"],
    "daily_sales": ["fct_order_item"],
    "best_day_of_week": ["fct_order_item"],
    "top_products_by_orders": ["fct_order_item", "dim_product"],
    "unsuccessful_items": ["fct_order_item", "dim_product", "dim_manager"],
    "not_in_stock": ["fct_order_item", "dim_product", "dim_manager"],
    "stats_by_manager": ["fct_order_item", "dim_manager"],
    "stats_by_department": ["fct_order_item", "dim_manager", "dim_department"],
}


@dataclass
class Sources:
    """Where each job reads its inputs."""

    order_items: Feed
    products: Feed
    people: Feed
    status_feed: str
    geo_directory: str
    departments_seed: str
    status_json_lines: bool = True


Hook = Callable[[str], None] | None


def _notify(hook: Hook, model: str) -> None:
    if hook is not None:
        hook(model)


class _Run:
    """Book-keeping of one job run: results, rule outcomes and the tables rules read."""

    def __init__(self, spark: SparkSession, store: TableStore, load_ts: str):
        self.spark, self.store, self.load_ts = spark, store, load_ts
        self.rows: list[tuple] = []
        self.failed: dict[str, bool] = {}

    def add(self, model: str, built: bool, row_count: int | None, failed_rules: int | None) -> None:
        self.rows.append((model, built, row_count, failed_rules))
        if built:
            self.failed[model] = bool(failed_rules)

    def skip(self, model: str) -> None:
        self.rows.append((model, False, None, None))
        self.failed[model] = True

    def blocked(self, inputs: list[str]) -> bool:
        return any(self.failed.get(m, False) for m in inputs)

    def check(self, models: list[str], tables: dict[str, DataFrame]) -> dict[str, int]:
        """Evaluate the rules of `models`, record the outcome, return failed-rule counts."""
        rules = quality.rules_of(models)
        return self._record(models, quality.evaluate_now(rules, tables).collect()) if rules else {m: 0 for m in models}

    def check_grown(self, model: str, before: DataFrame | None, commit_before: str | None, tables: dict[str, DataFrame]) -> int:
        """`check` for a stored model that may have gained rows since `commit_before`, when its rows were `before`.

        If it had passed all rules then, against the same parents, only the
        new rows are checked. Otherwise all rows are.
        """
        commit = self.store.commit_id(model)
        if before is None or not _passed(self.store, model, commit_before):
            return self.check([model], tables)[model]
        if commit == commit_before:
            return 0
        if commit != _after_append(commit_before):
            return self.check([model], tables)[model]
        report = quality.evaluate_added(quality.rules_of([model]), model, self.store.read_latest_segment(model), before, tables)
        return self._record([model], report.collect())[model]

    def _record(self, models: list[str], rows: list) -> dict[str, int]:
        """Store the outcome of the rules of `models` and return failed-rule counts."""
        counts = {m: 0 for m in models}
        commits = {m: self.store.commit_id(m) for m in models}
        for r in rows:
            if r["failures"] > 0:
                counts[r["model"]] += 1
        for model in models:
            record = self.spark.createDataFrame(
                [(r["model"], r["column_name"], r["check"], r["failures"], r["passed"])
                 for r in rows if r["model"] == model],
                "model string, column_name string, check string, failures bigint, passed boolean",
            ).withColumns({"run_ts": F.lit(self.load_ts).cast("timestamp_ntz"),
                           "checked_commit": F.lit(commits[model]).cast("string"),
                           "checked_parents": F.lit(_parent_commits(self.store, model))})
            self.store.replace(rule_results_table(model), record)
        return counts

    def result(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, JOB_RESULT_SCHEMA)


def _raw(store: TableStore, table: str, source: str) -> DataFrame:
    schema = schemas.with_load_stamp(schemas.SOURCE_SCHEMAS[source])
    df = store.read(table, schema)
    return df if df is not None else empty_table(store.spark, schema)


def _departments_raw(store: TableStore) -> DataFrame:
    df = store.read("raw_departments", schemas.DEPARTMENTS)
    return df if df is not None else empty_table(store.spark, schemas.DEPARTMENTS)


def staged_from_store(store: TableStore) -> core.Staged:
    """Staging views over the stored raw tables (missing tables read as empty)."""
    return core.Staged(
        order_items=staging.stg_order_items(_raw(store, "raw_order_items", "order_items")),
        status_logs=staging.stg_status_logs(_raw(store, "raw_status_logs", "status_logs")),
        products=staging.stg_products(_raw(store, "raw_products", "products")),
        people=staging.stg_people(_raw(store, "raw_people", "people")),
        geo_directory=staging.stg_geo_directory(_raw(store, "raw_geo_directory", "geo_directory")),
        departments=staging.stg_departments(_departments_raw(store)),
    )


def _stg_tables(stg: core.Staged) -> dict[str, DataFrame]:
    return {"stg_order_items": stg.order_items, "stg_status_logs": stg.status_logs,
            "stg_products": stg.products, "stg_people": stg.people,
            "stg_geo_directory": stg.geo_directory, "stg_departments": stg.departments}


def _stored_dims(store: TableStore) -> dict[str, DataFrame | None]:
    names = DAILY_DIMENSIONS + ["fct_order_item"]
    out = {n: store.read(n, packed=True) for n in names}
    out["dim_status_log"] = refresh.read_status_dimension(store)
    return out


# -- daily ---------------------------------------------------------------
def daily_refresh(spark: SparkSession, sources: Sources, store: TableStore, load_ts: str,
                  as_of: str, after_write: Hook = None) -> DataFrame:
    """Load master data, rebuild and check staging and dimensions, then the daily reports."""
    run = _Run(spark, store, load_ts)
    ingest.ingest_by_id(spark, store, "raw_products", sources.products, "products", load_ts)
    _notify(after_write, "raw_products")
    run.add("raw_products", True, store.count("raw_products") or 0, 0)
    ingest.ingest_by_id(spark, store, "raw_people", sources.people, "people", load_ts)
    _notify(after_write, "raw_people")
    run.add("raw_people", True, store.count("raw_people") or 0, 0)
    n = ingest.ingest_geo_directory(spark, store, sources.geo_directory, load_ts)
    _notify(after_write, "raw_geo_directory")
    run.add("raw_geo_directory", True, n, 0)
    n = ingest.seed_departments(spark, store, sources.departments_seed)
    _notify(after_write, "raw_departments")
    run.add("raw_departments", True, n, 0)

    stg = staged_from_store(store)
    tables = _stg_tables(stg)
    stored = _stored_dims(store)

    # Dimensions: the three incremental ones refresh from their stored state
    # and are rewritten only when their source has rows newer than the mark.
    incremental = {
        "dim_customer": (stg.people, "start_date", "registration_date",
                         lambda t: refresh.refresh_dim_customer(t, stg.people)),
        "dim_manager": (stg.people, "start_date", "start_date",
                        lambda t: refresh.refresh_dim_manager(t, stg.people, stg.departments)),
        "dim_product": (stg.products, "updated_at", "updated_at",
                        lambda t: core.in_key_order(refresh.refresh_dim_product(t, stg.products), "id_product")),
    }
    full = {
        "dim_department": core.dim_department(stg.departments),
        "dim_warehouse": core.in_key_order(core.dim_warehouse(stg.products, stg.geo_directory), "id_warehouse"),
    }
    for name in DAILY_DIMENSIONS:
        if name in full:
            store.replace(name, full[name])
        else:
            source, source_col, target_col, rebuild = incremental[name]
            target = stored[name]
            if target is None or not newer_than(source, target, source_col, target_col).isEmpty():
                store.replace(name, rebuild(target))
        _notify(after_write, name)
        tables[name] = store.read(name)
    tables["fct_order_item"] = store.read("fct_order_item", packed=True)

    counts = run.check(DAILY_STAGING + DAILY_DIMENSIONS, tables)
    for name in DAILY_STAGING + DAILY_DIMENSIONS:
        run.add(name, True, row_count(tables[name]), counts[name])

    fact = tables["fct_order_item"]
    if fact is not None:
        run.failed["fct_order_item"] = _recorded_failures(store, "fct_order_item") != 0
    dims = Dimensions(manager=tables["dim_manager"], department=tables["dim_department"],
                      product=tables["dim_product"], warehouse=tables["dim_warehouse"],
                      customer=tables["dim_customer"], status=refresh.read_status_dimension(store))
    ready = [n for n in DAILY_REPORTS if fact is not None and not run.blocked(REPORT_INPUTS[n])]

    def build_and_store(name: str) -> DataFrame:
        stored_report = store.replace(name, build_report(name, fact, dims))
        _notify(after_write, name)
        return stored_report

    # The reports read only stored tables and not each other: build them side by side.
    for name, stored_report in zip(ready, run_concurrently([lambda n=n: build_and_store(n) for n in ready])):
        tables[name] = stored_report
    for name in DAILY_REPORTS:
        if name not in ready:
            run.skip(name)
            continue
        failed = run.check([name], tables)[name]
        run.add(name, True, row_count(tables[name]), failed)
    return run.result()


def rule_results_table(model: str) -> str:
    """Name of the table holding the latest rule outcomes of `model`."""
    return f"rule_results_{model}"


def _recorded_failures(store: TableStore, model: str) -> int | None:
    """Failed rules of the stored `model`; None when its newest commit was not checked."""
    results = store.read(rule_results_table(model))
    if results is None or "checked_commit" not in results.columns:
        return None
    checked = results.where(F.col("checked_commit") == store.commit_id(model))
    rules, failed = checked.agg(F.count("*"), F.count_if(F.col("failures") > 0)).first()
    return failed if rules else None


def _parent_commits(store: TableStore, model: str) -> str:
    """The state of the stored tables that the relationship rules of `model` look into."""
    parents = sorted({r.parent[0] for r in quality.rules_of([model]) if r.parent})
    return ", ".join(f"{p} {store.commit_id(p)}" for p in parents)


def _passed(store: TableStore, model: str, commit: str | None) -> bool:
    """Whether `model` passed all rules as of `commit`, and its parents are as they were then."""
    results = store.read(rule_results_table(model))
    if results is None or "checked_parents" not in results.columns:
        return False
    same = (F.col("checked_commit") == F.lit(commit)) & (F.col("checked_parents") == _parent_commits(store, model))
    return results.where(same & F.col("passed")).count() == len(quality.rules_of([model]))


def _after_append(commit: str) -> str:
    """The commit id that follows when rows are added once."""
    version, writes = commit.split(".")
    return f"{version}.{int(writes) + 1}"


def build_report(name: str, fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Build one report from the fact, packed or not, and the dimensions; its lists are packed texts."""
    if name == "agg_orders":
        return marts.packed_agg_orders(fact)
    if name == "daily_sales":
        return marts.daily_sales(fact)
    if name == "best_day_of_week":
        return marts.best_day_of_week(fact)
    if name == "top_products_by_orders":
        return marts.top_products_by_orders(fact, dims.product)
    if name == "unsuccessful_items":
        return marts.packed_unsuccessful_items(fact, dims.product, dims.manager, core.find_hot_keys(fact))
    if name == "not_in_stock":
        return marts.not_in_stock(fact, dims.product, dims.manager, core.find_hot_keys(fact))
    if name == "stats_by_manager":
        return marts.stats_by_manager(fact, dims.manager)
    if name == "stats_by_department":
        return marts.stats_by_department(fact, dims.manager, dims.department)
    raise KeyError(name)


# -- hourly ----------------------------------------------------------------
def hourly_refresh(spark: SparkSession, sources: Sources, store: TableStore, load_ts: str,
                   as_of: str, after_write: Hook = None) -> DataFrame:
    """Load new items and the status feed, then build and check status, fact and stock report."""
    run = _Run(spark, store, load_ts)
    ingest.ingest_by_id(spark, store, "raw_order_items", sources.order_items, "order_items", load_ts)
    _notify(after_write, "raw_order_items")
    run.add("raw_order_items", True, store.count("raw_order_items") or 0, 0)
    n = ingest.ingest_status_logs(spark, store, sources.status_feed, load_ts, sources.status_json_lines)
    _notify(after_write, "raw_status_logs")
    run.add("raw_status_logs", True, n, 0)

    stg = staged_from_store(store)
    tables = _stg_tables(stg)
    stored = _stored_dims(store)
    tables.update({k: v for k, v in stored.items() if v is not None})

    for name in ["stg_order_items", "stg_status_logs"]:
        failed = run.check([name], tables)[name]
        run.add(name, True, row_count(tables[name]), failed)

    # Status dimension: per-item refresh keeps one row per item.
    if run.blocked(["stg_status_logs"]):
        run.skip("dim_status_log")
    else:
        refresh.store_status_refresh(store, stg.status_logs)
        _notify(after_write, "dim_status_log")
        tables["dim_status_log"] = refresh.read_status_dimension(store)
        failed = run.check(["dim_status_log"], tables)["dim_status_log"]
        run.add("dim_status_log", True, row_count(tables["dim_status_log"]), failed)

    # Fact: items newer than the stored purchase-date mark, merged within the look-back window.
    daily_dims = [stored[n] for n in DAILY_DIMENSIONS]
    if run.blocked(["stg_order_items", "dim_status_log"]) or any(d is None for d in daily_dims):
        run.skip("fct_order_item")
    else:
        dims = Dimensions(manager=stored["dim_manager"], department=stored["dim_department"],
                          product=stored["dim_product"], warehouse=stored["dim_warehouse"],
                          customer=stored["dim_customer"], status=tables["dim_status_log"])
        before, commit_before = stored["fct_order_item"], store.commit_id("fct_order_item")
        store_fact_refresh(store, stg.order_items, dims, as_of)
        _notify(after_write, "fct_order_item")
        tables["fct_order_item"] = store.read("fct_order_item", packed=True)
        failed = run.check_grown("fct_order_item", before, commit_before, tables)
        run.add("fct_order_item", True, row_count(tables["fct_order_item"]), failed)

    if run.blocked(["fct_order_item"]) or "fct_order_item" not in run.failed:
        run.skip("not_in_stock")
    else:
        dims = Dimensions(manager=stored["dim_manager"], department=stored["dim_department"],
                          product=stored["dim_product"], warehouse=stored["dim_warehouse"],
                          customer=stored["dim_customer"], status=tables["dim_status_log"])
        store.replace("not_in_stock", build_report("not_in_stock", tables["fct_order_item"], dims))
        tables["not_in_stock"] = store.read("not_in_stock", packed=True)
        _notify(after_write, "not_in_stock")
        failed = run.check(["not_in_stock"], tables)["not_in_stock"]
        run.add("not_in_stock", True, row_count(tables["not_in_stock"]), failed)
    return run.result()


def store_fact_refresh(store: TableStore, items: DataFrame, dims: Dimensions, as_of: str) -> None:
    """Refresh the stored fact.

    The usual batch matches no stored key inside the look-back window and
    is committed as one more segment: only the new rows are written. When
    stored keys do match, the merged table is committed as a new version.
    Keys are compared on the staged items, so the joins run only to write.
    The new items are found once and kept on disk until the fact is stored.
    """
    target = store.read("fct_order_item", packed=True)
    newer = refresh.newer_items(target, items)
    if target is None:
        store.replace("fct_order_item", core.packed_fact(newer, dims, core.find_hot_keys(newer)))
        return
    newer = newer.persist(StorageLevel.DISK_ONLY)
    try:
        batch = core.packed_fact(newer, dims, core.find_hot_keys(newer))
        matched = matched_recent_keys(target, newer, "id_order_item", "purchased_at", as_of,
                                      refresh.FACT_LOOKBACK_DAYS)
        if matched.isEmpty():
            store.append_if_any("fct_order_item", batch)
        else:
            if REPEATS not in target.columns:
                batch = unpacked(batch)
            store.replace("fct_order_item", merge_recent(target, batch, "id_order_item", "purchased_at",
                                                         as_of, refresh.FACT_LOOKBACK_DAYS, newer))
    finally:
        newer.unpersist()


SALES_COLUMNS = ["total", "total_for_order", "total_sales", "total_loss"]


def refresh_cycle(spark: SparkSession, sources: Sources, store: TableStore, load_ts: str, as_of: str, first_run: int = 1) -> DataFrame:
    """Daily, hourly and daily job in this order, so that reports see the new fact; sales of each stored model added.

    One row for each run and model: run, job, and the job's own columns, then sales.
    """
    rows = []
    for run, job in enumerate([daily_refresh, hourly_refresh, daily_refresh], first_run):
        for r in job(spark, sources, store, load_ts, as_of).collect():
            table = store.read(r["model"]) if r["built"] else None
            column = next((c for c in SALES_COLUMNS if table is not None and c in table.columns), None)
            total = table.agg(F.sum(column)).first()[0] if column else None
            rows.append((run, job.__name__, *r, total))
    return spark.createDataFrame(rows, "run int, job string, model string, built boolean, row_count bigint, failed_rules bigint, sales decimal(38,2)")


# -- full rebuild --------------------------------------------------------------
MODEL_ORDER = [
    "stg_order_items", "stg_status_logs", "stg_products", "stg_people", "stg_geo_directory",
    "stg_departments", "dim_customer", "dim_department", "dim_manager", "dim_product",
    "dim_warehouse", "dim_status_log", "fct_order_item", "agg_orders", "daily_sales",
    "best_day_of_week", "top_products_by_orders", "unsuccessful_items", "not_in_stock",
    "stats_by_manager", "stats_by_department",
]


def build_all(src: SourceTables, store: TableStore, load_ts: str) -> dict[str, DataFrame]:
    """Build and store all 21 models from the raw tables; returns the stored tables, packed if stored so.

    Models are built layer by layer (staging, dimensions, fact, reports),
    each from the stored versions of its inputs, so every model is
    computed once and later layers read Parquet, not lineage. The models
    of one layer are independent and are written as concurrent jobs.
    """
    raw_geo = stamp_load_time(src.geo_directory, load_ts)
    t: dict[str, DataFrame] = {}

    def store_layer(builds: dict[str, DataFrame]) -> None:
        run_concurrently([lambda n=n: store.replace(n, builds[n]) for n in builds])
        t.update({n: store.read(n, packed=True) for n in builds})

    store_layer({
        "stg_order_items": staging.stg_order_items(src.order_items),
        "stg_status_logs": staging.stg_status_logs(src.status_logs),
        "stg_products": staging.stg_products(src.products),
        "stg_people": staging.stg_people(src.people),
        "stg_geo_directory": staging.stg_geo_directory(raw_geo),
        "stg_departments": staging.stg_departments(src.departments),
    })
    store_layer({
        "dim_customer": core.dim_customer(t["stg_people"]),
        "dim_department": core.dim_department(t["stg_departments"]),
        "dim_manager": core.dim_manager(t["stg_people"], t["stg_departments"]),
        "dim_product": core.in_key_order(core.dim_product(t["stg_products"]), "id_product"),
        "dim_warehouse": core.in_key_order(
            core.dim_warehouse(t["stg_products"], t["stg_geo_directory"]), "id_warehouse"),
        "dim_status_log": core.dim_status_log(t["stg_status_logs"]),
    })
    dims = Dimensions(manager=t["dim_manager"], department=t["dim_department"], product=t["dim_product"],
                      warehouse=t["dim_warehouse"], customer=t["dim_customer"], status=t["dim_status_log"])
    hot = core.find_hot_keys(t["stg_order_items"])
    store_layer({"fct_order_item": core.packed_fact(t["stg_order_items"], dims, hot)})
    store_layer({name: build_report(name, t["fct_order_item"], dims) for name in
                 ["agg_orders", "daily_sales", "best_day_of_week", "top_products_by_orders",
                  "unsuccessful_items", "not_in_stock", "stats_by_manager", "stats_by_department"]})
    return t


def full_rebuild(spark: SparkSession, src: SourceTables, store: TableStore, load_ts: str) -> DataFrame:
    """Rebuild all 21 models, evaluate the whole rule set; one row per model."""
    tables = build_all(src, store, load_ts)
    report = quality.evaluate_now(quality.RULES, tables).collect()
    failed = {m: 0 for m in MODEL_ORDER}
    for r in report:
        failed[r["model"]] += int(r["failures"] > 0)
    counts = run_concurrently([lambda m=m: row_count(tables[m]) for m in MODEL_ORDER])
    rows = [(m, n, failed[m]) for m, n in zip(MODEL_ORDER, counts)]
    return spark.createDataFrame(rows, REBUILD_RESULT_SCHEMA)


def quality_report(src: SourceTables, store: TableStore, load_ts: str) -> DataFrame:
    """The whole rule set evaluated over a full build stored in `store`."""
    return quality.evaluate_now(quality.RULES, build_all(src, store, load_ts))
