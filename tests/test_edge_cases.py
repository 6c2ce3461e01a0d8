"""Hand-worked results on a tiny data set covering the tricky semantics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordermart import queries
from tests.fixtures_small import small_tables, write_tables


@pytest.fixture(scope="module")
def small(spark):
    return write_tables(spark, small_tables())


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_staging_rounds_half_away_from_zero_and_defaults(spark, small):
    items = rows_by(queries.stg_order_items(spark, small), "id_order_item")
    assert [items[i]["price"] for i in (1, 2, 3, 4)] == [11, 20, 20, 11]
    assert items[2]["quantity"] == 0
    assert items[3]["discount"] is None


def test_dim_manager_matches_department_before_head_replacement(spark, small):
    m = rows_by(queries.dim_manager(spark, small), "id_manager")
    assert m[101]["id_department"] == 1 and m[103]["id_department"] == 1
    assert m[102]["id_department"] is None and m[102]["id_head"] == 102


def test_dim_warehouse_keeps_unmatched_city(spark, small):
    w = rows_by(queries.dim_warehouse(spark, small), "id_warehouse")
    assert w[1]["city_name"] == "Alpha" and w[1]["zip_code"] == "01234"
    assert w[2]["city_name"] is None


def test_fact_totals_statuses_and_shipping(spark, small):
    f = rows_by(queries.fct_order_item(spark, small), "id_order_item")
    assert [f[i]["total"] for i in (1, 2, 3, 4)] == [Decimal("21.90"), Decimal("-0.05"), None, Decimal("11.00")]
    assert [f[i]["status"] for i in (1, 2, 3, 4)] == ["Delivered", "Error", "Cancelled", None]
    assert f[1]["shipped_at"] == dt.date(2024, 1, 2)
    assert all(f[i]["shipped_at"] is None for i in (2, 3, 4))
    assert f[1]["department"] == "Electronics" and f[3]["department"] is None


def test_agg_orders_drops_failed_and_unknown_statuses(spark, small):
    rows = queries.agg_orders(spark, small).collect()
    assert [(r["id_order"], r["num_of_items"], r["total_for_order"]) for r in rows] == [(1, 1, Decimal("21.90"))]


def test_daily_sales_merges_years(spark, small):
    rows = queries.daily_sales(spark, small).collect()
    assert [(r["purchased_day"], r["purchased_month"], r["total_items"], r["total_sales"]) for r in rows] == [
        (1, 1, 4, Decimal("32.85"))]


def test_best_day_of_week_full_names_in_sales_order(spark, small):
    rows = queries.best_day_of_week(spark, small).collect()
    assert [(r[0], r[1], r[2]) for r in rows] == [("Monday", 2, Decimal("21.85")),
                                                  ("Wednesday", 2, Decimal("11.00"))]


def test_top_products_groups_by_name(spark, small):
    rows = queries.top_products_by_orders(spark, small).collect()
    assert [(r["product_name"], r["total_orders"], r["total_sales"]) for r in rows] == [
        ("desk", 4, Decimal("32.85"))]


def test_unsuccessful_items_lists_in_item_order(spark, small):
    rows = queries.unsuccessful_items(spark, small).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["product_name"], r["num_of_declines"], r["status"], r["total_loss"]) == (
        "desk", 2, "Error, Cancelled", Decimal("-0.05"))
    assert r["manager"] == "Ann Top, Bob Top"
    assert r["manager_phone"] == "555-0101, 555-0102"


def test_not_in_stock_counts_missing_stock_as_zero(spark, small):
    rows = queries.not_in_stock(spark, small).collect()
    assert sorted(r["id_order"] for r in rows) == [1, 3]


def test_stats_by_manager_ranks_within_department(spark, small):
    s = rows_by(queries.stats_by_manager(spark, small), "id_manager")
    assert (s[103]["department"], s[103]["rating_by_sales_in_dep"], s[103]["total_sales"]) == (
        "Electronics", 1, Decimal("32.90"))
    assert (s[101]["rating_by_sales_in_dep"], s[101]["total_sales"]) == (2, Decimal("-0.05"))
    assert s[102]["department"] is None and s[102]["rating_by_sales_in_dep"] == 1
    assert s[102]["total_sales"] is None and s[102]["num_of_discounts"] == 0


def test_stats_by_department_counts_managers_without_sales(spark, small):
    d = {r["department"]: r for r in queries.stats_by_department(spark, small).collect()}
    e = d["Electronics"]
    assert (e["head_manager"], e["managers_per_dep"], e["num_of_items"], e["total_sales"]) == (
        101, 2, 3, Decimal("32.85"))
    assert d[None]["num_of_items"] == 1 and d[None]["total_sales"] is None
    ordered = [r["department"] for r in queries.stats_by_department(spark, small).collect()]
    assert ordered == ["Electronics", None]


def test_quality_report_finds_the_known_failures(spark, small):
    report = {(r["model"], r["column_name"], r["check"]): r for r in queries.quality_report(spark, small).collect()}
    assert len(report) == 137
    for key in [("dim_manager", "id_department", "not_null"), ("fct_order_item", "department", "not_null"),
                ("fct_order_item", "status", "not_null"), ("not_in_stock", "status", "not_null"),
                ("fct_order_item", "total", "non_negative")]:
        assert report[key]["failures"] == 1 and report[key]["passed"] is False


def test_staging_and_dimensions_of_the_small_shop(spark, small):
    people = rows_by(queries.stg_people(spark, small), "id_person")
    assert people[101]["id_manager"] == 0 and people[103]["id_manager"] == 101
    assert [tuple(r) for r in queries.dim_customer(spark, small).collect()] == [
        (201, "Dee Buyer", "555-0201", dt.date(2023, 3, 1))]
    assert sorted(map(tuple, queries.dim_department(spark, small).collect())) == [
        (1, "Electronics", 101), (2, "Furniture", 102)]
    assert [r["left_in_stock"] for r in queries.dim_product(spark, small).orderBy("id_product").collect()] == [0, 5]
    logs = rows_by(queries.dim_status_log(spark, small), "id_order_item")
    assert {i: r["status"] for i, r in logs.items()} == {1: "Delivered", 2: "Pending", 3: "Cancelled"}
    assert logs[1]["shipped_at"] == dt.datetime(2024, 1, 2, 9) and logs[2]["shipped_at"] is None


def test_sales_by_date_month_customer_and_warehouse(spark, small):
    dates = queries.sales_by_calendar_date(spark, small).collect()
    assert sorted(map(tuple, dates)) == [(dt.date(2024, 1, 1), 2, Decimal("21.85"), 1, 1),
                                         (dt.date(2025, 1, 1), 2, Decimal("11.00"), 0, 1)]
    months = queries.monthly_department_sales(spark, small).collect()
    assert sorted(map(tuple, months), key=str) == [
        (2024, 1, "Electronics", 2, Decimal("21.85")), (2025, 1, "Electronics", 1, Decimal("11.00")), (2025, 1, None, 1, None)]
    assert [tuple(r) for r in queries.customer_sales_summary(spark, small).collect()] == [
        (201, "Dee Buyer", 3, 4, Decimal("32.85"), dt.date(2024, 1, 1), dt.date(2025, 1, 1))]
    assert sorted(map(tuple, queries.sales_by_warehouse(spark, small).collect())) == [
        (1, 2, Decimal("32.90"), "North"), (2, 2, Decimal("-0.05"), None)]


def test_full_rebuild_counts_rows_and_failed_rules(spark, small):
    built = {r["model"]: (r["row_count"], r["failed_rules"]) for r in queries.full_rebuild(spark, small).collect()}
    assert len(built) == 21
    assert built["fct_order_item"] == (4, 3) and built["dim_manager"] == (3, 1) and built["not_in_stock"] == (2, 1)
    assert built["stats_by_department"] == (2, 0)


def test_backfill_and_stream_build_the_same_fact(spark, small):
    fact = sorted(map(tuple, queries.fct_order_item(spark, small).collect()), key=str)
    assert sorted(map(tuple, queries.backfill_by_day(spark, small).collect()), key=str) == fact
    assert sorted(map(tuple, queries.stream_fact_enrichment(spark, small).collect()), key=str) == fact


def test_finished_backfill_returns_the_stored_fact(spark, small):
    from ordermart import storage
    from ordermart.plans import backfill, build, core
    from ordermart.sources.tables import SourceTables

    stg = build.staged(SourceTables(spark, small))
    store, dims = storage.fresh_store(spark, "test-backfill"), core.build_dimensions(stg)
    first = sorted(map(tuple, backfill.backfill_by_day(store, stg.order_items, dims).collect()), key=str)
    again = sorted(map(tuple, backfill.backfill_by_day(store, stg.order_items, dims).collect()), key=str)
    assert again == first and len(first) == 4


def test_large_line_total_is_exact(spark):
    from pyspark.sql import functions as F

    from ordermart.functions.expressions import line_total

    row = spark.createDataFrame([(30, 99999999, 1)], "q int, p int, d int").select(
        line_total(F.col("q"), F.col("p"), F.col("d")).alias("t")).first()
    assert row["t"] == Decimal("2999999969.99")


def test_every_product_name_has_a_forecast(spark, small):
    from ordermart.plans import predictive

    items = spark.createDataFrame([(1, dt.date(2022, 1, 3)), (2, dt.date(2024, 1, 3))], "id_product long, purchase_date date")
    products = spark.createDataFrame([(1, "old"), (2, "new"), (3, "unsold")], "id_product long, name string")
    rows = predictive.daily_demand_forecast(items, products).collect()
    total = {n: sum(r["forecast_items"] for r in rows if r["product_name"] == n) for n in ("old", "new", "unsold")}
    assert len(rows) == 42 and 0 < total["old"] < total["new"] and total["unsold"] == 0


def test_a_write_stopped_at_any_statement_keeps_the_rows_before(spark):
    from ordermart import storage

    class Stopping:
        """A session that stops before one of the catalog's changes."""

        left = -1

        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, statement):
            if statement.startswith(("create", "alter")):
                if self.left == 0:
                    raise KeyboardInterrupt
                self.left -= 1
            return spark.sql(statement)

    session = Stopping()
    store = storage.TableStore(session, storage.fresh_store(spark, "test-stop").root)
    store.replace("t", spark.range(3))
    for statements, write in ((0, store.replace), (1, store.replace), (2, store.replace), (0, store.append), (0, store.append_if_any)):
        session.left = statements
        with pytest.raises(KeyboardInterrupt):
            write("t", spark.range(9))
        session.left = -1
        assert store.count("t") == 3
    assert store.replace("t", spark.range(5)).count() == 5
