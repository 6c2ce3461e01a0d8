"""Packed tables show every row that they stand for. All rows are made up."""

from __future__ import annotations

from ordermart import storage
from ordermart.functions.repeats import REPEATS, row_count, unpacked
from ordermart.operators import quality
from ordermart.plans import jobs, marts

FACT = ("id_order_item bigint, id_order bigint, status string, customer_name string, phone_num string, manager_name string, "
        "department string, total decimal(14,2), repeats int")


def test_stored_packed_rows_are_shown_in_full(spark):
    store = storage.fresh_store(spark, "packed")
    rows = spark.createDataFrame([(1, 3), (2, 1), (None, 2)], "a bigint, repeats int")
    store.replace("t", rows)
    store.append("t", spark.createDataFrame([(2,)], "a bigint"))
    every = [None, None, 1, 1, 1, 2, 2]
    assert sorted((r[0] for r in store.read("t").collect()), key=lambda v: v or 0) == every
    assert sorted((r[0] for r in spark.sql(f"select * from `{store.database}`.t").collect()), key=lambda v: v or 0) == every
    assert store.read("t", packed=True).count() == 4 and store.count("t") == 7
    store.replace("plain", rows.drop(REPEATS))
    assert store.append_if_any("plain", rows) == 6 and store.read("plain").count() == 9


def test_reports_and_rules_count_packed_rows_as_often_as_they_repeat(spark):
    items = [(2, 7, "Delivered", "c", "1", "Bo", None, 2, 1), (1, 7, "Shipped", "c", "1", "Al", None, -1, 2)]
    fact = spark.createDataFrame(items, FACT.replace("decimal(14,2)", "int")).withColumn("total", marts.F.col("total").cast("decimal(14,2)"))
    order = marts.agg_orders(fact).first()
    assert (order["num_of_items"], order["manager"], order["department"], order["total_for_order"]) == (3, "Al, Al, Bo", None, 0)
    assert row_count(fact) == 3
    wanted = {("id_order_item", "unique"): 1, ("department", "not_null"): 3, ("total", "non_negative"): 2}
    rules = [r for r in quality.rules_of(["fct_order_item"]) if (r.column, r.check) in wanted]
    report = quality.evaluate_now(rules, {"fct_order_item": fact})
    assert {(r["column_name"], r["check"]): r["failures"] for r in report.collect()} == wanted


def test_lists_of_a_report_gather_the_rows_of_a_group_once(spark):
    items = [(2, 7, "Shipped", None, None, "Bo", "A", 2, 1), (1, 7, "Delivered", None, None, None, "B", 1, 3), (3, 7, "Shipped", None, None, "Al", "A", 1, 2)]
    fact = spark.createDataFrame(items, FACT.replace("decimal(14,2)", "int")).withColumn("total", marts.F.col("total").cast("decimal(14,2)"))
    report = marts.agg_orders(fact)
    order = report.first()
    assert (order["manager"], order["department"]) == ("Bo, Al, Al", "B/B/B/A/A/A")
    assert order["status"] == "Delivered/Delivered/Delivered/Shipped/Shipped/Shipped"
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_collect_list(") == 1


def test_rows_are_repeated_without_an_array_of_equal_values(spark):
    rows = unpacked(spark.createDataFrame([("a", 3), ("b", None), ("c", 0)], "a string, repeats int"))
    assert sorted(r[0] for r in rows.collect()) == ["a", "a", "a", "b"]
    assert "array_repeat" not in rows._jdf.queryExecution().analyzed().toString()


def test_stored_reports_keep_long_lists_packed_and_show_their_texts(spark):
    items = [(2, 7, "Shipped", "c", "1", "Bo", "A", 2, 1), (1, 7, "Delivered", "c", "1", None, "B", 1, 3), (3, 8, "Shipped", "d", "2", None, "A", 1, 2)]
    fact = spark.createDataFrame(items, FACT.replace("decimal(14,2)", "int")).withColumn("total", marts.F.col("total").cast("decimal(14,2)"))
    store = storage.fresh_store(spark, "packed-texts")
    shown = store.replace("agg_orders", jobs.build_report("agg_orders", fact, None))
    wanted = [(7, "Bo", "B/B/B/A"), (8, None, "A/A")]
    for rows in (shown, spark.sql(f"select * from `{store.database}`.agg_orders"), marts.agg_orders(fact)):
        assert [tuple(r) for r in rows.select("id_order", "manager", "department").orderBy("id_order").collect()] == wanted
    assert [len(r[0]) for r in store.read("agg_orders", packed=True).orderBy("id_order").select("department.parts").collect()] == [2, 1]


def test_sorting_a_report_moves_values_and_not_their_repeats(spark):
    fact = spark.createDataFrame([(1, 5, 6, "Cancelled", "Bo", "A", 1, 1000)], "id_order_item bigint, id_product bigint, id_manager bigint, "
                                 "status string, manager_name string, department string, total int, repeats int")
    product = spark.createDataFrame([(5, "p", "d", "red")], "id_product bigint, name string, description string, color string")
    report = marts.unsuccessful_items(fact, product, spark.createDataFrame([(6, "1")], "id_manager bigint, phone_num string"))
    row = report.first()
    assert (row["num_of_declines"], row["status"], row["manager_phone"]) == (1000, ", ".join(["Cancelled"] * 1000), ", ".join("1" * 1000))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("array_join(") < plan.index("Sort [") and "array_join(" not in plan[plan.index("Sort ["):]
