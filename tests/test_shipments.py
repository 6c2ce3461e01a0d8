"""Alerts for overdue shipments: late events, restarts and the end of the feeds, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart import storage
from ordermart.streaming import feeds, shipments

ITEMS = "id_order_item long, entered_at timestamp_ntz"
LOGS = "id_order_item long, status string, status_timestamp timestamp_ntz, received_at timestamp_ntz"


def at(day: float) -> dt.datetime:
    return dt.datetime(2024, 3, 29) + dt.timedelta(days=day)


@pytest.fixture(scope="module")
def session(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", shipments.STATE_STORE)
    own.conf.set("spark.sql.shuffle.partitions", "3")
    return own


def run(session, store, rounds) -> set:
    """Deliver each round of rows as new files, and start the stream anew for each."""
    items, logs = (session.readStream.schema(schema).parquet(f"{store.root}/_feed/{name}/*") for name, schema in (("items", ITEMS), ("logs", LOGS)))
    for number, (new_items, new_logs) in enumerate(rounds):
        session.createDataFrame(new_items, ITEMS).write.parquet(f"{store.root}/_feed/items/{number}")
        session.createDataFrame(new_logs, LOGS).write.parquet(f"{store.root}/_feed/logs/{number}")
        feeds.run_to_end(shipments.overdue_shipments_stream(items, logs, store, "alerts", f"{store.root}/_streams/alerts"))
    return {tuple(r) for r in shipments.alerts(store, "alerts").collect()}


#: Item, day of entry, and its events as (status, day of the event, day of its arrival).
SHOP = [
    (1, 0, [("Shipped", 1, 1)]),
    (2, 0, [("Pending", 0, 0), ("Delivered", 1, 1)]),  # never settled
    (3, 0, [("Shipped", 5, 5), ("Cancelled", 4, 6)]),
    (4, 0, [("Shipped", 2, 7)]),  # in time, but reported late
    (5, 0, [("Cancelled", 3, 3)]),  # at the last moment
    (6, 1, [("shipped", 2, 2), (None, 2, 2), ("Shipped", None, 4.5)]),
    (7, 5, []),  # due when the feeds end
    (8, 5.00001, []),  # due later
    (9, 4, [("Shipped", 7, 7.00001)]),  # reported a moment too late
    (10, None, [("Shipped", 1, 1)]),
]
EXPECTED = {
    (2, at(3), None, "open"), (3, at(3), at(4), "late"), (4, at(3), at(2), "withdrawn"), (6, at(4), None, "open"),
    (7, at(8), None, "open"), (9, at(7), at(7), "withdrawn"),
}


@pytest.mark.parametrize("cuts", [[], [3, 7.000005]])
def test_alerts_do_not_depend_on_batches_and_restarts(session, spark, cuts):
    store = storage.fresh_store(spark, "test-overdue")
    edges = [-1, *cuts, 99]
    time = lambda day: None if day is None else at(day)
    items = [(i, time(day)) for i, day, _ in SHOP] + [(None, at(0)), (1, at(0))]
    logs = [(i, status, time(when), at(arrived)) for i, _, events in SHOP for status, when, arrived in events]
    logs += [(99, "Shipped", at(1), at(1)), (None, "Shipped", at(1), at(1)), (2, "Delivered", at(8), at(8))]
    inside = lambda t, a, b: at(a) < (t or at(0)) <= at(b)
    rounds = [([r for r in items if inside(r[1], a, b)], [r for r in logs if inside(r[3], a, b)]) for a, b in zip(edges, edges[1:], strict=False)]
    assert run(session, store, rounds) == EXPECTED


def test_events_read_late_still_settle_their_items(session, spark):
    store = storage.fresh_store(spark, "test-read-late")
    rounds = [([(1, at(0)), (2, at(0)), (3, at(5))], []), ([], [(1, "Shipped", at(1), at(1)), (2, "Shipped", at(4), at(4.5))])]
    assert run(session, store, rounds) == {(2, at(3), at(4), "late")}


def test_no_alerts_without_rows(session, spark):
    store = storage.fresh_store(spark, "test-no-overdue")
    assert run(session, store, [([], [])]) == set()
