"""Merging order events into the status table batch by batch.

The small batches here are made up for the tests.
"""

import datetime as dt

from eventlens.plans import orders
from eventlens.session import fresh_dir
from eventlens.sources.tables import ORDER_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(spark, data):
    return spark.createDataFrame(data, ORDER_SCHEMA)


def test_batches_merge_to_the_same_status_as_one_batch(spark, sf_small):
    from eventlens.sources.tables import read_table
    events = read_table(spark, sf_small, "order_events")
    root = fresh_dir(spark, "status-test")
    orders.merge_order_status(spark, root, events.filter("seq % 3 = 0"))
    orders.merge_order_status(spark, root, events.filter("seq % 3 = 1"))
    orders.merge_order_status(spark, root, events.filter("seq % 3 = 0"))
    got = orders.merge_order_status(spark, root, events.filter("seq % 3 = 2"))
    want = orders.order_current_status(spark, sf_small)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_merging_a_batch_twice_changes_nothing(spark):
    root = fresh_dir(spark, "status-test")
    batch = rows(spark, [(1, 10, "create", at(0)), (2, 10, "pay", at(5)), (2, 10, "pay", at(5)),
                         (3, 11, "create", at(1)), (4, None, "pay", at(1)), (5, 11, None, at(2))])
    first = sorted(orders.merge_order_status(spark, root, batch).collect())
    again = sorted(orders.merge_order_status(spark, root, batch).collect())
    assert first == again
    by_order = {r.order_id: r for r in first}
    assert by_order[10].events == 2 and by_order[10].last_event == "pay" and by_order[10].last_seq == 2
    assert by_order[11].events == 1 and by_order[11].last_event == "create"


def test_later_batch_with_an_earlier_event_keeps_the_latest(spark):
    root = fresh_dir(spark, "status-test")
    orders.merge_order_status(spark, root, rows(spark, [(5, 7, "pay", at(10))]))
    got = orders.merge_order_status(spark, root, rows(spark, [(3, 7, "create", at(2)), (6, 7, "modify", at(10))]))
    row = got.collect()[0]
    assert (row.last_event, row.last_seq, row.events, row.first_ts) == ("modify", 6, 3, at(2).replace(tzinfo=None))
