"""Forecasts of repeat orders for customers who keep a steady pace."""

import datetime as dt

import pytest

from tallyspark.operators.forecast import forecast_error, repeat_orders

SCHEMA = "customer_id long, gender int, order_ts timestamp, value double"
START = dt.datetime(2020, 1, 1, 12)


def order(customer, day, value=1.0):
    return (customer, 0, START + dt.timedelta(days=day), value)


def by_key(frame):
    return {(r.as_of, r.customer_id): (r.expected_orders, r.actual_orders) for r in frame.collect()}


@pytest.fixture(scope="module")
def rows():
    # Customers start on different days, so that orders are spread evenly over time.
    return [order(c, day) for c in range(60) for pace in [10 if c < 30 else 60] for day in range(2 * c % pace, 721, pace)] + [
        order(99, 720), order(98, 700)]


def test_steady_customers(spark, rows):
    found = by_key(repeat_orders(spark.createDataFrame(rows + rows[:20], SCHEMA)))
    end = (START + dt.timedelta(days=720)).date()
    before = end - dt.timedelta(days=90)
    assert {k for k in found} == {(end, c) for c in [*range(60), 98, 99]} | {(before, c) for c in range(60)}
    for c in range(60):
        placed = sum(1 for r in rows if r[0] == c and before < r[2].date() <= end)
        assert found[before, c][1] == placed and found[end, c][1] is None
    assert min(found[before, c][0] for c in range(30)) > 2 * max(found[before, c][0] for c in range(30, 60))
    known = [v for (day, _), v in found.items() if day == before]
    assert sum(e for e, _ in known) == pytest.approx(sum(a for _, a in known), rel=0.05)
    report = forecast_error(repeat_orders(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r.as_of, r.customers, r.actual_orders) for r in report] == [(before, 60, sum(a for _, a in known))]


def test_later_orders_change_nothing(spark, rows):
    cut = START + dt.timedelta(days=631)
    moved = [(r[0] % 5 if r[2] > cut else r[0], r[1], r[2], r[3] + i) for i, r in enumerate(rows)]
    a, b = (by_key(repeat_orders(spark.createDataFrame(x, SCHEMA))) for x in (rows, moved))
    before = min(day for day, _ in a)
    assert {k: v[0] for k, v in a.items() if k[0] == before} == pytest.approx({k: v[0] for k, v in b.items() if k[0] == before})


def test_single_order_and_no_rows(spark):
    assert by_key(repeat_orders(spark.createDataFrame([order(1, 0)], SCHEMA))) == {(START.date(), 1): (0.0, None)}
    assert by_key(repeat_orders(spark.createDataFrame([], SCHEMA))) == {}
