"""Streaming jobs: after a stop and restart they equal the batch jobs, repeats counted once."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyspark.jobs import customers, marketplace, news, workbook
from tallyspark.sources.tables import SCHEMAS
from tallyspark.streaming import jobs as streaming

from compare import normalise

CASES = [
    ("order_sheet", streaming.streaming_monthly_sales, workbook.monthly_sales),
    ("customer_orders", streaming.streaming_weekly_orders, None),
    ("impressions", streaming.streaming_tasker_conversion, marketplace.tasker_conversion),
    ("news_posts", streaming.streaming_corpus_load, news.news_corpus_load),
]


def _split(src: str, stream_dir: str, batch_dir: str, table: str):
    t = pq.read_table(src)
    n = t.num_rows
    first, second = t.slice(0, n // 2), t.slice(n // 3)  # overlapping halves: rows repeated across files
    pq.write_table(first, os.path.join(stream_dir, f"{table}-1.parquet"))
    os.makedirs(os.path.join(batch_dir, f"{table}.parquet"))
    pq.write_table(first, os.path.join(batch_dir, f"{table}.parquet", "part-1.parquet"))
    pq.write_table(second, os.path.join(batch_dir, f"{table}.parquet", "part-2.parquet"))
    return second


@pytest.mark.parametrize("table,stream_job,batch_job", CASES, ids=[c[0] for c in CASES])
def test_restart_matches_batch(spark, sf001, table, stream_job, batch_job):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream_dir, batch_dir = os.path.join(work, "stream"), os.path.join(work, "batch")
    os.makedirs(stream_dir)
    os.makedirs(batch_dir)
    second = _split(os.path.join(sf001, f"{table}.parquet"), stream_dir, batch_dir, table)
    stream_job(spark, stream_dir).collect()
    pq.write_table(second, os.path.join(stream_dir, f"{table}-2.parquet"))
    got = stream_job(spark, stream_dir)
    again = stream_job(spark, stream_dir)
    if batch_job is None:
        expected = customers.weekly_orders(spark, batch_dir).where("num_orders > 0")
    elif table == "news_posts":
        # post ids are unique in the table; the overlap only re-announces files
        expected = batch_job(spark, sf001)
    else:
        expected = batch_job(spark, batch_dir)
    cols = got.columns
    assert cols == expected.columns
    want = normalise([tuple(r) for r in expected.select(*cols).collect()])
    assert normalise([tuple(r) for r in got.collect()]) == want
    assert normalise([tuple(r) for r in again.collect()]) == want


def test_streaming_monthly_sales_drops_order_made_conflicting_later(spark):
    """A later export of an order with different content removes the order from its month."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pa.schema([("order_id", pa.int64()), ("status", pa.string()), ("product_type", pa.string()),
                        ("region_name", pa.string()), ("order_amount", pa.int64()), ("order_date", pa.float64()),
                        ("delivery_date", pa.float64())])
    rows1 = [(1, "order: delivered", "a", "r", 10, 42370.5, None), (2, "order: shipping", "a", "r", 5, 42371.0, None)]
    rows2 = [(1, "order: returned", "a", "r", 10, 42370.5, None), (2, "order: shipping", "a", "r", 5, 42371.0, None)]
    def write(rows, name):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(work, name))
    write(rows1, "order_sheet-1.parquet")
    first = streaming.streaming_monthly_sales(spark, work).collect()
    assert [(r.total_volume, r.total_value) for r in first] == [(2, 15)]
    write(rows2, "order_sheet-2.parquet")
    second = streaming.streaming_monthly_sales(spark, work).collect()
    assert [(r.total_volume, r.total_value) for r in second] == [(1, 5)]


def test_orders_change_months_once_whatever_the_clock_says(spark):
    """An order counts from its first row to the first one that contradicts it; Spark's built-in functions find both."""
    row = lambda at, amount=5: (at, "2020-01", amount, True)
    cases = {1: (1, [9]), -1: (2, [7, 9]), None: (2, [9, 9])}
    states = [(sign, n, sum(at), row(min(at)), row(max(at)), 9) for sign, (n, at) in cases.items()]
    states += [(-1, 3, 30, row(9), row(12), 9), (None, 3, 23, row(6), row(9), 9)]  # set back since the first row; contradicted before
    kind = "struct<at: long, yearmonth: string, amount: long, sale: boolean>"
    df = spark.createDataFrame(states, f"want int, rows long, times long, first {kind}, last {kind}, now long")
    for state in df.collect():
        got = streaming.order_changes(spark.createDataFrame([state], df.schema)).collect()
        assert [r.sign for r in got] == ([] if state.want is None else [state.want])


def test_monthly_sales_stream_runs_no_python_for_its_orders(spark, sf0001, monkeypatch, capsys):
    run = streaming.run_until_caught_up
    monkeypatch.setattr(streaming, "run_until_caught_up", lambda stream, *rest: stream.explain() or run(stream, *rest))
    streaming.streaming_monthly_sales(spark, sf0001)
    plan = capsys.readouterr().out
    assert "Dedup" in plan and "Pandas" not in plan and "Python" not in plan


def test_streaming_conversion_drops_repeats_once(spark, tmp_path, monkeypatch):
    """Rows equal but for the sign of a zero rate are repeats too, in one file or two; a batch is not searched for them again."""
    rows = [(1, 7, 1, 0.0, 3, 1, "a"), (1, 7, 1, -0.0, 3, 1, "a"), (1, 7, 1, 0.0, 3, 1, "a"), (2, 7, 1, None, None, None, None),
            (2, 7, 1, None, None, None, None), (None, 8, 1, float("nan"), 3, 0, "a"), (None, 8, 1, float("nan"), 3, 0, "a"), (3, None, 1, 5.0, 3, 1, "a")]
    frame = spark.createDataFrame(rows, SCHEMAS["impressions"]).toArrow()
    plans, stats = [], streaming.tasker_stats

    def watched(*args, **kwargs):
        plans.append(stats(*args, **kwargs))
        return plans[-1]

    monkeypatch.setattr(streaming, "tasker_stats", watched)
    for part, own in enumerate([frame, frame.slice(1, 1)]):
        pq.write_table(own, tmp_path / f"impressions-{part}.parquet")
        got = streaming.streaming_tasker_conversion(spark, str(tmp_path))
        assert sorted(map(tuple, got.collect())) == [(7, 2, 1, 50.0), (8, 1, 0, 0.0)]
    assert len(plans) == 2
    assert all(p._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1 for p in plans)
