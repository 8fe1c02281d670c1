"""Monthly summaries of subscribers against exact counts."""

import datetime as dt

from tallyspark.operators.reach import month_summaries, reach

PANEL = "customer_id long, month_of date, open_subscriber int"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def pairs(frame):
    return {(r.from_month, r.to_month): (r.reached, r.kept) for r in frame.collect()}


def exact(rows):
    opened = {m: {c for c, n, o in rows if n == m and o == 1 and c is not None} for m in {m for _, m, _ in rows if m}}
    return {(a, b): (len(set().union(*[opened[m] for m in opened if a <= m <= b])), len(opened[a] & opened[b]))
            for a in opened for b in opened if a <= b}


def test_small_sets_are_exact_and_months_are_added_alone(spark, tmp_path):
    folder = str(tmp_path / "summaries")
    rows = [(c, month(m), int((c + m) % 3 > 0)) for m in (0, 1, 3) for c in range(60)]
    rows += [(1, month(4), 0), (None, month(1), 1), (5, None, 1), (7, month(0), None), *rows[:9]]
    assert pairs(reach(month_summaries(spark.createDataFrame(rows, PANEL), folder))) == exact(rows)
    before = spark.read.parquet(folder).count()
    later = rows + [(c, month(5), 1) for c in range(40, 90)]
    assert pairs(reach(month_summaries(spark.createDataFrame(later[::-1], PANEL), folder))) == exact(later)
    assert spark.read.parquet(folder).count() == before + 1
    changed = later + [(1000, month(3), 1)]
    assert pairs(reach(month_summaries(spark.createDataFrame(changed, PANEL), folder))) == exact(changed)
    assert spark.read.parquet(folder).count() == before + 2


def test_large_sets_are_close(spark, tmp_path):
    panel = spark.range(150_000).selectExpr("id % 50000 AS customer_id", "add_months(date '2020-01-01', int(id / 50000)) AS month_of",
                                            "int((id % 50000 + 7 * int(id / 50000)) % 4 > 0) AS open_subscriber")
    found = pairs(reach(month_summaries(panel, str(tmp_path / "summaries"))))
    for pair, (reached, kept) in exact([tuple(r) for r in panel.collect()]).items():
        assert abs(found[pair][0] - reached) <= 0.05 * reached
        assert abs(found[pair][1] - kept) <= 0.05 * reached


def test_no_rows(spark, tmp_path):
    assert pairs(reach(month_summaries(spark.createDataFrame([], PANEL), str(tmp_path / "summaries")))) == {}
