"""Typed CSV reading, versions of working tables, and ingests that keep every rejected row."""

import pytest

from tallyspark.jobs import customers, marketplace
from tallyspark.operators import market
from tallyspark.sources.sinks import replace_table
from tallyspark.sources.tables import SCHEMAS, read_csv_typed, read_table

from compare import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("table", ["order_sheet", "customer_orders", "news_posts"])
def test_csv_and_parquet_copies_give_the_same_rows(spark, sf0001, tmp_path, table):
    raw = read_table(spark, sf0001, table)
    raw.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                      timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(str(tmp_path / table))
    assert rows(read_csv_typed(spark, str(tmp_path / table), SCHEMAS[table], multi_line=table == "news_posts")) == rows(raw)


def test_csv_with_a_wrong_value_fails(spark, tmp_path):
    (tmp_path / "bridge.csv").write_text("order_id,user_id\n1,2\nx,3\n")
    with pytest.raises(Exception, match="Malformed records"):
        read_csv_typed(spark, str(tmp_path / "bridge.csv"), SCHEMAS["user_order_sheet"]).collect()


def test_an_earlier_result_outlives_a_second_load(spark):
    first = replace_table(spark.range(5), "numbers", "/some/input")
    second = replace_table(spark.range(3), "numbers", "/some/input")
    assert (first.count(), second.count(), spark.table("numbers").count()) == (5, 3, 3)


@pytest.mark.parametrize("name, job", [("impressions", marketplace.impressions_ingest), ("customer_orders", customers.customer_orders_ingest)])
def test_an_ingest_accounts_for_every_row(spark, odd, name, job):
    raw = read_table(spark, odd, name)
    accepted, distinct = job(spark, odd).count(), raw.distinct().count()
    report = spark.table(f"{name}_load_report").first()
    rejected = spark.table(f"{name}_quarantine")
    assert (report.read, report.repeated) == (raw.count(), raw.count() - distinct)
    assert (report.accepted, report.rejected) == (accepted, distinct - accepted) == (spark.table(f"{name}_clean").count(), rejected.count())
    assert rejected.where("reason IS NULL").count() == 0


def test_sets_are_judged_without_a_second_shuffle_of_all_rows(spark):
    nan = float("nan")
    rows = [(1, 5, 1, 9.0, 3, 1, "a"), (1, 5, 1, 9.0, 3, 1, "a"), (1, 6, 2, 9.0, 3, 0, "a"),  # a repeated hire is one hire
            (2, 5, 1, 9.0, 3, 1, "a"), (2, 5, 1, 9.0, 3, 1, None),  # two hires that differ in a missing category
            (3, 5, 1, 0.0, None, 1, None), (3, 5, 1, -0.0, None, 1, None), (4, 5, 1, nan, 3, 1, "a"), (4, 5, 1, nan, 3, 1, "a"),
            (5, 5, 1, None, 3, 1, "a"), (5, 5, 1, 9.0, 3, 1, "a"), (6, 5, 1, 9.0, 3, 0, "a"), (6, 6, 2, 9.0, 3, 0, "b"),
            (7, 5, 1, 9.0, 3, 1, "a"), (7, 6, 0, 9.0, 3, 1, "b"), (None, 5, 1, 9.0, 3, 1, "a"), (None, 6, 1, 9.0, 3, 1, "b")]
    judged = market.judge_rows(spark.createDataFrame(rows, SCHEMAS["impressions"]))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.recommendation_id or 0, r.tasker_id, r.copies, r.reason or "") for r in judged.collect())
    assert found == [(0, 5, 1, "null_recommendation_id"), (0, 6, 1, "null_recommendation_id"), (1, 5, 2, ""), (1, 6, 1, ""),
                     (2, 5, 1, "several_hires"), (2, 5, 1, "several_hires"), (3, 5, 2, ""), (4, 5, 2, ""),
                     (5, 5, 1, "several_hires"), (5, 5, 1, "several_hires"), (6, 5, 1, "mixed_categories"), (6, 6, 1, "mixed_categories"),
                     (7, 5, 1, ""), (7, 6, 1, "bad_position")]
    assert sum("Exchange hashpartitioning" in line and "tasker_id" in line for line in plan.splitlines()) == 1
