"""Work is dealt by the number of rows, and wide values stay out of sorts and shuffles."""

import pytest
from pyspark.sql import functions as F

from spotgrid.operators.flat import by_document
from spotgrid.operators.spread import MOST_TASKS, task_count
from spotgrid.plans import exports, households, landing, prices
from spotgrid.sources import tables


def tasks_of(rows):
    """How many tasks the rows come from."""
    return rows.select(F.spark_partition_id()).distinct().count()


def plan_of(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(1000)
    assert task_count(rows, 100) == 10
    assert task_count(rows, 1) == MOST_TASKS


@pytest.mark.parametrize("job", [exports.last_point_per_position, exports.archive_document_prices, exports.forward_fill_points])
def test_exports_are_not_merged_into_one_task(spark, small_dir, job):
    assert by_document(tables.curve_points(spark, small_dir)).rdd.getNumPartitions() == 4
    assert tasks_of(job(spark, small_dir)) == 4


def test_newest_exports_are_not_merged_into_one_task(spark, small_dir):
    assert tasks_of(exports.latest_export_rows(spark, small_dir)) == 4


def test_charging_makes_no_row_for_each_quarter_hour(spark):
    sessions = spark.sql("SELECT 1L event_id, 2L user_id, 'A' zone, TIMESTAMP'2026-01-01 11:50:00Z' parked_at, 5.5D kwh")
    stored = spark.sql(
        "SELECT 'A' zone, t timestamp, CAST(hour(t) AS DECIMAL(18,6)) price_eur_mwh, t created_at, DATE'2026-01-01' market_month "
        "FROM (SELECT explode(sequence(TIMESTAMP'2026-01-01 00:00:00Z', TIMESTAMP'2026-01-02 12:00:00Z', INTERVAL 15 MINUTES)) t)"
    )
    plan = households.charging_plan(sessions, stored)
    assert "explode(sequence(ceil" not in plan_of(plan).lower()
    row = plan.select(F.size("planned").alias("n"), F.unix_seconds(F.col("arrival")[0]["slot"]).alias("first")).first()
    assert (row.n, row.first) == (2, 1767268800)  # 12:00 UTC


def test_checked_keys_are_dealt_before_they_are_grouped(spark, small_dir):
    plan = plan_of(prices.key_violations(spark, small_dir))
    assert "RepartitionByExpression [zone" in plan


def test_duplicate_landings_group_digests_not_texts(spark, small_dir):
    grouped = [line for line in plan_of(landing.duplicate_landings(spark, small_dir)).splitlines() if "Aggregate" in line]
    assert grouped and not any("xml#" in line for line in grouped)
