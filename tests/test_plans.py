"""Physical plan checks: built-in expressions only, filters reach the scan."""

import re

import pytest

from hortiflux.functions.payload import decode
from hortiflux.operators import records
from hortiflux.plans import coverage, reviews, scoring, store, topic

BATCH_JOBS = [topic.decode_payloads, topic.extract_readings, topic.message_quality_daily,
              scoring.flag_outliers, scoring.score_ten_second_windows,
              scoring.sliding_window_outliers, scoring.chart_payload, coverage.site_day_coverage,
              store.decode_cells, store.chart_site_series, topic.assign_sequence]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_site_scan_pushes_prefix_filter(spark, small):
    text = plan_text(store.scan_from_key(spark, small))
    assert "StringStartsWith(row_key,f1g1_)" in text


def test_flagship_reads_only_needed_columns(spark, small):
    text = plan_text(scoring.flag_outliers(spark, small))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,msg_key:string,payload:string>" in text


def test_stored_readings_serve_every_look_at_them(spark, small):
    assert "from_json" not in plan_text(reviews.compact_scored_table(spark, small))


def test_live_payloads_are_parsed_once(spark, small):
    rows = topic.messages(spark, small).withColumnRenamed("msg_key", "site")
    plan = plan_text(records.readings_once(decode(rows)).where("ts <= broker_ts"))
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_scored_rows_are_dealt_out_before_they_are_sorted(spark):
    rows = spark.createDataFrame([], "site string, ts timestamp, broker_ts timestamp, kafka_partition int, kafka_offset bigint")
    before_shuffle = plan_text(scoring.resolve_scored(rows)).split("Exchange")[1]
    assert "Sort" not in before_shuffle


def test_readings_are_dealt_to_many_tasks_where_few_partitions_are_set(spark, small):
    def places(df):
        return re.findall(r"hashpartitioning\((\w+)#\d+L?, (\w+)#\d+L?, (\d+)\)", plan_text(df))

    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert places(topic.decode_payloads(spark, small)) == [("kafka_partition", "kafka_offset", "200")]
    scored = scoring.filter_outliers(spark, small)
    # only the statistics, one row per site and day of each task, go to the session's 8
    assert sorted(places(scored)) == [("site", "day", "200"), ("site", "day", "200"), ("site", "day", "8"), ("site", "ts", "200")]
    assert "SortMergeJoin" not in plan_text(scored)


def test_a_task_holds_its_records_once_while_copies_are_removed(spark, small):
    for df in (topic.extract_readings(spark, small), topic.decode_payloads(spark, small), topic.parse_event_time(spark, small)):
        plan = plan_text(df)
        assert "HashAggregate" not in plan
        assert len(re.findall(r"\bSort \[", plan)) == 1
