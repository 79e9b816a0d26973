"""Physical plan checks: pruning and pushdown reach the scan, no Python on raw rows, top-k not sort."""

import re

from pluvio.operators import inference, rows
from pluvio.plans import analysis, reports
from pluvio.sources.observations import ROWS_A_TASK, clean_observations, read_observations


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scan_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(analysis.group_means(spark, sf0001))
    schemas = scan_schemas(text)
    assert schemas, text
    for s in schemas:
        assert "note" not in s and "station_id" not in s and "received_at" not in s


def test_filters_reach_the_scan(spark, sf0001):
    df = rows.filter_equals(read_observations(spark, sf0001), "station_id", 10000001)
    text = plan(df.select("obs_id"))
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,10000001)]" in text


def test_deduplication_is_a_hash_aggregate(spark, sf0001):
    text = plan(analysis.group_means(spark, sf0001))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_copies_are_removed_in_tasks_of_bounded_size(spark, sf0001):
    raw = read_observations(spark, sf0001)
    tree = plan(clean_observations(raw, 100 * ROWS_A_TASK)).split("\n\n")[0]
    scanned = tree[tree.index("Exchange"):]
    assert "Aggregate" not in scanned, tree  # a scan task holds no rows
    assert clean_observations(raw, 100 * ROWS_A_TASK).rdd.getNumPartitions() == 100


def test_no_python_on_rows_for_summaries(spark, sf0001):
    for job in (analysis.describe_shape, analysis.group_stats, analysis.outlier_summary, analysis.histogram,
                analysis.correlation_matrix, analysis.box_stats, analysis.station_quality):
        text = plan(job(spark, sf0001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, job.__name__


def test_p_values_run_after_aggregation(spark, sf0001):
    text = plan(analysis.t_test(spark, sf0001))
    lines = text.splitlines()
    udf = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    below = "\n".join(lines[udf + 1:])
    assert "HashAggregate" in below or "ObjectHashAggregate" in below


def test_first_rows_are_a_top_k(spark, sf0001):
    text = plan(reports.filtered_readings_json(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_values_of_a_measure_do_not_meet_in_one_task_to_be_ranked(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "variable string, x double")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(inference.value_ranks(values, ["variable"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    # the only join of values by a key is that by measure and bucket
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", text, re.M)) == 1
