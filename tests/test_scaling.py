"""Test the scalability of query plans and the operators they rely on."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from aeroclime.operators.frames import in_order
from aeroclime.operators.lookup import Lookup
from aeroclime.operators.sequences import (
    SLICE_KEYS,
    SLICE_ROWS_SETTING,
    number_and_link_runs,
    find_runs,
    with_bounded_slices,
)
from aeroclime.plans.catalog import discover_queries
from aeroclime.session import materialize, setting, get_shared_folder
from tests.comparing import assert_same_rows, run_reference_query, rows

QUERIES = discover_queries()
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
CORE_QUERIES = [
    "hourly_weather",
    "hourly_weather_local",
    "daily_weather",
    "hourly_weather_corrected",
    "daily_weather_corrected",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_plans_avoid_python_udfs_and_shuffle_only_aggregates(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SortMergeJoin|SinglePartition", plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 2
    assert "In(source_year, [2023,2024])" in plan
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("latitude|report_id|received_at|wind_direction", read_schema)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_within_threshold(spark, plan_of, how):
    facts_df = spark.range(0, 200, 1, 16).selectExpr(
        "id", "nullif(greatest(id - 150, 0), 7) AS key"
    )
    lookup = Lookup(
        spark.range(40).selectExpr(
            "nullif(id % 30, 9) AS key", "repeat('x', 100) AS label"
        )
    )
    assert lookup.n_bytes > 4000
    with setting(spark, BROADCAST_THRESHOLD_KEY, "8k"):
        assert "BroadcastHashJoin" in plan_of(lookup.join(facts_df, ["key"], how))
        expected = rows(lookup.join(facts_df, ["key"], how))
    with setting(spark, BROADCAST_THRESHOLD_KEY, "4000b"):
        assert "Broadcast" not in plan_of(lookup.join(facts_df, ["key"], how))
        assert rows(lookup.join(facts_df, ["key"], how)) == expected


def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(0, 3200, 1, 32).selectExpr("0L AS key")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = Lookup(spark.range(1).toDF("key")).join(facts_df, ["key"])
        partition_ids = [
            partition_id for (partition_id,) in rows(joined_df, "spark_partition_id()")
        ]
    assert (
        len(partition_ids) == 3200
        and max(map(partition_ids.count, set(partition_ids))) < 1000
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        ordered_df = in_order(
            spark.range(5000).selectExpr("nullif(id * 7919 % 5000, 0) AS key"), "key"
        )
        assert len(set(rows(ordered_df, "spark_partition_id()"))) > 1
        assert [tuple(row) for row in ordered_df.collect()] == [
            *((n, n) for n in range(1, 5000)),
            (5000, None),
        ]


@pytest.mark.parametrize(
    "name", ["temperature_spikes", "stuck_sensor_runs", "station_position_history"]
)
def test_results_do_not_depend_on_slicing(spark, hostile_dir, name):
    with setting(spark, SLICE_ROWS_SETTING, "2"):
        assert_same_rows(
            QUERIES[name](spark, hostile_dir), run_reference_query(hostile_dir, name)
        )


@pytest.mark.parametrize(
    "report_id",
    [
        "id",
        "xxhash64(id)",
        "if(id = 0, 1000000000000, id)",
        "id DIV 2 + id % 2 * 1000000000000",
    ],
)
def test_heavily_duplicated_report_is_split_into_bounded_slices(spark, report_id):
    duplicates_df = spark.range(400_000).selectExpr(
        "0 AS key", "5L AS utc_minute", f"{report_id} AS report_id"
    )
    sizes = [
        size
        for (size,) in rows(
            with_bounded_slices(duplicates_df, ["key"]).groupBy(*SLICE_KEYS).count(),
            "count",
        )
    ]
    assert sum(sizes) == 400_000 and max(len(sizes), *sizes) < 1000


@pytest.mark.parametrize(
    ("max_gap", "slice_rows"), [(None, "1000"), (900, "1000"), (None, "5"), (900, "5")]
)
def test_runs_are_merged_across_slices(spark, max_gap, slice_rows):
    rng, series, expected = random.Random(4), [], []
    for key, change_probability in enumerate([0.01, 0.2, 0.9]):
        minute, state, runs = -5000, 0, []
        for report_id in range(600):
            gap = rng.choice([0, 0, 60, 240, 900, 901, 3000])
            state_changed = rng.random() < change_probability
            minute = minute + gap
            state = (state + state_changed) % 2
            series.append((key, minute, report_id, state))
            if state_changed or not runs or (max_gap and gap > max_gap):
                runs.append([])
            runs[-1].append(minute)
        next_starts = [run[0] for run in runs[1:]] + [None]
        expected += [
            (key, index + 1, run[0], run[-1], len(run), next_starts[index])
            for index, run in enumerate(runs)
        ]
    series_df = spark.createDataFrame(
        series * 2, "key int, utc_minute bigint, report_id bigint, state int"
    )
    with setting(spark, SLICE_ROWS_SETTING, slice_rows):
        sliced_df = with_bounded_slices(series_df, ["key"])
    actual_df = number_and_link_runs(
        find_runs(sliced_df, ["key"], ["state"], ["report_id"], max_gap), ["key"]
    )
    assert (
        rows(
            actual_df,
            "key",
            "run_number",
            "run_start",
            "run_end",
            "n_rows",
            "next_start",
        )
        == expected
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
