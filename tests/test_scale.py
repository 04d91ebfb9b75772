"""Scalability tests: scans are pruned, jobs avoid cross joins, and hot keys do not overload a single task.

The skew test simulates a cluster at small scale. Automatic broadcast joins are disabled, the thresholds for splitting
a skewed partition are scaled down with the data, and per-task row counts are read from Spark's event log.
"""

import json
import multiprocessing
import random
import re
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from aislewatch.operators import charts, leaders, ordered
from aislewatch.plans import catalog
from aislewatch.sources.tables import shop_events
from aislewatch.workspace import materialize
from tests import shop
from tests.sessions import create_test_session
from tests.shop import DAY, MINUTE, TEN_AM_MS, event

JOBS = catalog.discover_jobs()
ROWS = 48_000
HOT_USER_BRAND_COUNT = 5_000
FILES = 12

SCALED_DOWN_CONF = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.scheduler.listenerbus.eventqueue.capacity": "1000000",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": str(FILES),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# One job per join, sort or stateful pattern. Plain aggregations already handle hot keys through partial aggregation.
SKEW_PRONE_JOBS = [
    "dashboard_app",
    "strict_log_check",
    "land_event_log",
    "drop_resent_events_stream",
    "charts_from_count_changes",
    "window_top_ten",
    "live_replay_drift",
    "repair_sliding_counts",
    "trailing_hour_top_categories",
    "sliding_distinct_viewers",
    "rolling_active_users",
    "purchase_frequency_history",
    "decile_top_brands",
    "top_brands_per_category",
    "brand_browse_groups",
    "buyer_total_changelog",
    "frequency_bucket_moves",
    "heavy_viewer_alerts_stream",
    "purchase_view_match_stream",
    "user_sessions_stream",
    "brand_recommendations",
    "brand_browse_rank",
    "spend_decile_stream",
    "chart_revision_feed",
    "shard_catchup_stream",
]


def skewed_events():
    """Generate equal thirds of: duplicates of two events, a hot user's bulk upload for one product, and uniform events.

    The hot user also views thousands of rare brands once each, alternating with views of the hot brand.
    """
    rng = random.Random(81)
    start = TEN_AM_MS + 63 * DAY
    events = []
    for _ in range(ROWS // 3):
        event_type = rng.choice(["view", "view", "purchase"])
        event_ms = start + rng.randrange(28 * DAY)
        category, brand, user = (
            f"{prefix}{rng.randrange(size)}"
            for prefix, size in (("c", 30), ("b", 300), ("u", 3000))
        )
        events += [
            event(start + DAY, event_type, "hot", "hot", "hot"),
            event(event_ms, event_type, "hot", "hot", "hot", received=start + 28 * DAY),
            event(
                event_ms + MINUTE,
                event_type,
                category,
                brand,
                user,
                rng.choice([5.0, 5.0, rng.random()]),
            ),
        ]
    viewed_brands = [
        brand for i in range(HOT_USER_BRAND_COUNT) for brand in ("hot", f"rare{i}")
    ]
    return events + [
        event(start + 1000 * i, "view", None, brand, "hot")
        for i, brand in enumerate(viewed_brands)
    ]


def write_skewed_tables(folder):
    events = skewed_events()
    tables = {
        "shop_events": events,
        "log_messages": shop.as_messages(events),
        "view_count_changes": [
            {
                "change_seq": n,
                "dim_name": "brand",
                "window_start_ms": start,
                "dim_value": value,
                "view_count": n % 7,
            }
            for n in range(ROWS)
            for start, value in [
                ((TEN_AM_MS, "hot"), (TEN_AM_MS, f"b{n}"), (TEN_AM_MS + n, "hot"))[
                    n % 3
                ]
            ]
        ],
        "buyer_changes": [
            {**row, "change_seq": n, "purchases": n % 13}
            for n, row in enumerate(events)
        ],
    }
    for table, rows in tables.items():
        for part in shop.split_rows(rows, FILES):
            shop.add_file(folder, table, part)


def run_with_event_log(folder, names):
    """Run the jobs with event logging. Needs a separate process, as the log can only be enabled at Spark startup."""
    spark = create_test_session(
        folder, {**SCALED_DOWN_CONF, "spark.eventLog.dir": f"{folder}/log"}
    )

    def run_job(name):
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(name)
        JOBS[name](spark.newSession(), str(folder)).write.format("noop").mode(
            "overwrite"
        ).save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, names))
    spark.stop()


@dataclass
class ExecutionTrace:
    """A job's physical plan operators and the shuffle records read by each task, grouped by stage."""

    operators: set = field(default_factory=set)
    stages: dict = field(default_factory=dict)


def operators_of(plan):
    return {plan["nodeName"]}.union(*map(operators_of, plan["children"]))


@pytest.fixture(scope="module")
def traces(tmp_path_factory, request):
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "traces" in item.fixturenames
    ]
    folder = tmp_path_factory.mktemp("skewed")
    (folder / "log").mkdir()
    write_skewed_tables(folder)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder, list(dict.fromkeys(job_names))).result()

    traces_by_tag = defaultdict(ExecutionTrace)
    shuffle_reads = defaultdict(list)
    with next((folder / "log").glob("local-*")).open(encoding="utf-8") as log:
        for entry in map(json.loads, log):
            if entry["Event"].endswith("SQLExecutionStart"):
                for tag in entry["jobTags"]:
                    traces_by_tag[tag].operators |= operators_of(entry["sparkPlanInfo"])
            elif entry["Event"].endswith("JobStart"):
                for tag in entry["Properties"].get("spark.job.tags", "").split(","):
                    traces_by_tag[tag].stages |= {
                        stage_id: shuffle_reads[stage_id]
                        for stage_id in entry["Stage IDs"]
                    }
            elif "Task Metrics" in entry:
                shuffle_reads[entry["Stage ID"]].append(
                    entry["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    return traces_by_tag


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_hot_keys_do_not_skew_shuffle_reads(traces, name):
    stages = traces[name].stages.values()
    assert stages
    assert [
        reads
        for reads in stages
        if max(reads, default=0) > max(ROWS / 10, sum(reads) / 5)
    ] == []


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(traces, name):
    operators = traces[name].operators
    assert operators
    assert [
        operator
        for operator in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas", operator)
    ] == []


@pytest.mark.parametrize("name", ["spend_decile_stream"])
def test_only_paid_purchases_and_rejects_are_shuffled(traces, name):
    events = skewed_events()
    reject_count = len(shop.as_messages(events)) - len(events)
    paid_count = sum(row["event_type"] == "purchase" for row in events)
    # The one large shuffle is read by both branches of the query.
    assert (
        max(map(sum, traces[name].stages.values()))
        <= 2 * (paid_count + reject_count)
        < len(events)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sliding_counts_no_grace",
        "late_view_report",
        "clock_jump_report",
        "live_replay_drift",
        "trailing_hour_top_categories",
    ],
)
def test_stream_time_and_top_k_jobs_scan_source_once(
    spark, data_root, capsys, monkeypatch, name
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    for module in (leaders, ordered):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    assert (
        get_query_plan(JOBS[name](spark, str(data_root / "sf0.001")), capsys).count(
            "ReadSchema"
        )
        == 1
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("topic", "pushed", "columns", "shuffles"),
    [
        (
            "category_views",
            "EqualTo(event_type,view)",
            {"event_time", "event_type", "category_code"},
            3,
        ),
        ("brand_views", "IsNotNull(brand)", {"event_time", "event_type", "brand"}, 3),
        ("hourly_users", "IsNotNull(user_id)", {"event_time", "user_id"}, 3),
        (
            "purchase_frequency",
            "EqualTo(event_type,purchase)",
            {"event_type", "user_id"},
            3,
        ),
        ("decile", "GreaterThan(price,0.0)", {"event_type", "user_id", "price"}, 2),
    ],
)
def test_chart_scans_once_with_pruning_and_pushdown(
    spark, data_root, capsys, topic, pushed, columns, shuffles
):
    plan = get_query_plan(
        charts.CHART_BUILDERS[topic](shop_events(spark, str(data_root / "sf0.001"))),
        capsys,
    )
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert pushed in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


@pytest.mark.parametrize(
    "name", ["decode_events", "normalize_event_time", "strict_log_check"]
)
def test_message_json_is_parsed_once(spark, data_root, capsys, name):
    assert (
        get_query_plan(JOBS[name](spark, str(data_root / "sf0.001")), capsys).count(
            "from_json("
        )
        == 1
    )
