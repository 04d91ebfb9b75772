"""Every job that SQL can state, against that SQL: on the sample tables, on awkward rows and on no rows."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from aislewatch.functions.time import to_epoch_ms
from aislewatch.plans import catalog
from aislewatch.plans.spend import PERIOD_SPLIT
from tests import shop
from tests.compare import assert_matches_sql

JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"
JOBS = catalog.discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if catalog.get_job_sql(job)]


def start_jobs_concurrently(spark, data_dir, job_names):
    """Run jobs in a thread pool, each in its own session, since they are mostly idle on small inputs."""

    def run_job(name):
        return JOBS[name](spark.newSession(), str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def selected(request, test_name):
    module_items = [item for item in request.session.items if item.path == request.path]
    return [
        item.callspec.params["name"]
        for item in module_items
        if item.originalname == test_name
    ]


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    near_epoch_events = shop.generate_edge_case_events(
        1, count=100, start=-2 * shop.HOUR
    )
    burst_events = [
        shop.event(shop.TEN_AM_MS + 14 * shop.HOUR + step, user="busy")
        for step in range(-21, 3)
    ]
    events = (
        near_epoch_events
        + burst_events
        + shop.generate_edge_case_events(
            2, start=to_epoch_ms(PERIOD_SPLIT) - 8 * shop.DAY
        )
    )
    far_future = shop.from_epoch_ms(shop.TEN_AM_MS + 2600 * shop.DAY)
    events.append(
        {**events[-40], "event_time": far_future, "event_type": "view", "brand": "a"}
    )
    tables = {
        "shop_events": events,
        "log_messages": shop.as_messages(
            near_epoch_events + shop.generate_edge_case_events(3) + events[200:260]
        ),
        "view_count_changes": shop.generate_count_changelog(4),
        "buyer_changes": shop.generate_buyer_changelog(5),
    }
    for table, rows in tables.items():
        for file_index in range(3):
            shop.add_file(folder, table, rows[file_index::3])
    return folder


@pytest.fixture(scope="module")
def on_samples(spark, data_root, request):
    yield from start_jobs_concurrently(
        spark, data_root / "sf0.001", selected(request, "test_sample_tables")
    )


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_tables, request):
    yield from start_jobs_concurrently(
        spark, awkward_tables, selected(request, "test_awkward_tables")
    )


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory, request):
    folder = tmp_path_factory.mktemp("empty")
    for table in shop.SCHEMAS:
        shop.add_file(folder, table, [])
    yield from start_jobs_concurrently(
        spark, folder, selected(request, "test_empty_tables")
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_tables(on_samples, data_root, name):
    result = on_samples[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, data_root / "sf0.001", catalog.get_job_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_awkward_tables(on_awkward, awkward_tables, name):
    result = on_awkward[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, awkward_tables, catalog.get_job_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty, name):
    result = on_empty[name].result()
    assert result.num_rows == 0
    [documented_columns] = re.findall(
        rf"^\| `{name}` \|.*\| (.*) \|$",
        JOBS_DOC_PATH.read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert result.column_names == documented_columns.split(", ")
