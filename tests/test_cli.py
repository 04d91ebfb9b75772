"""Tests for the CLI, settings loading and the shared checkpoint directory."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from aislewatch import workspace
from aislewatch.cli import main
from aislewatch.plans import catalog
from aislewatch.plans import sql_parts as sql
from aislewatch.settings import load_dashboard_settings
from aislewatch.sinks.topics import KafkaPublisher, ParquetPublisher
from tests import shop
from tests.compare import assert_matches_sql, rows
from tests.shop import DAY, TEN_AM_MS, event

EXAMPLE_CONFIG = Path(__file__).parents[1] / "examples" / "dashboard.toml"


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_job_accepts_only_supported_options(spark, tmp_path, capsys):
    shop.add_file(
        tmp_path,
        "shop_events",
        [event(TEN_AM_MS, "purchase"), event(TEN_AM_MS + DAY, "purchase")],
    )
    main(
        [
            "run",
            "decile_migration",
            str(tmp_path),
            "--split",
            "2024-01-02",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(0, 0, 1)]
    with pytest.raises(SystemExit):
        main(["run", "user_spend", str(tmp_path), "--cutoff", "2024-01-02"])
    assert "user_spend does not take --cutoff" in capsys.readouterr().err


def test_incremental_loads_update_table_and_duplicate_load_is_logged(
    spark, tmp_path, caplog
):
    shop.add_file(tmp_path, "buyer_changes", [])
    shop.add_file(tmp_path, "shop_events", [event(kind="purchase", price=2.0)])
    for run_index, load_id in enumerate("122"):
        options = [
            "--out-dir",
            f"{tmp_path}/out",
            "--load",
            load_id,
            "--result",
            f"{tmp_path}/result{run_index}",
        ]
        main(["run", "merge_buyer_totals", str(tmp_path), *options])
    assert rows(spark.read.parquet(f"{tmp_path}/result2")) == [("u", 2, 4.0, "update")]
    assert "has taken load 2 before" in caplog.text


def test_jsonl_replay_publishes_all_charts_idempotently(spark, tmp_path):
    messages = shop.as_messages(shop.generate_edge_case_events(71, count=200))
    shop.add_file(tmp_path, "log_messages", messages)
    (tmp_path / "lines").mkdir()
    for file_index in range(2):
        lines = "".join(
            f"{message['payload'] or ''}\n" for message in messages[file_index::2]
        )
        (tmp_path / "lines" / f"{file_index}.jsonl").write_text(lines, encoding="utf-8")
    for _ in range(2):
        main(["replay", f"{tmp_path}/lines", f"{tmp_path}/out"])
    published = (
        ParquetPublisher(f"{tmp_path}/out/topics")
        .history(spark)
        .select("topic", "key", "value")
    )
    assert_matches_sql(published, tmp_path, sql.all_charts(sql.LOG_EVENTS))
    malformed_count = sum(
        message["payload"] in shop.MALFORMED_PAYLOADS for message in messages
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == malformed_count


def test_dashboard_runs_from_settings_file(spark, tmp_path):
    shop.add_file(
        tmp_path, "log_messages", shop.as_messages([event(brand="a"), event(brand="b")])
    )
    (tmp_path / "settings.toml").write_text(f"""
        quarantine = "{tmp_path}/quarantine"
        topics = ["brand_views"]
        window_ms = 1000
        top_k = 1
        log.location = "{tmp_path}/log_messages.parquet"
        output.path = "{tmp_path}/topics"
        stream.checkpoint = "{tmp_path}/checkpoint"
    """)
    main(["dashboard", f"{tmp_path}/settings.toml"])
    [(key, value)] = rows(
        ParquetPublisher(f"{tmp_path}/topics").latest(spark), "key", "value"
    )
    assert key == str(TEN_AM_MS - 1000) and '"labels":["a"]' in value


def test_loads_example_settings():
    settings = load_dashboard_settings(EXAMPLE_CONFIG)
    assert (settings.log.format, settings.stream.interval) == ("kafka", "30 seconds")
    assert settings.output == KafkaPublisher("broker.example.com:9092")


@pytest.mark.parametrize(
    ("good", "bad"),
    [("top_k", "topk"), ('format = "kafka"', 'format = "csv"'), ("[stream]", "[run]")],
)
def test_invalid_settings_error_includes_filename(tmp_path, good, bad):
    (tmp_path / "faulty.toml").write_text(EXAMPLE_CONFIG.read_text().replace(good, bad))
    with pytest.raises(ValueError, match="faulty.toml"):
        load_dashboard_settings(tmp_path / "faulty.toml")


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (workspace.new_run_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        f"{workspace.get_checkpoint_dir(spark)}/job-"
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_local_mode_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    recorded_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    checkpoint_dir = workspace.get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert recorded_dirs == [checkpoint_dir] and Path(checkpoint_dir).parent == tmp_path
