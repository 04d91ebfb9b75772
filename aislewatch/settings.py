"""The dashboard's settings file. ``examples/dashboard.toml`` shows every entry."""

import tomllib
from pathlib import Path

from aislewatch.sinks.topics import KafkaPublisher, ParquetPublisher
from aislewatch.sources.event_log import EventLog
from aislewatch.streaming.dashboard import DashboardSettings
from aislewatch.streaming.runtime import StreamSettings

_PUBLISHER_CLASSES = {"folders": ParquetPublisher, "kafka": KafkaPublisher}


def load_dashboard_settings(path: str | Path) -> DashboardSettings:
    """Load settings from a TOML file, failing on missing, unknown or invalid entries before any stream starts."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    output_config = config.pop("output", {})
    output_format = output_config.pop("format", "folders")
    try:
        if output_format not in _PUBLISHER_CLASSES:
            raise ValueError(
                f"The output format must be one of {tuple(_PUBLISHER_CLASSES)}, not {output_format!r}"
            )
        return DashboardSettings(
            log=EventLog(**config.pop("log", {})),
            output=_PUBLISHER_CLASSES[output_format](**output_config),
            stream=StreamSettings(**config.pop("stream", {})),
            **config,
        )
    except (TypeError, ValueError) as error:
        raise ValueError(f"{path}: {error}") from error
