"""Streaming sessionization of user events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.operators.sessions import (
    SESSION_GAP_MS,
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.streaming.pruning import time_range_predicate
from aislewatch.streaming.runtime import StreamSettings, start_stream
from aislewatch.workspace import cached

_KEYS = ["user_id", "start_ms"]


class UserSessions:
    """Maintains every user's sessions, including those still open.

    Spark's ``session_window`` emits a session only after the watermark closes it, and then drops its late events.
    Here a late event extends a stored session or merges two, and a superseded session is flagged ``is_absorbed``.
    """

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = SESSION_GAP_MS):
        schema = f"{SESSION_SCHEMA}, is_absorbed boolean"
        self._table = KeyedTable(
            spark, path, schema, keep_latest_revision(*_KEYS), sort_by=["start_ms"]
        )
        self._gap_ms = gap_ms

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        return start_stream(events, self._add, settings)

    def read(self) -> DataFrame:
        """Return the current sessions."""
        return _drop_merged_sessions(self._table.read())

    def _add(self, events: DataFrame, batch_id: int) -> None:
        with cached(build_partial_sessions(events, self._gap_ms)) as partial_sessions:
            stored_sessions = _drop_merged_sessions(
                self._table.read(
                    batch_id - 1,
                    lambda stored: self._within_reach(stored, partial_sessions),
                )
            )
            self._table.upsert(
                _diff_sessions(
                    stored_sessions,
                    merge_sessions(
                        stored_sessions.unionByName(partial_sessions), self._gap_ms
                    ),
                ),
                batch_id,
            )

    def _within_reach(
        self, stored: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Prune the stored sessions to candidates for merging with the batch's partial sessions.

        Sessions only grow, so whenever a stale row passes this filter, the row that replaced it does too.
        """
        is_in_range = time_range_predicate(
            partial_sessions,
            "start_ms",
            2 * self._gap_ms,
            stored=["start_ms", "end_ms"],
        )
        return stored.filter(is_in_range).join(
            partial_sessions.select("user_id").distinct(), "user_id", "left_semi"
        )


def _drop_merged_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~F.col("is_absorbed")).drop("is_absorbed")


def _diff_sessions(old_sessions: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones for old sessions whose key no longer exists."""
    value_cols = [name for name in new_sessions.columns if name not in _KEYS]
    before = old_sessions.select(*_KEYS, F.struct(value_cols).alias("old"))
    after = new_sessions.select(*_KEYS, F.struct(value_cols).alias("new"))
    return (
        after.join(before, _KEYS, "full")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *_KEYS,
            F.coalesce("new", "old").alias("session"),
            F.col("new").isNull().alias("is_absorbed"),
        )
        .select(*_KEYS, "session.*", "is_absorbed")
    )
