"""The two top-ten charts, updated from an upstream job's changelog of windowed view counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.operators.changelog import VIEW_COUNT_KEYS, latest_per_key
from aislewatch.operators.charts import VIEW_CHARTS, build_ranking_messages
from aislewatch.operators.ranking import TOP_K, WINDOW_KEYS, top_k_per_window
from aislewatch.schemas import TABLE_SCHEMAS
from aislewatch.sinks.keyed_table import KeyedTable
from aislewatch.sinks.topics import Publisher
from aislewatch.streaming.pruning import prune_to_batch_keys
from aislewatch.streaming.runtime import StreamSettings, start_stream
from aislewatch.workspace import cached


def start_count_charts(
    changes: DataFrame, publisher: Publisher, settings: StreamSettings, k: int = TOP_K
) -> StreamingQuery:
    """Publish a chart whenever the stream of count changes alters it. Changes may be out of order or duplicated.

    A count can decrease and let another value back into the top ``k``, so all counts are stored.
    """

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return latest_per_key(df, VIEW_COUNT_KEYS)

    def build_chart_messages(df: DataFrame) -> DataFrame:
        return build_ranking_messages(
            top_k_per_window(df.withColumnRenamed("view_count", "views"), k)
        )

    schema = TABLE_SCHEMAS["view_count_changes"]
    counts_table = KeyedTable(
        changes.sparkSession,
        settings.state_path("counts"),
        schema,
        get_latest_counts,
        ["window_start_ms"],
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_counts(batch_df)) as batch_counts:
            counts_table.upsert(batch_counts, batch_id)
            stored_counts = counts_table.read(
                batch_id - 1,
                prune_to_batch_keys(batch_counts, WINDOW_KEYS, "window_start_ms"),
            )
            messages = build_chart_messages(
                get_latest_counts(stored_counts.unionByName(batch_counts))
            )
            publisher.publish(
                messages.join(
                    build_chart_messages(stored_counts), messages.columns, "left_anti"
                ),
                batch_id,
            )

    return start_stream(
        changes.filter(F.col("dim_name").isin(*VIEW_CHARTS)), publish_batch, settings
    )
