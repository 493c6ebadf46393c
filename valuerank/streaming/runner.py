"""Read feeds as streams and apply each micro-batch to a store exactly once.

Records can arrive years late and must still be processed, so none of these streams uses a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from valuerank.errors import ValueRankError
from valuerank.operators.joins import join_dimension
from valuerank.schema import Table
from valuerank.scratch import Workspace
from valuerank.sources.files import Location
from valuerank.sources.store import Draft, Store, Version
from valuerank.sources.tables import read_table, create_temp_store, require_table_path

# Returns the current models table. Called for every batch, so a running stream picks up new models.
CatalogueLoader = Callable[[], DataFrame]

# Takes a micro-batch, the models table and the draft to write the results to.
BatchHandler = Callable[[DataFrame, DataFrame, Draft], None]

WAITING_FOR_MODEL = "waiting_for_model"


def read_feed_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table's feed as a stream of the existing and newly arriving Parquet files in its directory."""
    path = require_table_path(spark, data_dir, table.feed_name)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(table.feed_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start_stream(
    stream_df: DataFrame,
    catalogue: CatalogueLoader,
    store: Store,
    apply: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes one store version per micro-batch.

    ``every`` is the trigger interval. Without it, the query processes all available data and then stops.

    The checkpoint (offsets and state) is kept inside the store, and each version records its batch ID. On
    restart, Spark replays the unfinished batch, which is applied only if it has not already been published.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_published_id = draft.marks.get("stream_batch", -1)
        if batch_id < last_published_id:
            raise ValueRankError(
                f"The stream's offsets in {store.location} are older than its published batches."
            )
        if batch_id == last_published_id:
            # Streaming state is committed only after the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        apply(batch_df, catalogue(), draft)
        draft.marks["stream_batch"] = batch_id
        draft.publish()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", str(store.location / "_stream")).start()


def keeping_orphans(apply: BatchHandler) -> BatchHandler:
    """Wrap a handler to buffer rows with unknown models and replay them in the first batch after the model appears.

    Stateful streams need this because such a row is already in their state and is not emitted again on redelivery.
    """

    def process_batch_with_orphans(
        batch_df: DataFrame, models_df: DataFrame, draft: Draft
    ) -> None:
        with Workspace(draft.spark) as workspace:
            model_ids_df, batch_df = models_df.select("model_id"), workspace.save(
                batch_df
            )
            orphans_df = join_dimension(
                batch_df, model_ids_df, ["model_id"], "left_anti"
            )
            if WAITING_FOR_MODEL in draft:
                pending_df = draft.read(WAITING_FOR_MODEL)
                resolved_ids_df = workspace.save(
                    pending_df.select("model_id")
                    .distinct()
                    .join(model_ids_df, "model_id", "left_semi")
                )
                if not resolved_ids_df.isEmpty():
                    batch_df = batch_df.unionByName(
                        join_dimension(
                            pending_df, resolved_ids_df, ["model_id"], "left_semi"
                        )
                    )
                    draft.remove(WAITING_FOR_MODEL, resolved_ids_df)
            if not orphans_df.isEmpty():
                draft.append(WAITING_FOR_MODEL, orphans_df)
            apply(batch_df, models_df, draft)

    return process_batch_with_orphans


def process_available_feeds(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *tables: Table,
) -> Version:
    """Stream the tables' available feed data into a temporary store and return its latest version."""
    store = create_temp_store(spark)
    feeds = (read_feed_stream(spark, data_dir, table) for table in tables)
    start_query(
        *feeds, lambda: read_table(spark, data_dir, "models"), store
    ).awaitTermination()
    return store.latest()
