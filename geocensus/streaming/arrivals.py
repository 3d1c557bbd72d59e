"""Read an input table as a stream and process all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from geocensus.operators.ordering import split_by_time
from geocensus.sources.tables import Tables
from geocensus.storage import Location, OutputFolder, short_digest

MAX_BATCH_BYTES = 1024**3
N_REPLAYED_BATCHES = 3


def read_table_stream(
    tables: Tables,
    table: str,
    arrival_time_col: str,
    outputs: OutputFolder,
    batch_bytes: int,
) -> DataFrame:
    """Read `table` as a stream whose micro-batches read at most `batch_bytes`, or a single larger file.

    A directory is streamed in place, so later runs pick up newly added files. A single file
    cannot grow, so it is replayed in a few batches from a copy split by `arrival_time_col`.
    """
    df, source = tables.read(table), tables.location(table)
    if source.is_file():
        source = _replay(df, source, arrival_time_col, outputs.claim(f"{table}_replay"))
        batch_dirs = [
            source / name for name in source.names() if name.startswith("batch_")
        ]
        batch_bytes = min(
            batch_bytes, max(batch_dir.n_bytes() for batch_dir in batch_dirs)
        )
    options = {"format": "parquet", "schema": df.schema, "recursiveFileLookup": True}
    return tables.spark.readStream.load(
        source.path, maxBytesPerTrigger=batch_bytes, **options
    )


def _replay(
    df: DataFrame, source_file: Location, arrival_time_col: str, replay_dir: Location
) -> Location:
    """Write the source file's rows to `replay_dir` in batches, unless a previous run already did."""
    version_marker = replay_dir / f"_from-{short_digest(source_file.version())}"
    if not replay_dir.is_committed():
        for batch_no, batch_df in enumerate(
            split_by_time(df, arrival_time_col, N_REPLAYED_BATCHES)
        ):
            batch_df.write.parquet(
                (replay_dir / f"batch_{batch_no}").path, mode="overwrite"
            )
        version_marker.touch()
        (replay_dir / "_SUCCESS").touch()
    elif not version_marker.exists():
        raise ValueError(
            f"{source_file.path} has changed since this stream began; store a growing feed as a folder of files"
        )
    return replay_dir


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    outputs: OutputFolder,
    job: str,
) -> None:
    """Process all micro-batches available since the job's last checkpoint, then stop.

    After a failure, the last batch is retried with the same batch ID, so `process_batch` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.option(
        "checkpointLocation", outputs.claim(f"{job}_progress").path
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
