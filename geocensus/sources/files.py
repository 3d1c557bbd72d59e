"""Load raw files as rows (path, modified_at, content) and decode them on the executors.

A file too large to inline in a row is treated as external: its content is null and its path is its URI.
"""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from geocensus.operators.grouping import broadcast_if_small
from geocensus.storage import list_input_files, materialize, count_input_files

OK = "ok"
EMPTY = "empty"
INCOMPLETE = "incomplete"
DAMAGED = "damaged"
MAX_ROW_BYTES = 64 * 1024 * 1024
IS_EXTERNAL_FILE = "(content IS NULL AND contains(path, '://'))"

_RECORDS_PER_CHUNK = 1_000
_BYTES_PER_BATCH = 1024 * 1024
# Small chunks use far more memory than their buffers report, so the chunk count is capped as well.
_CHUNKS_PER_BATCH = 128
_MAX_BUFFERED_BYTES = 64 * 1024 * 1024


class UnreadableFile(Exception):
    """Raised by a decoder to mark a file with a status other than ok."""

    def __init__(self, status: str):
        super().__init__(status)
        self.status = status


def read_files(
    spark: SparkSession, folder: str, max_row_bytes: int = MAX_ROW_BYTES
) -> DataFrame:
    """Recursively read all files under `folder` into the source_files schema.

    Files over `max_row_bytes` stay external, unless only Spark can access their file system. A row holds up to 2 GB.
    """
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    is_external = F.col("length") > max_row_bytes
    if (
        sample_row := binary_files.where(is_external)
        .select(_decode_uri(F.input_file_name()))
        .first()
    ) and not _can_open(sample_row[0]):
        is_external = F.lit(False)
    inline_files, external_files = (
        binary_files.where(condition).selectExpr(
            "input_file_name() AS uri", "modificationTime AS modified_at", content_sql
        )
        for condition, content_sql in ((~is_external, "content"), (is_external, "NULL"))
    )
    files = inline_files.union(external_files)
    # The scan skips zero-byte files, so recover them from the file listing to report them.
    if binary_files.count() < count_input_files(binary_files):
        empty_files = list_input_files(binary_files).join(files, "uri", "left_anti")
        files = files.union(
            empty_files.selectExpr("uri", "timestamp_seconds(0)", "X''")
        )
    return files.select(
        _decode_uri(F.col("uri")).alias("path"), "modified_at", "content"
    )


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _can_open(uri: str) -> bool:
    try:
        open_external_file(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def path_ends_with(*suffixes: str) -> Column:
    """Return a condition that is true if the `path` column ends with any of the suffixes."""
    condition, *other_conditions = (
        F.col("path").endswith(suffix) for suffix in suffixes
    )
    for other in other_conditions:
        condition |= other
    return condition


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped URI to a PyArrow file system and a path within it."""
    scheme, _, location = uri.partition("://")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(location, safe='/:@')}"
    )


def open_external_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def chunk_records(
    records: Iterable,
    target_weight: int = _RECORDS_PER_CHUNK,
    weight_fn: Callable = lambda _: 1,
) -> Iterator[list]:
    """Split a file's records into chunks so that a large file never becomes one huge row. Always yields at least one."""
    chunk, weight = [], 0
    for record in records:
        if weight >= target_weight:
            yield chunk
            chunk, weight = [], 0
        chunk.append(record)
        weight += weight_fn(record)
    yield chunk


def decode_files(
    files: DataFrame,
    decoder: Callable[[dict], Iterable[dict]],
    chunk_schema: str | None,
    streams: bool = False,
) -> DataFrame:
    """Apply `decoder` to each file row. It must yield the file's contents as chunks matching `chunk_schema`.

    The result has the non-binary columns of `files`, `status` and the chunk columns. A file is ok
    only if it decodes completely; a file with no chunks still gets one row for its status.
    Without `chunk_schema`, files are only validated.

    By default, a file's chunks are emitted only once it is fully decoded. With `streams`, they are emitted
    immediately, and the caller must use `collapse_failed_files` to drop the chunks of files that fail later.
    """
    passthrough_fields = [
        field for field in files.schema if field.dataType != BinaryType()
    ]
    decoded_schema = StructType.fromDDL(
        f"status string, {chunk_schema}" if chunk_schema else "status string"
    )
    schema = StructType(passthrough_fields + decoded_schema.fields)
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file: dict) -> Iterator[pa.RecordBatch]:
        def to_batch(**decoded) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([file | decoded], arrow_schema)

        def read_chunks() -> Iterator[pa.RecordBatch]:
            return (
                to_batch(status=OK, **chunk) for chunk in decoder(file) if chunk_schema
            )

        try:
            chunks = read_chunks() if streams else _buffer_until_complete(read_chunks)
            yield next(chunks, None) or to_batch(status=OK)
            yield from chunks
        except UnreadableFile as error:
            yield to_batch(status=error.status)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_chunks, n_bytes = [], 0
        for file in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        ):
            for chunk in decode_file(file):
                buffered_chunks.append(chunk)
                n_bytes += chunk.get_total_buffer_size()
                if (
                    n_bytes >= _BYTES_PER_BATCH
                    or len(buffered_chunks) >= _CHUNKS_PER_BATCH
                ):
                    yield pa.concat_batches(buffered_chunks)
                    buffered_chunks, n_bytes = [], 0
        if buffered_chunks:
            yield pa.concat_batches(buffered_chunks)

    return files.mapInArrow(decode_partition, schema)


def _buffer_until_complete(
    read_batches: Callable[[], Iterator[pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    """Run `read_batches` to completion before returning its batches. If they exceed the buffer limit, read them again."""
    buffered_batches, n_bytes = [], 0
    for batch in read_batches():
        if (n_bytes := n_bytes + batch.get_total_buffer_size()) <= _MAX_BUFFERED_BYTES:
            buffered_batches.append(batch)
    return iter(buffered_batches) if n_bytes <= _MAX_BUFFERED_BYTES else read_batches()


def collapse_failed_files(chunks: DataFrame) -> DataFrame:
    """Materialize decoded chunks and reduce each file with a failed chunk to one row. `DAMAGED` takes precedence."""
    chunks = materialize(chunks)
    worst_failure = F.expr(
        f"min_by(struct(*), struct(status != '{DAMAGED}', status)) AS worst"
    )
    failed_files = broadcast_if_small(
        chunks.where(f"status != '{OK}'")
        .groupBy("path")
        .agg(worst_failure)
        .select("worst.*")
    )
    return (
        chunks.join(failed_files.select("path"), "path", "left_anti")
        .select(*chunks.columns)
        .union(failed_files)
    )


def unreadable(decoded: DataFrame) -> DataFrame:
    """Return the path and status of each file that could not be decoded."""
    return decoded.where(f"status != '{OK}'").select("path", "status")
