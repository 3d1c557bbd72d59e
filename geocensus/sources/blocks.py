"""Split large files into byte blocks so that one file can be decoded by many tasks in parallel.

A format's reader first scans each block independently to find record boundaries. It then uses Spark to
assemble record-aligned splits, and decodes each split like a small file.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from geocensus.functions.formulas import let_sql
from geocensus.operators.batches import map_rows
from geocensus.operators.grouping import broadcast_if_small
from geocensus.session import get_shuffle_partitions
from geocensus.sources.files import IS_EXTERNAL_FILE, open_external_file
from geocensus.storage import materialize, materialize_all

# Session config key for the block size, which is also the threshold above which a file is split.
BLOCK_SIZE_CONFIG_KEY = "spark.geocensus.blockBytes"
BLOCK_BYTES = 16 * 1024 * 1024
# Blocks overlap by this many bytes, so a header or name can be read from the block in which it starts.
LOOKAHEAD_BYTES = 128

BYTE_RANGE_SCHEMA = "struct<path: string, start: long, end: long>"


@dataclass(frozen=True)
class FileBlocks:
    """File metadata (`files`) and the blocks of those files (`path`, `file_bytes`, `offset`).

    Every file has a block at offset 0 and another every `size` bytes. `stored` holds the blocks of inline
    files, including their `content`. `listed` holds only the block metadata of external files. Each task
    reads the bytes it needs directly, so external files are neither copied nor shuffled.
    """

    files: DataFrame
    stored: DataFrame
    listed: DataFrame
    size: int

    def read(
        self, selector: Callable[[DataFrame], DataFrame], n_bytes: int | None = None
    ) -> DataFrame:
        """Filter or join the blocks with `selector`, then append their `content`, optionally limited to `n_bytes`."""
        external_blocks = selector(self.listed)
        n_bytes = n_bytes or self.size + LOOKAHEAD_BYTES
        inline_blocks = selector(self.stored).select(
            *external_blocks.columns,
            F.substring("content", 1, n_bytes).alias("content"),
        )
        return inline_blocks.union(_with_content(external_blocks, n_bytes))

    def gather(self, splits: DataFrame, *range_columns: str) -> DataFrame:
        """Replace the given `BYTE_RANGE_SCHEMA` columns with their bytes and move them to the end. Nulls are preserved."""
        key_columns = [
            f"piece.{name}" for name in splits.columns if name not in range_columns
        ]
        splits = materialize(splits.selectExpr("struct(*) AS piece"))
        first_offset, last_offset = (
            f"{position} DIV {self.size} * {self.size}"
            for position in ("start", "(end - 1)")
        )
        ranges_by_block = (
            splits.select(
                "piece",
                F.posexplode(F.array(*(f"piece.{name}" for name in range_columns))),
            )
            .selectExpr("piece", "pos AS part", "col.*")
            .filter("start < end")
            .selectExpr(
                "*",
                f"explode(sequence({first_offset}, {last_offset}, {self.size})) AS offset",
            )
            .groupBy("path", "offset")
            .agg(
                F.expr(
                    "collect_list(struct(piece, part, greatest(start - offset, 0) AS start, end - offset AS end))"
                )
            )
        )
        substring_sql = f"substring(whole, int(w.start + 1), int(least(w.end, {self.size}) - w.start))"
        slices_sql = let_sql(
            "whole",
            "content",
            f"transform(wanted, w -> struct(w.piece, w.part, offset, {substring_sql} AS bytes))",
        )
        range_exprs = (
            f"struct(piece.{name}.*, filter(slices, each -> each.part = {index}).bytes AS slices) AS {name}"
            for index, name in enumerate(range_columns)
        )
        slices_by_split = (
            self.stored.join(
                broadcast_if_small(ranges_by_block.toDF("path", "offset", "wanted")),
                ["path", "offset"],
            )
            .selectExpr(f"inline_outer({slices_sql}) AS (piece, part, offset, bytes)")
            .unionByName(splits, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(splits), "piece")
            .groupBy("piece")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(part, offset, bytes))) AS slices"
                )
            )
        )
        return _load_range_columns(
            slices_by_split.selectExpr(*key_columns, *range_exprs), range_columns
        )

    def with_file_columns(self, decoded: DataFrame) -> DataFrame:
        """Prepend the file metadata columns to each row by joining on `path`."""
        return self.files.join(decoded, "path")


def get_block_size(files: DataFrame) -> int:
    """Return the block size in bytes configured for the session."""
    return int(files.sparkSession.conf.get(BLOCK_SIZE_CONFIG_KEY, str(BLOCK_BYTES)))


def split_by_paths(
    files: DataFrame, selected: DataFrame, unit: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `files` into (unmatched, matched) by whether their `path` is in `selected`.

    The second result is None if `selected` is empty. `unit` is a grouping key derived from the path;
    files with the same key stay together.
    """
    if selected.isEmpty():
        return files, None
    unit = F.col("path") if unit is None else unit
    selected_keys = broadcast_if_small(
        selected.select(unit.alias("chosen_unit")).distinct()
    )
    unmatched, matched = (
        files.join(selected_keys, unit == F.col("chosen_unit"), how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched, matched


def split_large_files(
    files: DataFrame, unit: Column | None = None
) -> tuple[DataFrame, FileBlocks | None]:
    """Return the files small enough for a single task, and the blocks of the rest (None if there are none).

    `unit` is a grouping key derived from the path. If one file in a group is split, all of them are.
    """
    block_size = get_block_size(files)
    small_files, large_files = split_by_paths(
        files,
        files.filter(f"length(content) > {block_size} OR {IS_EXTERNAL_FILE}"),
        unit,
    )
    if large_files is None:
        return small_files, None
    inline_blocks, external_blocks = materialize_all(
        _split_into_blocks(large_files.filter(f"NOT {IS_EXTERNAL_FILE}"), block_size),
        _list_blocks(large_files, block_size),
    )
    return small_files, FileBlocks(
        broadcast_if_small(large_files.drop("content")),
        inline_blocks,
        external_blocks,
        block_size,
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Add each file's size (`n_bytes`) and content `digest`. An external file's digest is a hash of its block digests."""
    hashed_files = files.selectExpr(
        "*", "bigint(length(content)) AS n_bytes", "sha2(content, 256) AS digest"
    )
    external_files = files.filter(IS_EXTERNAL_FILE)
    if external_files.isEmpty():
        return hashed_files
    block_digests_sql = (
        "sort_array(collect_list(struct(offset, sha2(content, 256) AS digest))).digest"
    )
    blocks = _with_content(
        _list_blocks(external_files, BLOCK_BYTES), BLOCK_BYTES
    ).withColumnRenamed("file_bytes", "n_bytes")
    digests = blocks.groupBy("path", "n_bytes").agg(
        F.expr(f"sha2(concat_ws('', {block_digests_sql}), 256) AS digest")
    )
    return hashed_files.filter(f"NOT {IS_EXTERNAL_FILE}").unionByName(
        external_files.join(materialize(digests), "path")
    )


def _block_offsets_sql(block_size: int) -> str:
    return f"sequence(0L, greatest(file_bytes - 1, 0), {block_size})"


def _split_into_blocks(files: DataFrame, block_size: int) -> DataFrame:
    block_sql = f"struct(offset, substring(whole, int(offset + 1), {block_size + LOOKAHEAD_BYTES}))"
    blocks_sql = let_sql(
        "whole",
        "content",
        f"transform({_block_offsets_sql(block_size)}, offset -> {block_sql})",
    )
    return (
        files.selectExpr("path", "coalesce(content, X'') AS content")
        .selectExpr("*", "bigint(length(content)) AS file_bytes")
        .selectExpr(
            "path", "file_bytes", f"inline_outer({blocks_sql}) AS (offset, content)"
        )
        .repartition(get_shuffle_partitions(files), "path", "offset")
    )


def _list_blocks(files: DataFrame, block_size: int) -> DataFrame:
    file_sizes = map_rows(
        files.filter(IS_EXTERNAL_FILE).select("path"),
        _read_file_sizes,
        "path string, file_bytes long",
    )
    return file_sizes.selectExpr(
        "*", f"explode({_block_offsets_sql(block_size)}) AS offset"
    )


def _read_file_sizes(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        with open_external_file(path) as stream:
            yield path, stream.size()


def _with_content(blocks: DataFrame, n_bytes: int) -> DataFrame:
    range_sql = f"struct(path, offset AS start, least(offset + {n_bytes}, file_bytes) AS end) AS content"
    return _load_range_columns(
        blocks.repartition(get_shuffle_partitions(blocks)).selectExpr("*", range_sql),
        ["content"],
    )


def _load_range_columns(rows: DataFrame, range_columns: Sequence[str]) -> DataFrame:
    """Replace each range column, a struct of `_read_range` arguments, with its bytes. These columns must come last."""
    passthrough_fields = rows.drop(*range_columns).schema.fields
    schema = StructType(
        passthrough_fields + [StructField(name, BinaryType()) for name in range_columns]
    )
    return map_rows(
        rows, partial(_read_ranges, len(passthrough_fields)), schema, batch_rows=1
    )


def _read_ranges(n_kept: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for row in rows:
        yield *row[:n_kept], *(_read_range(**byte_range) for byte_range in row[n_kept:])


def _read_range(
    path: str | None, start: int, end: int, slices: Sequence[bytes] = ()
) -> bytes | None:
    """Read a byte range from the `slices` of inline blocks if present, otherwise from the external file."""
    if path is None:
        return None
    if slices or start == end:
        return b"".join(slices)
    with open_external_file(path) as stream:
        if stream.size() < end:
            raise OSError(f"{path} has become shorter while it was read")
        return stream.read_at(end - start, start)
