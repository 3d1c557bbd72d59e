"""Split a large shapefile into record-aligned byte ranges, using only its record headers.

Each header gives the offset of the next, but within a single block, real headers cannot be told apart from bytes that
resemble one. Every candidate is therefore followed to the end of a short window. Chaining one hop per window then leads
from the file's first record to its last and numbers them. The .shx index is not needed, and may be missing or stale.

Round coordinate values contain many zero bytes, which look like padded null records. The first pass therefore accepts
only headers whose length matches their content. Only files that fail validation are scanned again with padding allowed.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.operators.grouping import broadcast_if_small
from geocensus.sources.blocks import BYTE_RANGE_SCHEMA, FileBlocks
from geocensus.sources.files import DAMAGED, EMPTY, INCOMPLETE, path_ends_with
from geocensus.storage import materialize

SIDECAR_EXTENSIONS = (".dbf", ".prj", ".cpg")
SHP_PATH = r"regexp_replace(path, r'...\z', 'shp')"

# Shapefile format constants: magic number, header size and shape types (plain, Z and M polygons).
_FILE_CODE = 9994
HEADER_BYTES = 100
NULL_SHAPE = 0
POLYGON_SHAPE_TYPES = (5, 15, 25)

_WINDOW_BYTES = 64 * 1024
_CONTENT_COLUMNS = ("shapes", "dbf", "attributes", "prj", "cpg")


def parse_shp_end_offset(shp: bytes, file_bytes: int) -> int:
    """Return the end offset of the records from a .shp header. The format stores lengths in 16-bit words."""
    file_code, n_words = struct.unpack_from(">i20xI", shp)
    if file_code != _FILE_CODE or not HEADER_BYTES <= 2 * n_words <= file_bytes:
        raise ValueError("not a whole shapefile")
    return 2 * n_words


def parse_dbf_record_offsets(dbf: bytes, file_bytes: int) -> range:
    """Return the start offset of each record from a .dbf header."""
    n_records, header_bytes, record_bytes = struct.unpack_from("<4xIHH", dbf)
    offsets = range(header_bytes, header_bytes + n_records * record_bytes, record_bytes)
    if file_bytes < offsets.stop:
        raise ValueError("not a whole attribute table")
    return offsets


def split_shapefiles(blocks: FileBlocks) -> DataFrame:
    """Return one row per record range, with the .shp `path`, `first_record` and the bytes needed to decode it.

    The bytes are in `shapes`, `attributes`, `dbf` (header only), `prj` and `cpg`. A file whose
    records fail validation produces a single row, with its status in `problem`.
    """
    header_struct = F.struct("file_bytes", F.col("content").alias("header"))
    headers = blocks.read(lambda df: df.filter("offset = 0"), HEADER_BYTES).groupBy(
        F.expr(SHP_PATH).alias("path")
    )
    headers = headers.agg(
        *(
            F.max(F.when(path_ends_with(ext), header_struct)).alias(ext[1:])
            for ext in (".shp", *SIDECAR_EXTENSIONS)
        )
    )
    size_columns = (
        f"{ext[1:]}.file_bytes AS {ext[1:]}_bytes"
        for ext in (".shp", *SIDECAR_EXTENSIONS)
    )
    headers = broadcast_if_small(
        headers.selectExpr(
            "path",
            "shp.header AS shp_header",
            "dbf.header AS dbf_header",
            *size_columns,
        )
    )

    ranges = materialize(_compute_record_ranges(blocks, headers, allows_padding=False))
    needs_retry = F.col("problem").eqNullSafe(DAMAGED)
    if not ranges.filter(needs_retry).isEmpty():
        retry_headers = broadcast_if_small(
            headers.join(ranges.filter(needs_retry), "path", "left_semi")
        )
        ranges = ranges.filter(~needs_retry).union(
            _compute_record_ranges(blocks, retry_headers, allows_padding=True)
        )
    return blocks.gather(ranges, *_CONTENT_COLUMNS)


def _compute_record_ranges(
    blocks: FileBlocks, headers: DataFrame, allows_padding: bool
) -> DataFrame:
    shp_blocks = blocks.read(
        lambda df: df.join(headers.select("path", "shp_header"), "path")
    )
    compute_hops = partial(_hops, blocks.size, allows_padding)
    hops = materialize(
        shp_blocks.mapInArrow(
            compute_hops, "path string, entry long, exit long, n_records long"
        )
    )
    if allows_padding:
        hop_targets = hops.selectExpr("path", "exit AS entry").union(
            headers.selectExpr("path", f"{HEADER_BYTES}L")
        )
        hops = hops.join(hop_targets.distinct(), ["path", "entry"], "left_semi")
    file_hops = headers.filter("shp_bytes IS NOT NULL").join(hops, "path", "left")
    schema = "path string, problem string, first_record long, " + ", ".join(
        f"{name} {BYTE_RANGE_SCHEMA}" for name in _CONTENT_COLUMNS
    )
    sorted_hops = file_hops.repartition("path").sortWithinPartitions("path", "entry")
    return map_rows(sorted_hops, partial(_resolve_record_ranges, blocks.size), schema)


def _find_record_headers(
    content: bytes, offsets: range, allows_padding: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the candidate records that begin at any of `offsets`."""
    content += bytes(HEADER_BYTES)
    fields = (">u4", 4), ("<i4", 8), ("<u4", 44), ("<u4", 48)
    fields = [
        np.ndarray(
            len(offsets), dtype, content, offsets.start + field_offset, offsets.step
        )
        for dtype, field_offset in fields
    ]
    candidates = np.flatnonzero(
        (fields[0] >= 2)
        & np.isin(fields[1], [NULL_SHAPE, *POLYGON_SHAPE_TYPES], kind="sort")
    )
    n_words, shape_types, n_rings, n_points = (
        field[candidates].astype(np.int64) for field in fields
    )
    # Optional Z and M values may follow the points, each with its own min/max range.
    n_extra = n_words - (22 + 2 * n_rings + 8 * n_points)
    is_valid = allows_padding | np.where(
        shape_types == NULL_SHAPE,
        n_words == 2,
        (n_extra >= 0) & (n_extra <= 16 + 8 * n_points),
    )
    starts = offsets.start + offsets.step * candidates[is_valid]
    return starts, starts + 8 + 2 * n_words[is_valid]


def _hops(
    size: int, allows_padding: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each candidate entry header in a window, yield the exit offset and length of its record chain."""
    for block in (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    ):
        try:
            end = (
                parse_shp_end_offset(block["shp_header"], block["file_bytes"])
                - block["offset"]
            )
        except (ValueError, struct.error):
            continue
        entries, exits = _find_record_headers(
            block["content"],
            range(block["offset"] % 2, min(size, end), 2),
            allows_padding,
        )
        entries = entries[exits <= end]
        exits = exits[exits <= end]
        n_records = np.ones(len(entries), np.int64)
        active = np.arange(len(entries))
        is_entry_point = np.ones(len(entries), bool)
        while len(active):
            successors = np.searchsorted(entries, exits[active]).clip(
                max=len(entries) - 1
            )
            in_window = (
                exits[active] // _WINDOW_BYTES == entries[active] // _WINDOW_BYTES
            )
            has_successor = in_window & (entries[successors] == exits[active])
            active = active[has_successor]
            successors = successors[has_successor]
            exits[active], n_records[active] = (
                exits[successors],
                n_records[active] + n_records[successors],
            )
            is_entry_point[successors] = allows_padding
        hops = {
            "entry": block["offset"] + entries,
            "exit": block["offset"] + exits,
            "n_records": n_records,
        }
        hops = pa.record_batch(hops).filter(is_entry_point)
        yield hops.add_column(0, "path", pa.repeat(block["path"], hops.num_rows))


def _resolve_record_ranges(size: int, steps: Iterator[tuple]) -> Iterator[tuple]:
    for (path, *file_metadata), hops in groupby(steps, key=itemgetter(slice(-3))):
        shp_header, dbf_header, shp_bytes, dbf_bytes, prj_bytes, cpg_bytes = (
            file_metadata
        )
        error_status = (
            EMPTY if not shp_bytes else INCOMPLETE if dbf_bytes is None else None
        )
        if not error_status:
            try:
                dbf_offsets = parse_dbf_record_offsets(dbf_header, dbf_bytes)
                split_points = _find_split_points(
                    (hop[-3:] for hop in hops),
                    parse_shp_end_offset(shp_header, shp_bytes),
                    dbf_offsets,
                    size,
                )
            except (ValueError, struct.error):
                error_status = DAMAGED
        if error_status:
            yield path, error_status, 1, (path, 0, 0), None, None, None, None
            continue
        dbf_path, prj_path, cpg_path = (
            path.removesuffix(".shp") + ext for ext in SIDECAR_EXTENSIONS
        )
        sidecar_ranges = [
            None if end is None else (name, 0, end)
            for name, end in ((prj_path, prj_bytes), (cpg_path, cpg_bytes))
        ]
        header_range = (dbf_path, 0, max(dbf_offsets.start, len(dbf_header)))
        for (start, start_index), (end, end_index) in pairwise(split_points):
            attribute_range = (
                dbf_path,
                dbf_offsets.start + start_index * dbf_offsets.step,
                dbf_offsets.start + end_index * dbf_offsets.step,
            )
            yield path, None, start_index + 1, (
                path,
                start,
                end,
            ), header_range, attribute_range, *sidecar_ranges


def _find_split_points(
    hops: Iterator[tuple], end: int, dbf_offsets: range, size: int
) -> list[tuple[int, int]]:
    """Return (.shp offset, record index) split points, spaced about `size` bytes of shapes and attributes apart."""
    offset, record_index = HEADER_BYTES, 0
    split_points = [(offset, record_index)]
    for entry_offset, exit_offset, n_records in hops:
        if entry_offset == offset:
            if (
                offset
                - split_points[-1][0]
                + (record_index - split_points[-1][1]) * dbf_offsets.step
                >= size
            ):
                split_points.append((offset, record_index))
            offset = exit_offset
            record_index = record_index + n_records
    if (offset, record_index) != (end, len(dbf_offsets)):
        raise ValueError(
            "the records do not fill the file, or differ in number from their attributes"
        )
    return [*split_points, (offset, record_index)]
