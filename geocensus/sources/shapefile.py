"""Read polygon shapefiles by joining each .shp to its sidecar files and decoding them on the executors."""

import json
import math
import struct
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NoReturn

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.rules import SURVEY_EPSG
from geocensus.sources.blocks import split_large_files
from geocensus.sources.files import (
    DAMAGED,
    EMPTY,
    INCOMPLETE,
    UnreadableFile,
    decode_files,
    chunk_records,
    path_ends_with,
    collapse_failed_files,
)
from geocensus.sources.record_ranges import (
    HEADER_BYTES,
    NULL_SHAPE,
    POLYGON_SHAPE_TYPES,
    SHP_PATH,
    SIDECAR_EXTENSIONS,
    parse_dbf_record_offsets,
    parse_shp_end_offset,
    split_shapefiles,
)
from geocensus.sources.sidecars import parse_cpg_encoding, parse_prj_epsg
from geocensus.sources.tables import to_ddl

# Statuses for structurally valid files whose declared CRS or encoding cannot be used.
UNKNOWN_GRID = "unknown_grid"
BAD_ENCODING = "bad_encoding"


def _with_sidecars(files: DataFrame) -> DataFrame:
    """Join each .shp to the content of its `dbf`, `prj` and `cpg` sidecars, with nulls for missing ones."""
    content_columns = [
        F.max(F.when(path_ends_with(ext), F.col("content"))).alias(ext[1:])
        for ext in SIDECAR_EXTENSIONS
    ]
    sidecars = (
        files.filter(path_ends_with(*SIDECAR_EXTENSIONS))
        .groupBy(F.expr(SHP_PATH).alias("path"))
        .agg(*content_columns)
    )
    return files.filter(path_ends_with(".shp")).join(sidecars, "path", "left")


def _decode_any_size(
    files: DataFrame, decode: Callable[[dict], Iterator[dict]], chunk_schema: str | None
) -> DataFrame:
    """Decode small shapefiles whole, and split large ones into record ranges that are decoded in parallel."""
    small_files, blocks = split_large_files(
        files.filter(path_ends_with(".shp", *SIDECAR_EXTENSIONS)), unit=F.expr(SHP_PATH)
    )
    decoded = decode_files(_with_sidecars(small_files), decode, chunk_schema)
    if blocks is None:
        return decoded
    decoded_splits = decode_files(split_shapefiles(blocks), decode, chunk_schema)
    decoded_splits = collapse_failed_files(
        decoded_splits.drop("problem", "first_record")
    )
    return decoded.unionByName(
        blocks.with_file_columns(
            decoded_splits if chunk_schema else decoded_splits.distinct()
        )
    )


def decode_shapefiles(
    files: DataFrame, fields: dict[str, str] | None = None, epsg: int | None = None
) -> DataFrame:
    """Decode each .shp in `files` into one or more rows with its `status`, `field_names` and `records`.

    `fields` maps lower-case attribute names to "string" or "double". If it is omitted, files are only validated.
    If `epsg` is given, text is decoded with each file's declared encoding, and files that declare a different CRS
    are rejected. Otherwise text is decoded as UTF-8 and the CRS is not checked.
    """
    record_schema = to_ddl(
        {"record_no": "bigint", **(fields or {}), "geometry": GEOMETRY_TYPE}
    )
    chunk_schema = (
        None
        if fields is None
        else f"field_names array<string>, records array<struct<{record_schema}>>"
    )
    return _decode_any_size(
        files, partial(_decode_selected_fields, fields or {}, epsg), chunk_schema
    )


def decode_shapefiles_with_properties(files: DataFrame) -> DataFrame:
    """Like `decode_shapefiles`, but return each file's declared `epsg` and all record attributes as JSON `properties`.

    The properties include `source_path`, `source_record` and `source_epsg`. These names exceed the
    shapefile field name limit, so they cannot collide with an attribute.
    """
    chunk_schema = f"epsg int, records array<struct<properties: string, geometry: {GEOMETRY_TYPE}>>"
    return _decode_any_size(files, _decode_all_fields, chunk_schema)


def shapefile_records(decoded: DataFrame) -> DataFrame:
    """Explode decoded files into one row per record: `path`, 1-based `record_no`, the attributes and `geometry`."""
    return decoded.selectExpr("path", "inline(records)")


def _decode_selected_fields(
    fields: dict[str, str], epsg: int | None, file: dict
) -> Iterator[dict]:
    decode_text = (
        _resolve_crs_and_decoder(file, epsg, accepted={epsg})[1]
        if epsg
        else _decode_text_lenient
    )
    for chunk in chunk_records(_iter_records(file, decode_text)):
        records = [
            {"record_no": record_no, "geometry": geometry}
            | {
                name: _parse_value(decode_text(attributes[name]), field_type)
                for name, field_type in fields.items()
                if name in attributes
            }
            for record_no, (geometry, attributes) in chunk
        ]
        yield {
            "field_names": list(_fields(file["dbf"], decode_text)),
            "records": records,
        }


def _decode_all_fields(file: dict) -> Iterator[dict]:
    epsg, decode_text = _resolve_crs_and_decoder(file, SURVEY_EPSG)
    for chunk in chunk_records(_iter_records(file, decode_text)):
        field_types = {
            name: field_type
            for name, (_, field_type) in _fields(file["dbf"], decode_text).items()
        }
        records = []
        for record_no, (geometry, attributes) in chunk:
            properties = {
                name: _parse_value(decode_text(raw), field_types[name])
                for name, raw in attributes.items()
            }
            lineage = {
                "source_path": file["path"],
                "source_record": record_no,
                "source_epsg": epsg,
            }
            records.append(
                {"properties": json.dumps(properties | lineage), "geometry": geometry}
            )
        yield {"epsg": epsg, "records": records}


def _resolve_crs_and_decoder(
    file: dict, default_epsg: int, accepted: set[int] | None = None
) -> tuple[int, Callable[[bytes], str]]:
    """Return a file's EPSG code and text decoder. `DAMAGED` takes precedence over CRS and encoding errors."""

    def reject(status: str) -> NoReturn:
        deque(_iter_records(file, _decode_text_lenient), maxlen=0)
        raise UnreadableFile(status)

    def decode_text(raw: bytes) -> str:
        try:
            return raw.decode(encoding)
        except UnicodeError:
            reject(BAD_ENCODING)

    epsg = default_epsg if file["prj"] is None else parse_prj_epsg(file["prj"])
    encoding = "utf-8" if file["cpg"] is None else parse_cpg_encoding(file["cpg"])
    if epsg is None or (accepted and epsg not in accepted):
        reject(UNKNOWN_GRID)
    if encoding is None:
        reject(BAD_ENCODING)
    return epsg, decode_text


def _decode_text_lenient(raw: bytes) -> str:
    return raw.decode(errors="replace")


def _iter_records(
    file: dict, text: Callable[[bytes], str]
) -> Iterator[tuple[int, tuple[list | None, dict[str, bytes]]]]:
    """Yield each record's number, geometry and raw attributes, from a whole file or a `split_shapefiles` row."""
    try:
        shapes, attributes = _extract_record_bytes(file)
        records = zip(
            _iter_geometries(shapes),
            _iter_attributes(file["dbf"], attributes, text),
            strict=True,
        )
        yield from enumerate(records, start=file.get("first_record", 1))
    except (ValueError, IndexError, struct.error) as error:
        raise UnreadableFile(DAMAGED) from error


def _extract_record_bytes(file: dict) -> tuple[memoryview, bytes]:
    if "first_record" in file:
        if file["problem"]:
            raise UnreadableFile(file["problem"])
        return memoryview(file["shapes"] or b""), file["attributes"] or b""
    shp, dbf = file["content"], file["dbf"]
    if not shp or dbf is None:
        raise UnreadableFile(INCOMPLETE if shp else EMPTY)
    dbf_offsets = parse_dbf_record_offsets(dbf, len(dbf))
    return (
        memoryview(shp)[HEADER_BYTES : parse_shp_end_offset(shp, len(shp))],
        dbf[dbf_offsets.start : dbf_offsets.stop],
    )


def _iter_geometries(buffer: memoryview) -> Iterator[list | None]:
    """Yield the geometry of each .shp record, or None for a null shape."""
    while buffer:
        end = 8 + 2 * struct.unpack_from(">4xI", buffer)[0]
        if end > len(buffer):
            raise ValueError("a record runs past the end of the file")
        record, buffer = buffer[8:end], buffer[end:]
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type == NULL_SHAPE:
            yield None
        elif shape_type in POLYGON_SHAPE_TYPES:
            n_rings, n_points = struct.unpack_from("<36x2I", record)
            ring_starts = np.frombuffer(record, "<u4", n_rings, 44)
            points = np.frombuffer(
                record, "<f8", 2 * n_points, 44 + 4 * n_rings
            ).reshape(-1, 2)
            yield _nest_rings(
                [ring for ring in np.split(points, ring_starts[1:]) if len(ring)]
            )
        else:
            raise ValueError(f"shape type {shape_type} is not a polygon")


def _nest_rings(rings: list[np.ndarray]) -> list:
    """Assign each hole to the smallest shell (clockwise ring) that contains it. An orphan hole becomes its own polygon."""
    if len(rings) == 1:
        return [[rings[0].tolist()]]
    areas = np.array([_signed_clockwise_area(ring) for ring in rings])
    polygons = {i: [ring.tolist()] for i, ring in enumerate(rings) if areas[i] > 0}
    shells = np.array(sorted(polygons, key=areas.__getitem__), int)
    # An archipelago can have thousands of shells; a bounding box prefilter rules out nearly all of them.
    bboxes = [
        [*rings[shell].min(axis=0), *rings[shell].max(axis=0)] for shell in shells
    ]
    west, south, east, north = np.reshape(bboxes, (-1, 4)).T.copy()
    for i in np.flatnonzero(areas <= 0):
        hole = rings[i]
        probes = hole[[0, len(hole) // 3, 2 * len(hole) // 3], None]
        x, y = probes[..., 0], probes[..., 1]
        candidates = shells[
            ((x < west) | (x > east) | (y < south) | (y > north)).sum(axis=0) < 2
        ]
        enclosing_shells = (
            shell
            for shell in candidates
            if areas[shell] > -areas[i] and _surrounds(rings[shell], probes)
        )
        polygons.setdefault(next(enclosing_shells, i), []).append(hole.tolist())
    return list(polygons.values())


def _signed_clockwise_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[1:] @ y[:-1] - x[:-1] @ y[1:]) / 2


def _surrounds(shell: np.ndarray, probes: np.ndarray) -> bool:
    """Return whether at least two of a hole's three sampled vertices are inside `shell`; one may lie on its boundary."""
    a = shell - probes
    b = np.roll(shell, -1, axis=0) - probes
    straddles = (a[..., 1] > 0) != (b[..., 1] > 0)
    passes_right = (a[..., 0] * b[..., 1] > b[..., 0] * a[..., 1]) == (
        b[..., 1] > a[..., 1]
    )
    return np.count_nonzero((straddles & passes_right).sum(axis=1) % 2) >= 2


def _fields(dbf: bytes, text: Callable[[bytes], str]) -> dict[str, tuple[slice, str]]:
    """Map each lower-case dBASE field name to its byte slice within a record and its type."""
    (header_bytes,) = struct.unpack_from("<8xH", dbf)
    fields, offset = {}, 1
    for descriptor_offset in range(32, header_bytes - 31, 32):
        raw_name, type_code, width = struct.unpack_from(
            "11sc4xB", dbf, descriptor_offset
        )
        if raw_name.startswith(b"\r"):
            break
        name = text(raw_name.partition(b"\0")[0]).lower()
        fields.setdefault(
            name,
            (
                slice(offset, offset + width),
                "number" if type_code in b"NF" else "string",
            ),
        )
        offset += width
    return fields


def _iter_attributes(
    dbf: bytes, records: bytes, text: Callable[[bytes], str]
) -> Iterator[dict[str, bytes]]:
    (record_bytes,), fields = struct.unpack_from("<10xH", dbf), _fields(dbf, text)
    for start in range(0, len(records), record_bytes):
        record = records[start : start + record_bytes]
        yield {
            name: record[field_slice].rstrip(b" \0")
            for name, (field_slice, _) in fields.items()
        }


def _parse_value(text: str, kind: str) -> str | float | int | None:
    """Parse a field value as a "string", a "double", or a JSON-safe "number" (an integer or a finite float)."""
    if kind == "string":
        return text or None
    try:
        number = (
            int(text)
            if kind == "number" and text.strip(" -").isdigit()
            else float(text)
        )
    except ValueError:
        return None
    return number if kind == "double" or math.isfinite(number) else None
