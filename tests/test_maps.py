"""Tests for vector and raster tiles, verified by decoding the output."""

import csv
import json
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.operators.raster import rasterize_polygons
from tests.country import make_square


def read_varint(stream) -> int | None:
    value = 0
    for position, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * position
        if byte < 0x80:
            return value
    return None


def read_message(data: bytes) -> dict[int, list]:
    fields, stream = defaultdict(list), iter(data)
    while (tag := read_varint(stream)) is not None:
        value = 8 if tag & 7 == 1 else read_varint(stream)
        fields[tag >> 3].append(
            value if tag & 7 == 0 else bytes(next(stream) for _ in range(value))
        )
    return fields


def zigzag_decode(value: int) -> int:
    return -(value + 1) // 2 if value % 2 else value // 2


def project_web_mercator(ring) -> np.ndarray:
    lon, lat = np.radians(ring).T
    return np.column_stack(
        [
            0.5 + lon / (2 * np.pi),
            0.5 - np.log(np.tan(np.pi / 4 + lat / 2)) / (2 * np.pi),
        ]
    )


def decode_png(png: bytes) -> np.ndarray:
    """Verify the PNG's checksums and return each pixel's hex colour, or an empty string if it is transparent."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, png[8:]
    while remaining:
        end = 8 + int.from_bytes(remaining[:4], "big")
        assert (
            zlib.crc32(remaining[4:end]).to_bytes(4, "big") == remaining[end : end + 4]
        )
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    assert (
        list(chunks) == [b"IHDR", b"PLTE", b"tRNS", b"IDAT", b"IEND"]
        and chunks[b"tRNS"] == b"\0"
    )
    palette = np.array(
        ["", *("#" + colour for colour in chunks[b"PLTE"].hex(" ", 3).split()[1:])]
    )
    return palette[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(256, 257)[
            :, 1:
        ]
    ]


def test_rasterize_emits_one_row_per_shape_and_tile_regardless_of_scanline_count(spark):
    rows = [(name, 1, [[make_square(106.0, 10.0, 0.5)]]) for name in "ba"] + [
        ("c", 2, None),
        ("d", 2, [[[]]]),
    ]
    shapes_df = spark.createDataFrame(
        rows, f"id string, value int, geometry {GEOMETRY_TYPE}"
    )
    tile_rows = rasterize_polygons(shapes_df, "id", "value", [11]).collect()
    assert len(tile_rows) == len({row[:3] for row in tile_rows}) and {
        row.id for row in tile_rows
    } == {"a"}
    _, first_x, last_x = (
        np.frombuffer(b"".join(row.spans for row in tile_rows), np.uint8)
        .reshape(-1, 3)
        .T.astype(int)
    )
    corners = np.ceil(
        project_web_mercator([[106.0, 10.5], [106.5, 10.0]]) * 256 * 2**11 - 0.5
    )
    assert (last_x - first_x + 1).sum() == np.diff(corners, axis=0).prod()
