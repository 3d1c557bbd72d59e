"""Rasterize polygons in degrees onto web map tiles.

The task that holds a polygon intersects its edges with each scanline of pixel centres and pairs the intersections into
spans. A tile receives only its own spans, so its cost depends on its pixels rather than on the map extent it covers.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geocensus.operators import flat
from geocensus.operators.tiling import TILE

TILE_PIXELS = 256


def rasterize_polygons(
    shapes: DataFrame, id_column: str, value_column: str, zooms: Sequence[int]
) -> DataFrame:
    """Return the runs of pixels whose centres a polygon covers in each tile, as `TILE`, `spans`, id and value.

    A span is three bytes: its row, first column and last column. Edges are straight in degrees, and polygons
    are filled by the even-odd rule. Identical `spans` within a tile are deduplicated, keeping the lowest id.
    """
    attribute_fields = shapes.select(id_column, value_column).schema.fields
    schema = StructType(
        attribute_fields
        + StructType.fromDDL("zoom int, tile_x long, tile_y long, spans binary").fields
    )
    return (
        shapes.select(id_column, value_column, "geometry")
        .mapInArrow(partial(_rasterize_batches, list(zooms)), schema)
        .groupBy(*TILE, "spans")
        .agg(F.min(F.struct(id_column, value_column)).alias("lowest"))
        .select(*TILE, "spans", "lowest.*")
    )


def _rasterize_batches(
    zooms: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points, ring_idx, polygon_idx, shape_idx = flat.unnest(batch["geometry"])
        # Order the endpoints so that adjacent polygons compute a shared edge identically and leave no gap pixels.
        edge_starts, edge_ends = (
            select_fn(points, points[flat.following(ring_idx)])
            for select_fn in (np.minimum, np.maximum)
        )
        for zoom in zooms:
            for spans in _scanline_spans(
                edge_starts,
                edge_ends,
                polygon_idx[ring_idx],
                len(shape_idx),
                TILE_PIXELS << zoom,
            ):
                for span_polygons, *tile_columns in _packed(*spans):
                    attributes = batch.drop_columns("geometry").take(
                        shape_idx[span_polygons]
                    )
                    columns = [
                        *attributes.columns,
                        np.full(len(span_polygons), zoom, np.int32),
                        *tile_columns,
                    ]
                    yield pa.record_batch(
                        columns, names=[*attributes.column_names, *TILE, "spans"]
                    )


def _scanline_spans(
    edge_starts: np.ndarray,
    edge_ends: np.ndarray,
    polygon_idx: np.ndarray,
    n_polygons: int,
    n_pixels: int,
) -> Iterator[tuple]:
    """Yield the polygon, row, first column and exclusive end of the spans between edges, on a world map `n_pixels` wide."""

    def ceil_to_pixel(normalized_coord: np.ndarray) -> np.ndarray:
        return (
            np.ceil(normalized_coord * n_pixels - 0.5)
            .clip(0, n_pixels)
            .astype(np.int64)
        )

    lats = (
        np.radians(endpoint.imag.clip(-89, 89)) for endpoint in (edge_starts, edge_ends)
    )
    rows = [ceil_to_pixel((1 - np.arcsinh(np.tan(lat)) / np.pi) / 2) for lat in lats]
    top = np.minimum(*rows)
    bottom = np.maximum(*rows)
    offsets = flat.starts_of(polygon_idx, n_polygons)
    for chunk in flat.lots(np.bincount(polygon_idx, bottom - top, n_polygons)):
        edge_slice = slice(offsets[chunk.start], offsets[chunk.stop])
        edge_idx, y = flat.ranges(top[edge_slice], bottom[edge_slice])
        start = edge_starts[edge_slice][edge_idx]
        delta = (edge_ends[edge_slice] - edge_starts[edge_slice])[edge_idx]
        crossing_polygons = polygon_idx[edge_slice][edge_idx]
        lat = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * (y + 0.5) / n_pixels))))
        x = ceil_to_pixel(
            (
                start.real
                + delta.real * ((lat - start.imag) / delta.imag).clip(0, 1)
                + 180
            )
            / 360
        )
        west, east = np.lexsort((x, y, crossing_polygons)).reshape(-1, 2).T
        west, east = (indices[x[west] < x[east]] for indices in (west, east))
        yield crossing_polygons[west], y[west], x[west], x[east]


def _packed(
    polygon_idx: np.ndarray, y: np.ndarray, west: np.ndarray, east: np.ndarray
) -> Iterator[tuple]:
    """Split spans at tile boundaries, group them by polygon and tile, and yield the polygon, tile and packed bytes."""
    for span_idx, tile_x in flat.ranges_in_lots(
        west // TILE_PIXELS, (east - 1) // TILE_PIXELS + 1
    ):
        keys = np.array([polygon_idx[span_idx], tile_x, y[span_idx] // TILE_PIXELS])
        column_bounds = (
            (x - tile_x * TILE_PIXELS).clip(0, TILE_PIXELS - 1)
            for x in (west[span_idx], east[span_idx] - 1)
        )
        order = np.lexsort(keys)
        keys = keys[:, order]
        span_bytes = np.column_stack(
            [y[span_idx] % TILE_PIXELS, *column_bounds]
        ).astype(np.uint8)[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        buffers = (3 * np.append(group_starts, len(span_idx))).astype(
            np.int32
        ), span_bytes.tobytes()
        yield *keys[:, group_starts], pa.Array.from_buffers(
            pa.binary(), len(group_starts), [None, *map(pa.py_buffer, buffers)]
        )
