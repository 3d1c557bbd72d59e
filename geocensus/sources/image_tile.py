"""Read and write web map tiles as indexed-colour PNG files at `zoom={z}/tile_x={x}/tile_y={y}/tile.png`."""

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.operators import flat
from geocensus.operators.batches import map_rows
from geocensus.operators.raster import TILE_PIXELS
from geocensus.operators.tiling import TILE
from geocensus.session import get_shuffle_partitions
from geocensus.sources.files import resolve_file_system
from geocensus.storage import Location

_TILE_KEY_SCHEMA = "zoom int, tile_x long, tile_y long"
# PNG format constants: the file signature and the IHDR data for an 8-bit indexed-colour image.
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_HEADER = struct.pack(">2I5B", TILE_PIXELS, TILE_PIXELS, 8, 3, 0, 0, 0)
_SHAPES_PER_BATCH = 256


def write_tiles(
    spans: DataFrame, colours: Sequence[str], path: str, mode: str = "errorifexists"
) -> None:
    """Render the spans from `rasterize_polygons` as PNG tiles and write them to `path`.

    Span values are indices into `colours`, which holds hex colours such as "#ff8000". The lowest id is drawn on top.
    Uncovered pixels are transparent, and tiles without spans are not written. Each task saves the tiles it renders.
    On a file system that only Spark can access, tiles are written as part files and renamed afterwards.
    """
    id_column = spans.columns[-2]
    sorted_spans = spans.repartition(
        get_shuffle_partitions(spans), *TILE
    ).sortWithinPartitions(*TILE, F.desc(id_column))
    palette = bytes(3) + bytes.fromhex("".join(colours).replace("#", ""))
    images = map_rows(
        sorted_spans.drop(id_column),
        partial(_render_tiles, palette),
        f"{_TILE_KEY_SCHEMA}, png binary",
        batch_rows=64,
    )
    output_dir = Location(spans.sparkSession, path)
    if _is_executor_accessible(output_dir.uri()):
        # This write receives no rows. It applies the save mode before the tasks start and adds the success marker at the end.
        map_rows(
            images, partial(_save_tiles, output_dir.uri()), images.schema
        ).write.partitionBy(*TILE).parquet(path, mode)
        return
    # Spark's text writer copies bytes verbatim and appends a line separator, so use the PNG's constant last byte as that separator.
    writer = images.selectExpr(
        *TILE, "string(substring(png, 1, length(png) - 1))"
    ).write.partitionBy(*TILE)
    writer.mode(mode).option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep="\x82"
    )
    output_dir.rename_parts(".txt", ".png", depth=len(TILE), stem="tile")


def _is_executor_accessible(uri: str) -> bool:
    try:
        filesystem, path = resolve_file_system(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def _save_tiles(uri: str, images: Iterator[tuple]) -> tuple:
    """Write each tile to a staging file and then rename it, so failed or duplicate task attempts leave no partial tiles."""
    filesystem, root = resolve_file_system(uri)
    # Spark deletes this directory, along with the output of failed attempts, when it commits the write.
    staging_dir = f"{root}/_temporary/{uuid.uuid4().hex}"
    filesystem.create_dir(staging_dir)
    for *tile_key, png in images:
        tile_dir = root + "".join(
            f"/{name}={value}" for name, value in zip(TILE, tile_key)
        )
        with filesystem.open_output_stream(f"{staging_dir}/tile") as stream:
            stream.write(png)
        filesystem.create_dir(tile_dir)
        filesystem.move(f"{staging_dir}/tile", f"{tile_dir}/tile.png")
    return ()


def _render_tiles(palette: bytes, spans: Iterator[tuple]) -> Iterator[tuple]:
    for tile_key, tile_shapes in groupby(spans, key=itemgetter(0, 1, 2)):
        # Each scanline starts with a filter type byte; zero means no filtering.
        scanlines = np.zeros((TILE_PIXELS, 1 + TILE_PIXELS), np.uint8)
        while shapes := list(islice(tile_shapes, _SHAPES_PER_BATCH)):
            *_, packed_spans, values = zip(*shapes)
            row, first_col, last_col = (
                np.frombuffer(b"".join(packed_spans), np.uint8)
                .reshape(-1, 3)
                .T.astype(int)
            )
            palette_indices = 1 + np.repeat(
                values, [len(shape_spans) // 3 for shape_spans in packed_spans]
            )
            for span, col in flat.ranges_in_lots(first_col, last_col + 1):
                scanlines.put(
                    row[span] * scanlines.shape[1] + 1 + col, palette_indices[span]
                )
        chunks = [
            b"IHDR" + _PNG_HEADER,
            b"PLTE" + palette,
            b"tRNS\0",
            b"IDAT" + zlib.compress(scanlines.tobytes()),
            b"IEND",
        ]
        encoded_chunks = (
            struct.pack(f">I{len(chunk)}sI", len(chunk) - 4, chunk, zlib.crc32(chunk))
            for chunk in chunks
        )
        yield *tile_key, _PNG_SIGNATURE + b"".join(encoded_chunks)


def read_tile_colours(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_tiles` and return `n_pixels`, `mean_col` and `mean_row` per tile and opaque `colour`."""
    files = spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, pathGlobFilter="*.png"
    )
    pattern = "".join(f"/{name}=([0-9]+)" for name in TILE) + "/[^/]+$"
    tile_key_columns = (
        F.regexp_extract("path", pattern, i).cast("long")
        for i in range(1, len(TILE) + 1)
    )
    schema = f"{_TILE_KEY_SCHEMA}, colour string, n_pixels long, mean_col double, mean_row double"
    return map_rows(
        files.select(*tile_key_columns, "content").toDF(*TILE, "content"),
        _count_colours,
        schema,
    )


def _count_colours(images: Iterator[tuple]) -> Iterator[tuple]:
    rows, cols = np.indices((TILE_PIXELS, TILE_PIXELS), float).reshape(2, -1)
    for *tile_key, png in images:
        chunks, offset = {}, len(_PNG_SIGNATURE)
        while offset < len(png):
            length, chunk_type = struct.unpack_from(">I4s", png, offset)
            chunks[chunk_type], offset = (
                png[offset + 8 : offset + 8 + length],
                offset + 12 + length,
            )
        pixels = (
            np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
            .reshape(TILE_PIXELS, -1)[:, 1:]
            .ravel()
        )
        sums = (np.bincount(pixels, weights).tolist() for weights in (None, cols, rows))
        for index, (count, col_sum, row_sum) in enumerate(zip(*sums)):
            if index and count:
                colour = "#" + chunks[b"PLTE"][3 * index : 3 * index + 3].hex()
                yield *tile_key, colour, count, col_sum / count, row_sum / count
