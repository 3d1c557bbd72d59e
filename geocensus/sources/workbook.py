"""Read census workbooks (.xlsx): tasks parse the first sheet's cells, and Spark reshapes them into tables."""

import posixpath
import zipfile
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import cache, partial
from io import BytesIO
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.session import get_shuffle_partitions
from geocensus.sources.blocks import get_block_size, split_by_paths
from geocensus.sources.files import (
    DAMAGED,
    EMPTY,
    IS_EXTERNAL_FILE,
    UnreadableFile,
    decode_files,
    chunk_records,
    open_external_file,
    collapse_failed_files,
)
from geocensus.sources.sheet_cuts import SheetSplitter, SharedStringsSplitter
from geocensus.storage import materialize

# Maps a shared string index to a cell value, or raises one of `_CORRUPT_FILE_ERRORS`.
SharedStringResolver = Callable[[int], tuple]

_CELLS_TYPE = "array<struct<text: string, number: bigint>>"
_CHUNK_SCHEMA = f"header array<{_CELLS_TYPE}>, rows array<struct<row_no: bigint, cells: {_CELLS_TYPE}>>"
_UNRESOLVED_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, chunk_no bigint, wanted array<bigint>"
_PARSED_SCHEMA = f"{_UNRESOLVED_CHUNK_SCHEMA}, strings array<struct<string_no: bigint, text: string>>"
_UNPACKED_SCHEMA = f"{_PARSED_SCHEMA}, piece struct<piece_no: bigint, namespace: string, n_strings: bigint, packed: binary>"
# Upper bound on the compression ratio of Deflate, the codec used by .xlsx files.
_MAX_COMPRESSION_RATIO = 1_032
_CHUNK_BYTES = 1024 * 1024
_BYTES_PER_VALUE = 64
_XML_READ_BYTES = 16 * 1024
_MAX_COLUMNS = 16_384
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(
    files: DataFrame, header_rows: int = 1, skip_rows: int = 2
) -> DataFrame:
    """Decode each workbook into one or more records with its `status`, `header` and data `rows`.

    Each data row has a `row_no`, zero-based from below the header, and its cells in column order,
    with nulls for blank cells. Blank rows are dropped.

    A workbook whose uncompressed size exceeds one block is parsed by multiple tasks, which emit chunks as
    they are decoded. Its status and shared strings are joined afterwards, so task memory does not grow with
    the sheet size and a workbook that turns out to be corrupt produces no data rows.
    """
    small_files, large_files = _split_by_uncompressed_size(files)
    decoded = decode_files(
        small_files,
        partial(_decode_whole_workbook, skip_rows, header_rows),
        _CHUNK_SCHEMA,
    )
    if large_files is None:
        return decoded
    return decoded.union(
        _resolve_shared_strings(
            *_decode_in_splits(large_files, skip_rows, header_rows)
        ).select(*decoded.columns)
    )


def validate_workbooks(files: DataFrame) -> DataFrame:
    """Return each workbook's `status`, determined by parsing its entire first sheet."""
    small_files, large_files = _split_by_uncompressed_size(files)
    validated = decode_files(small_files, partial(_decode_whole_workbook, 0, 0), None)
    if large_files is None:
        return validated
    chunks, _ = _decode_in_splits(large_files, 0, 0)
    return validated.union(chunks.select(*validated.columns).distinct())


def _split_by_uncompressed_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    block_size = get_block_size(files)
    candidates = files.filter(
        f"length(content) > {block_size // _MAX_COMPRESSION_RATIO} OR {IS_EXTERNAL_FILE}"
    ).select("path", "content")
    if candidates.isEmpty():
        return files, None
    return split_by_paths(
        files,
        map_rows(
            candidates, partial(_find_oversized_workbooks, block_size), "path string"
        ),
    )


def _decode_in_splits(
    files: DataFrame, skip_rows: int, header_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the unresolved row chunks of the valid workbooks and, separately, their shared strings."""
    metadata_columns = files.drop("content").columns
    n_partitions = get_shuffle_partitions(files)
    split_fn = partial(_unpack, skip_rows, header_rows, get_block_size(files))
    unpacked = materialize(
        decode_files(
            files.repartition(n_partitions), split_fn, _UNPACKED_SCHEMA, streams=True
        )
    )
    splits = (
        unpacked.filter("piece IS NOT NULL")
        .select(*metadata_columns, "piece.*")
        .repartition(n_partitions)
    )
    split_chunks = decode_files(
        splits,
        partial(_decode_split, skip_rows, header_rows),
        _PARSED_SCHEMA,
        streams=True,
    )
    remainder_chunks = unpacked.filter("piece IS NULL").drop("piece")
    parsed = collapse_failed_files(
        remainder_chunks.union(split_chunks.select(*remainder_chunks.columns))
    )
    return parsed.filter("strings IS NULL").drop("strings"), parsed.selectExpr(
        "path", "inline(strings)"
    )


def _resolve_shared_strings(chunks: DataFrame, strings: DataFrame) -> DataFrame:
    """Replace shared string references with their text.

    A reference is a cell with both fields set; its `number` is an index into the chunk's `wanted` array.
    """
    chunk_texts = (
        chunks.selectExpr(
            "path", "chunk_no", "posexplode(wanted) AS (place, string_no)"
        )
        .join(strings.hint("merge"), ["path", "string_no"])
        .groupBy("path", "chunk_no")
        .agg(F.expr("sort_array(collect_list(struct(place, text))).text AS texts"))
    )
    resolve_cell_sql = """cell -> if(cell.text IS NULL OR cell.number IS NULL, cell,
                         struct(texts[cell.number] AS text, bigint(NULL) AS number))"""
    resolved_columns = {
        "header": F.expr(
            f"transform(header, cells -> transform(cells, {resolve_cell_sql}))"
        ),
        "rows": F.expr(
            f"transform(rows, row -> struct(row.row_no AS row_no, transform(row.cells, {resolve_cell_sql}) AS cells))"
        ),
    }
    return chunks.join(
        chunk_texts.hint("merge"), ["path", "chunk_no"], "left"
    ).withColumns(resolved_columns)


def extract_sheet_table(decoded: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Return one row per sheet row with `path`, `row_no` and `columns` ("string" or "bigint"), starting at column A."""
    expr_templates = {
        "string": "coalesce({0}.text, string({0}.number))",
        "bigint": "{0}.number",
    }
    column_exprs = [
        expr_templates[sql_type].format(f"get(cells, {col_no})") + f" AS `{name}`"
        for col_no, (name, sql_type) in enumerate(columns.items())
    ]
    return decoded.selectExpr("path", "inline(rows)").selectExpr(
        "path", "row_no", *column_exprs
    )


def extract_sheet_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-blank cell below a two-row header, forward-filling the top header row's labels."""
    with_headers = decoded.selectExpr(
        "path",
        """aggregate(header[0].text, cast(array() AS array<string>),
                     (filled, text) -> array_append(filled, coalesce(text, get(filled, size(filled) - 1)))
           ) AS group_labels""",
        "header[1].text AS bands",
        "rows",
    )
    return (
        with_headers.selectExpr("path", "group_labels", "bands", "inline(rows)")
        .selectExpr(
            "path",
            "group_labels",
            "bands",
            "row_no",
            "posexplode(cells) AS (col_no, cell)",
        )
        .filter("cell IS NOT NULL")
        .selectExpr(
            "path",
            "row_no",
            "col_no",
            "get(group_labels, least(col_no, size(group_labels) - 1)) AS group_label",
            "get(bands, col_no) AS band",
            "cell.text AS label",
            "cell.number AS value",
        )
    )


@contextmanager
def _open_workbook(path: str, content: bytes | None) -> Iterator[zipfile.ZipFile]:
    """Open the workbook's ZIP archive, converting corruption errors raised while it is open to `UnreadableFile`."""
    is_external = content is None and "://" in path
    if not content and not is_external:
        raise UnreadableFile(EMPTY)
    with open_external_file(path) if is_external else BytesIO(content) as stream:
        try:
            with zipfile.ZipFile(stream) as archive:
                yield archive
        except _CORRUPT_FILE_ERRORS as error:
            # A file system error does not mean that the file is corrupt.
            if is_external and isinstance(error, OSError):
                raise
            raise UnreadableFile(DAMAGED) from error


def _find_oversized_workbooks(n_bytes: int, files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        with suppress(UnreadableFile), _open_workbook(path, content) as archive:
            if sum(part.file_size for part in archive.infolist()) > n_bytes:
                yield (path,)


def _decode_whole_workbook(
    skip_rows: int, header_rows: int, file: dict
) -> Iterator[dict]:
    with _open_workbook(file["path"], file["content"]) as archive:
        sheet_part, strings_part, namespace = _find_workbook_parts(archive)
        with _open_shared_strings(archive, strings_part) as stream:
            shared_strings = {
                index: (text, None)
                for index, text in enumerate(_iter_shared_strings([stream], namespace))
            }
        with archive.open(sheet_part) as stream:
            yield from _iter_row_chunks(
                _iter_sheet_rows([stream], namespace, shared_strings.__getitem__),
                skip_rows,
                header_rows,
            )


def _unpack(
    skip_rows: int, header_rows: int, n_bytes: int, file: dict
) -> Iterator[dict]:
    """Yield shared string and sheet splits for other tasks to parse, plus parsed chunks for any unsplittable remainder."""
    with _open_workbook(file["path"], file["content"]) as archive:
        sheet_part, strings_part, namespace = _find_workbook_parts(archive)
        with _open_shared_strings(archive, strings_part) as stream:
            n_strings = yield from _split_shared_strings(
                SharedStringsSplitter(stream), namespace, n_bytes
            )
        with archive.open(sheet_part) as stream:
            splitter = SheetSplitter(stream, skip_rows + header_rows)
            for split_no, xml in enumerate(splitter.pieces(n_bytes), start=1):
                yield _build_split(xml, split_no, namespace, n_strings)
            if xml := splitter.short_rest():
                yield _build_split(xml, 0, namespace, n_strings)
            else:
                yield from _iter_unresolved_chunks(
                    splitter.rest(), 0, namespace, n_strings, skip_rows, header_rows
                )


def _split_shared_strings(
    table: SharedStringsSplitter, namespace: str, n_bytes: int
) -> Generator[dict, None, int]:
    n_strings = 0
    for xml, n_split_strings in table.pieces(n_bytes):
        yield _build_split(xml, None, namespace, n_strings)
        n_strings += n_split_strings
    for chunk in _iter_string_chunks(table.rest(), namespace, n_strings):
        n_strings += len(chunk["strings"])
        yield chunk
    return n_strings


def _build_split(
    xml: bytes, split_no: int | None, namespace: str, n_strings: int
) -> dict:
    """Build a compressed split of the sheet or, if `split_no` is None, of the shared strings.

    `n_strings` is the number of shared strings that precede the split.
    """
    return {
        "piece": (
            split_no,
            namespace,
            n_strings,
            pa.compress(xml, "zstd", asbytes=True),
        )
    }


def _decode_split(skip_rows: int, header_rows: int, piece: dict) -> Iterator[dict]:
    split_metadata = piece["namespace"], piece["n_strings"]
    with pa.input_stream(pa.py_buffer(piece["packed"]), "zstd") as stream:
        try:
            if piece["piece_no"] is None:
                yield from _iter_string_chunks([stream], *split_metadata)
            else:
                yield from _iter_unresolved_chunks(
                    [stream], piece["piece_no"], *split_metadata, skip_rows, header_rows
                )
        except _CORRUPT_FILE_ERRORS as error:
            raise UnreadableFile(DAMAGED) from error


def _estimate_value_bytes(text: str | None) -> int:
    return _BYTES_PER_VALUE + len(text or "")


def _iter_row_chunks(
    sheet_rows: Iterator[tuple[int, list]], skip_rows: int, header_rows: int
) -> Iterator[dict]:
    header = [[] for _ in range(header_rows)]

    def iter_data_rows() -> Iterator[tuple]:
        for sheet_row_no, cells in sheet_rows:
            row_no = sheet_row_no - 1 - skip_rows - header_rows
            if row_no >= 0:
                yield row_no, cells
            elif row_no >= -header_rows:
                header[row_no] = cells

    for rows in chunk_records(
        iter_data_rows(),
        _CHUNK_BYTES,
        lambda row: sum(_estimate_value_bytes(cell and cell[0]) for cell in row[1]),
    ):
        yield {"header": header, "rows": rows}


def _iter_unresolved_chunks(
    streams: Iterable[BinaryIO],
    split_no: int,
    namespace: str,
    n_strings: int,
    skip_rows: int,
    header_rows: int,
) -> Iterator[dict]:
    """Yield row chunks that list the shared strings they reference in `wanted`.

    A cell that references a shared string holds empty text and an index into that list.
    """
    sheet_rows = _iter_sheet_rows(
        streams, namespace, lambda string_no: ("", range(n_strings).index(string_no))
    )
    string_refs = {}

    def remap_string_refs(cells: list) -> list:
        return [
            (
                cell
                if not cell or None in cell
                else ("", string_refs.setdefault(cell[1], len(string_refs)))
            )
            for cell in cells
        ]

    for chunk_no, chunk in enumerate(
        _iter_row_chunks(sheet_rows, skip_rows, header_rows), start=split_no << 32
    ):
        string_refs.clear()
        header = list(map(remap_string_refs, chunk["header"]))
        rows = [(row_no, remap_string_refs(cells)) for row_no, cells in chunk["rows"]]
        yield {
            "header": header,
            "rows": rows,
            "chunk_no": chunk_no,
            "wanted": list(string_refs),
        }


def _find_workbook_parts(archive: zipfile.ZipFile) -> tuple[str, str, str]:
    """Return the part names of the first listed sheet and the shared strings table, and their XML namespace."""
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(posixpath.join("/xl", relationship.attrib["Target"]))[
            1:
        ]
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = part
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    return (
        parts[sheet_id],
        parts.get("sharedStrings", "xl/sharedStrings.xml"),
        sheet.tag.removesuffix("sheet"),
    )


def _open_shared_strings(archive: zipfile.ZipFile, part: str) -> BinaryIO:
    """Open the shared strings table, or an empty table if the workbook has none."""
    return archive.open(part) if part in archive.namelist() else BytesIO(b"<sst/>")


def _iter_shared_strings(streams: Iterable[BinaryIO], namespace: str) -> Iterator[str]:
    return (
        _extract_rich_text(item, namespace)
        for item in _iter_elements(streams, namespace + "si")
    )


def _iter_string_chunks(
    streams: Iterable[BinaryIO], namespace: str, n_before: int
) -> Iterator[dict]:
    indexed_strings = enumerate(
        _iter_shared_strings(streams, namespace), start=n_before
    )
    return (
        {"strings": strings}
        for strings in chunk_records(
            indexed_strings, _CHUNK_BYTES, lambda entry: _estimate_value_bytes(entry[1])
        )
    )


def _iter_sheet_rows(
    streams: Iterable[BinaryIO], namespace: str, shared: SharedStringResolver
) -> Iterator[tuple]:
    """Yield the row number and cells of each non-blank row."""
    sheet_row_no = 0
    parse_column = cache(_parse_column_index)
    cell_tag = namespace + "c"
    for row in _iter_elements(streams, namespace + "row"):
        sheet_row_no = int(row.get("r", sheet_row_no + 1))
        cells, col_no = {}, -1
        for cell in row.findall(cell_tag):
            col_no = (
                col_no + 1
                if (cell_ref := cell.get("r")) is None
                else parse_column(cell_ref.rstrip("0123456789"))
            )
            if value := _parse_cell_value(cell, namespace, shared):
                cells[col_no] = value
        if cells:
            yield sheet_row_no, [cells.get(col_no) for col_no in range(max(cells) + 1)]


def _iter_elements(
    streams: Iterable[BinaryIO], tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching `tag`, pruning completed elements from the tree to bound memory use."""
    parser = ElementTree.XMLPullParser(["start"])
    document = ElementTree.Element("document")

    def drain_events() -> None:
        document[:] = [*document, *(element for _, element in parser.read_events())][:1]

    for stream in streams:
        while data := stream.read(_XML_READ_BYTES):
            parser.feed(data)
            drain_events()
            parent = document
            while len(parent) and parent.tag != tag:
                yield from (
                    element
                    for completed in parent[:-1]
                    for element in completed.iter(tag)
                )
                del parent[:-1]
                parent = parent[0]
    parser.close()
    drain_events()
    yield from document.iter(tag)


def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number - 1


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    runs = [item, *item.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared: SharedStringResolver
) -> tuple | None:
    """Return (text, integer), or None for a blank cell. Only an unresolved shared string reference sets both."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else (_extract_rich_text(item, namespace), None)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return None
    if cell_type == "n":
        number = (
            int(raw_value) if raw_value.lstrip("-").isdecimal() else float(raw_value)
        )
        return None, (
            int(number) if abs(number) < 2**63 and number == int(number) else None
        )
    if cell_type == "s":
        return shared(int(raw_value))
    return raw_value if cell_type == "str" else None, None
