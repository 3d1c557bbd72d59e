"""Tests for large files that are split across tasks. All files and corruption are synthetic."""

import bz2
import json
import random
import re
import struct
import tracemalloc
import zipfile
from collections import deque
from io import BytesIO

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geocensus.cli import import_files
from geocensus.operators.batches import map_rows
from geocensus.plans import files, intake, publish
from geocensus.session import arrow_batches_of
from geocensus.sources import record_ranges, shapefile, sheet_cuts, workbook
from geocensus.sources.blocks import (
    BLOCK_BYTES,
    BLOCK_SIZE_CONFIG_KEY,
    split_large_files,
)
from geocensus.sources.files import UnreadableFile, decode_files, read_files
from geocensus.sources.geojson import (
    decode_geojson,
    geojson_features,
    read_feature_lines,
)
from geocensus.sources.shapefile import (
    decode_shapefiles,
    decode_shapefiles_with_properties,
    shapefile_records,
)
from geocensus.sources.workbook import (
    validate_workbooks,
    decode_workbooks,
    extract_sheet_cells,
    extract_sheet_table,
)
from tests import country, raw_files
from tests.comparing import assert_same_rows, run_reference_sql
from tests.country import make_square
from tests.test_intake import make_utm_wkt
from tests.test_sources import make_files_df

# Feature names that could be mistaken for the surrounding JSON syntax.
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    '\\\\"}]',
    '},{"type":"Feature"',
    '"features": [{',
    "}\n{",
    "Đà Lạt 😀",
    "[[[",
    "",
]


@pytest.fixture
def blocks_of(spark):
    """Yield a function that sets the block size for the duration of the test."""
    yield lambda n_bytes: spark.conf.set(BLOCK_SIZE_CONFIG_KEY, str(n_bytes))
    spark.conf.set(BLOCK_SIZE_CONFIG_KEY, str(BLOCK_BYTES))


def make_features(n_features: int) -> list[dict]:
    rows = [
        {
            "name": EDGE_CASE_STRINGS[i % 10],
            "geometry": [[make_square(i, 2, 3)]] if i % 7 else None,
        }
        for i in range(n_features)
    ]
    return json.loads(raw_files.geojson(rows))["features"]


def collect_statuses(decoded_df) -> list[tuple]:
    """Return sorted (path, status) rows, deduplicating only "ok" rows since a failed file should have exactly one."""
    rows = decoded_df.select("path", "status").collect()
    return sorted(
        [
            *{row for row in rows if row.status == "ok"},
            *(row for row in rows if row.status != "ok"),
        ]
    )


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("block_bytes", [7, 300])
def test_split_geojson_matches_unsplit_for_any_layout(spark, blocks_of, block_bytes):
    features = make_features(12)
    decoy_features = [{"type": "Feature", "properties": 5}] * 9
    collection = {"type": "FeatureCollection", "features": features}
    with_foreign_members = {
        "name": "features",
        "links": decoy_features,
        "features": features,
        "crs": {"features": decoy_features},
    }
    collection_json = json.dumps(collection)
    lines = [json.dumps(feature) for feature in features]
    valid_files = {
        "tight.geojson": json.dumps(
            collection, separators=(",", ":"), ensure_ascii=False
        ),
        "pretty.geojson": "\N{BYTE ORDER MARK}" + json.dumps(collection, indent=1),
        "foreign.geojson": json.dumps(
            with_foreign_members | {"type": "FeatureCollection"}
        ),
        "escaped name.geojson": collection_json.replace(
            "features", "f\\u0065atures", 1
        ),
        "lines.geojsonl": "\r\n\n".join(lines),
        "records.geojsons": "".join(
            f"\x1e{json.dumps(feature, indent=1)}\n" for feature in features
        ),
    }
    corrupt_files = {
        **{f"cut {n}.geojson": collection_json[:-n] for n in (1, 2, 3, 700)},
        "twice.geojson": collection_json + collection_json,
        "other type.geojson": collection_json.replace("FeatureCollection", "Topology"),
        "leading comma.geojson": collection_json.replace("[{", "[, {", 1),
        "no comma.geojson": collection_json.replace(f", {lines[6]}", f" {lines[6]}"),
        "lost quote.geojson": collection_json.replace(
            lines[5], lines[5].replace('"', "", 1)
        ),
        "lines.geojson": "\n".join(lines),
        "cut line.geojsonl": "\n".join([*lines[:8], lines[8][:-1], *lines[9:]]),
        "collection.geojsonl": collection_json,
    }
    files_df = make_files_df(
        spark,
        {path: text.encode() for path, text in (valid_files | corrupt_files).items()},
    )
    expected = [
        (
            path,
            i,
            EDGE_CASE_STRINGS[i % 10],
            [[make_square(i, 2, 3)]] if i % 7 else None,
        )
        for path in valid_files
        for i in range(12)
    ]
    for n_bytes in (BLOCK_BYTES, block_bytes):
        blocks_of(n_bytes)
        decoded_df = decode_geojson(files_df, ["NAME"])
        assert collect_statuses(decoded_df) == sorted(
            (
                dict.fromkeys(valid_files, "ok")
                | dict.fromkeys(corrupt_files, "damaged")
            ).items()
        )
        assert sorted(geojson_features(decoded_df).collect()) == sorted(expected)
    chunk_counts = dict(decoded_df.groupBy("path").count().collect())
    assert all(chunk_counts[path] > 4 for path in valid_files)


@pytest.mark.parametrize("block_bytes", [51, 1_000])
def test_split_shapefiles_match_unsplit_under_random_corruption(
    spark, blocks_of, block_bytes
):
    rng = random.Random(1)
    # The bytes of this vertex also parse as the header of a null record.
    decoy_vertex = list(struct.unpack("<2d", struct.pack(">2i", 2, 2) + bytes(8)))
    shapes = [
        [make_square(i, 0, 9, True), make_square(i + 1, 1, 1), [decoy_vertex] * 3][
            : i % 4
        ]
        or None
        for i in range(16)
    ]
    shp = raw_files.shp(shapes)
    dbf = raw_files.dbf(
        {"Name": "C", "N": "N"}, [{"name": f"Phú {i}", "n": i} for i in range(16)]
    )
    # The first record is a null shape, which some writers pad with zeros.
    padded_shp = (
        shp[:24] + struct.pack(">i72x2i44x", len(shp) // 2 + 20, 1, 22) + shp[112:]
    )
    cases = {
        "padded": {"shp": padded_shp, "dbf": dbf},
        "sound": {
            "shp": shp + b"trailing",
            "dbf": dbf,
            "shx": b"stale",
            "prj": make_utm_wkt(105).encode(),
            "cpg": b"UTF-8",
        },
        "no records": {
            "shp": raw_files.shp([]),
            "dbf": raw_files.dbf({"N": "N"}, []) + bytes(1_000),
        },
        "empty": {"shp": b"", "dbf": dbf},
        "alone": {"shp": shp},
        "no shapes": {"dbf": dbf},
        "short": {"shp": shp[:-1], "dbf": dbf, "prj": b"?"},
        "short table": {"shp": shp, "dbf": dbf[:-2]},
        "fewer": {"shp": raw_files.shp(shapes[1:]), "dbf": dbf},
        "grid": {"shp": shp, "dbf": dbf, "prj": b""},
        "late bad text": {
            "shp": shp,
            "dbf": dbf.replace("Phú 15".encode(), b"Ph\xfa  15"),
        },
    }
    for i in range(60):
        corrupt_shp = bytearray(shp)
        for offset in rng.sample(range(len(shp)), 3):
            corrupt_shp[offset] = rng.choice([0, 5, 63])
        cases[f"garbled {i}"] = {"shp": bytes(corrupt_shp), "dbf": dbf}
    contents = {
        f"{stem}.{extension}": content
        for stem, parts in cases.items()
        for extension, content in parts.items()
    }

    results = []
    for n_bytes in (BLOCK_BYTES, block_bytes):
        blocks_of(n_bytes)
        decoded_df = decode_shapefiles(
            make_files_df(spark, contents),
            {"name": "string", "n": "double"},
            epsg=32648,
        )
        results.append(
            (
                collect_statuses(decoded_df),
                sorted(shapefile_records(decoded_df).collect()),
            )
        )
    assert results[0] == results[1]
    seen_statuses = {status for _, status in results[1][0]}
    assert seen_statuses == {
        "ok",
        "empty",
        "incomplete",
        "damaged",
        "unknown_grid",
        "bad_encoding",
    }
    assert (
        decoded_df.filter("path = 'sound.shp'").count() > 2
        and ("padded.shp", "ok") in results[1][0]
    )


def test_integer_coordinates_are_not_mistaken_for_record_headers():
    shp = raw_files.shp(
        [[make_square(i, 0, 1, True)] if i % 9 else None for i in range(20_000)]
    )
    block = {
        "path": ["a"],
        "file_bytes": [len(shp)],
        "offset": [0],
        "shp_header": [shp[:100]],
        "content": [shp],
    }
    (hops,) = record_ranges._hops(len(shp), False, [pa.record_batch(block)])
    assert (
        hops.num_rows == len(shp) // 2**16 + 1
        and sum(hops["n_records"].to_pylist()) == 20_000
    )


def test_each_hole_is_checked_only_against_its_enclosing_shell(monkeypatch):
    calls = []
    original_surrounds = shapefile._surrounds
    monkeypatch.setattr(
        shapefile,
        "_surrounds",
        lambda *rings: calls.append(1) or original_surrounds(*rings),
    )
    corners = [(10 * x, 10 * y) for x in range(40) for y in range(40)]
    polygons_with_holes = [
        [make_square(x, y, 5, True), make_square(x + 1, y + 1, 2)] for x, y in corners
    ]
    orphan_ring = make_square(-9, -9, 1)
    rings = (
        [shell for shell, _ in polygons_with_holes]
        + [hole for _, hole in reversed(polygons_with_holes)]
        + [orphan_ring]
    )
    (polygons,) = shapefile._iter_geometries(
        memoryview(raw_files.shp([rings]))[record_ranges.HEADER_BYTES :]
    )
    assert polygons == [*polygons_with_holes, [orphan_ring]] and len(calls) == len(
        polygons_with_holes
    )


def test_large_file_read_in_place_is_decoded_by_multiple_tasks(
    spark, blocks_of, tmp_path
):
    directory = tmp_path / "Quận 1+2 %41"
    n_records = 6_000
    directory.mkdir()
    rows = [
        {"name": str(i), "geometry": [[make_square(i, 0, 1, True)]]}
        for i in range(n_records)
    ]
    (directory / "map.geojson").write_bytes(raw_files.geojson(rows))
    (directory / "map.shp").write_bytes(
        raw_files.shp([row["geometry"][0] for row in rows])
    )
    (directory / "map.dbf").write_bytes(raw_files.dbf({"Name": "C"}, rows))
    files_df = read_files(spark, str(tmp_path), max_row_bytes=100_000).drop(
        "modified_at"
    )
    assert files_df.filter("content IS NULL").count() == 3
    blocks_of(100_000)
    geojson_df = decode_geojson(files_df.filter("path LIKE '%.geojson'"), ["NAME"])
    shapefiles_df = decode_shapefiles(files_df, {"name": "string"})
    for decoded_df, extract_records, start_index in (
        (geojson_df, geojson_features, 0),
        (shapefiles_df, shapefile_records, 1),
    ):
        expected = [
            (record_no, *row.values())
            for record_no, row in enumerate(rows, start_index)
        ]
        assert sorted(extract_records(decoded_df).drop("path").collect()) == expected
        assert count_nonempty_partitions(decoded_df) > 3


def test_byte_ranges_are_read_from_stored_blocks_or_directly_from_file(
    spark, blocks_of, tmp_path
):
    contents = {
        "row": random.Random(1).randbytes(500),
        "in place": random.Random(2).randbytes(900),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    blocks_of(100)
    _, blocks = split_large_files(read_files(spark, str(tmp_path), max_row_bytes=600))
    assert blocks.stored.select("path").distinct().collect() == [
        (f"file://{tmp_path}/row",)
    ]

    spans = [(0, 500), (99, 101), (100, 200), (250, 250), (500, 500)]
    rows = [
        (*span, *((f"file://{tmp_path}/{name}", *span) for name in contents), None)
        for span in spans
    ]
    range_schema = ", ".join(
        f"{name} struct<path: string, start: long, end: long>" for name in "abc"
    )
    gathered_df = blocks.gather(
        spark.createDataFrame(rows, f"start long, end long, {range_schema}"), *"abc"
    )
    expected = [
        (*span, *(content[slice(*span)] for content in contents.values()), None)
        for span in spans
    ]
    assert sorted(gathered_df.collect()) == expected

    (tmp_path / "in place").write_bytes(b"replaced")
    with pytest.raises(Exception, match="has become shorter"):
        gathered_df.select("b").collect()


def test_large_file_on_hadoop_only_filesystem_is_copied_and_split(
    spark, blocks_of, tmp_path
):
    (tmp_path / "map.geojsonl").write_text(
        "\n".join(map(json.dumps, make_features(50)))
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./raw", tmp_path.as_uri()
    )
    blocks_of(1_000)
    decoded_df = decode_geojson(
        read_files(spark, "viewfs://store/raw", max_row_bytes=100), ["NAME"]
    )
    features_df = geojson_features(decoded_df).select("feature_no", "name")
    assert (
        sorted(features_df.collect())
        == [(i, EDGE_CASE_STRINGS[i % 10]) for i in range(50)]
        and decoded_df.count() > 4
    )


def test_jobs_return_same_results_for_files_read_in_place(spark, blocks_of, tmp_path):
    for path, content in country.to_raw_files(country.make_edge_case_tables()).items():
        for upload in ("first", "second"):
            (tmp_path / "raw" / upload / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "raw" / upload / path).write_bytes(content)
    import_files(spark, str(tmp_path / "raw"), str(tmp_path / "rows"))
    import_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "listed"), max_row_bytes=500
    )
    jobs = [
        files.source_file_audit,
        intake.delivery_manifest,
        publish.ward_population_from_files,
    ]
    expected_tables = [job(spark, str(tmp_path / "rows")).toArrow() for job in jobs]
    blocks_of(4_000)
    for job, expected in zip(jobs, expected_tables):
        assert_same_rows(job(spark, str(tmp_path / "listed")), expected)


@pytest.mark.parametrize("job", [files.scan_geojson, files.scan_shapefile])
def test_split_file_scans_match_reference_sql(spark, blocks_of, sample_dir, job):
    blocks_of(3_000)
    assert_same_rows(
        job(spark, sample_dir), run_reference_sql(job.__name__, sample_dir)
    )


def test_ndjson_input_produces_same_boundaries(spark, awkward_dir, tmp_path):
    tables = country.make_edge_case_tables()
    lines = map(
        json.dumps, json.loads(raw_files.geojson(tables["national_wards"]))["features"]
    )
    contents = country.to_raw_files(tables) | {
        "map/wards.ndjson": "\n".join(lines).encode()
    }
    rows = [
        {"path": path, "content": content}
        for path, content in contents.items()
        if "wards.geojson" not in path
    ]
    data_dir = country.write_tables(tmp_path, tables | {"source_files": rows})
    boundaries_df = publish.ward_boundaries_from_files(
        spark, data_dir, file_names={"wards": "wards.ndjson"}
    )
    assert_same_rows(boundaries_df, run_reference_sql("ward_boundaries", awkward_dir))


def test_third_party_ndjson_is_read_with_native_spark_splits(spark, settings, tmp_path):
    lines = [
        json.dumps(feature | {"id": i}, sort_keys=True)
        for i, feature in enumerate(make_features(2_000))
    ]
    corrupt_lines = [lines[0][:-1], lines[1] + " x", '{"type": "Point"}']
    (tmp_path / "a.ndjson").write_text(
        "\r\n".join([*lines, "", *corrupt_lines]), encoding="utf-8-sig"
    )
    (tmp_path / "b.geojsons.bz2").write_bytes(
        bz2.compress(f"\x1e{lines[1]}\n".encode())
    )
    settings({"spark.sql.files.maxPartitionBytes": "50k"})
    features_df = read_feature_lines(spark, str(tmp_path), {"NAME": "string"})
    expected = [
        (EDGE_CASE_STRINGS[i % 10], [[make_square(i, 2, 3)]] if i % 7 else None, None)
        for i in [*range(2_000), 1]
    ]
    expected += [(None, None, line) for line in corrupt_lines]
    assert sorted(map(tuple, features_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        count_nonempty_partitions(features_df) > 3
        and "Exchange"
        not in features_df._jdf.queryExecution().executedPlan().toString()
    )


def test_dbf_attribute_names_and_values_are_preserved(spark):
    dbf = raw_files.dbf(
        {"Record_No": "N", "T?n": "C"}, [{"record_no": 77, "t?n": "x"}]
    ).replace(b"T?n", b"T\xean")
    files_df = make_files_df(
        spark, {"a.shp": raw_files.shp([None]), "a.dbf": dbf, "a.cpg": b"1252"}
    )
    properties = json.loads(
        decode_shapefiles_with_properties(files_df).first().records[0].properties
    )
    assert (
        properties["record_no"],
        properties["tên"],
        properties["source_record"],
    ) == (77, "x", 1)


def make_long_sheet(n_rows: int) -> dict[int, list]:
    return {3: ["Label", "Count"], 4: [None, "All"]} | {
        5 + i: [f"Ward {i}", i, "Note"] for i in range(n_rows)
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_workbook_failing_after_many_chunks_returns_no_rows(
    spark, blocks_of, block_bytes
):
    blocks_of(block_bytes)
    rows_xml = "".join(
        f'<row><c><v>{i}</v></c><c r="XFD1"><v>0</v></c></row>' for i in range(20)
    )
    workbooks = {
        "sound": raw_files.xlsx_from_xml(rows_xml),
        "unclosed": raw_files.xlsx_from_xml(rows_xml + "<row>"),
        "unknown string": raw_files.xlsx_from_xml(
            rows_xml + '<row><c t="s"><v>0</v></c></row>'
        ),
    }
    decoded_df = decode_workbooks(make_files_df(spark, workbooks))
    assert collect_statuses(decoded_df) == [
        ("sound", "ok"),
        ("unclosed", "damaged"),
        ("unknown string", "damaged"),
    ]
    assert sorted(extract_sheet_table(decoded_df, {"n": "bigint"}).collect()) == [
        ("sound", i, i + 3) for i in range(17)
    ]
    assert decoded_df.count() > 10


def test_large_sheet_is_parsed_by_multiple_tasks_and_joined_to_shared_strings(
    spark, blocks_of
):
    contents = {
        "long": raw_files.xlsx(make_long_sheet(12_000)),
        "short": raw_files.xlsx({5: ["", "b"]}),
        "cut": b"PK",
    }
    unsplit_df = extract_sheet_cells(
        decode_workbooks(make_files_df(spark, contents), header_rows=2)
    )
    blocks_of(100_000)
    assert_same_rows(
        extract_sheet_cells(
            decode_workbooks(make_files_df(spark, contents), header_rows=2)
        ),
        unsplit_df,
    )
    chunks_df, _ = workbook._decode_in_splits(
        make_files_df(spark, {"long": contents["long"]}), 2, 2
    )
    assert count_nonempty_partitions(chunks_df) > 3


def rewrite_workbook_part(
    xlsx_bytes: bytes, transform, part: str = "sheet2.xml"
) -> bytes:
    """Return a copy of the workbook with `transform` applied to the XML of `part` (the first sheet by default)."""
    buffer = BytesIO()
    with zipfile.ZipFile(BytesIO(xlsx_bytes)) as source, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                (
                    transform(source.read(name).decode())
                    if name.endswith(part)
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


@pytest.mark.parametrize("block_bytes", [1, 700])
def test_split_sheets_match_unsplit_for_any_layout(spark, blocks_of, block_bytes):
    xlsx_bytes = raw_files.xlsx({1: ["Title"], 2: []} | make_long_sheet(40))
    row_30_tag = '<row r="30">'
    decoy_rows = '<row r="99"><c><v>1</v></c></row>' * 40
    cdata_cell = f'<c t="str"><v><![CDATA[{decoy_rows}]]></v></c></row>'
    fully_splittable_cases = {
        "plain": lambda xml: '\N{BYTE ORDER MARK}<?xml version="1.0"?>\r\n' + xml,
        "prefixed": lambda xml: re.sub("<(/?)", r"<\1x:", xml).replace(
            "xmlns", "xmlns:x"
        ),
        "unnumbered": lambda xml: re.sub(' r="[0-9]+"', "", xml),
        "partly numbered": lambda xml: re.sub(' r="[0-9]*[1-9]"', "", xml).replace(
            row_30_tag, '<row r="300">'
        ),
        "more attributes": lambda xml: re.sub(
            '<row r="([0-9]+)"', r"""\n<row\nspans=">r='7'" r = '\1' """, xml
        ),
    }
    partly_splittable_cases = {
        "comment": lambda xml: xml.replace(
            row_30_tag, f"<!--{decoy_rows}-->{row_30_tag}"
        ),
        "instruction": lambda xml: xml.replace(
            row_30_tag, f"<?note {decoy_rows}?>{row_30_tag}"
        ),
        "rows as text": lambda xml: xml.replace(
            f"</row>{row_30_tag}", cdata_cell + row_30_tag
        ),
        "escaped number": lambda xml: xml.replace(row_30_tag, '<row r="&#51;0">'),
        "comment first": lambda xml: xml.replace(
            "<sheetData>", f"<!--<sheetData>{decoy_rows}--><sheetData>"
        ),
        "other encoding": lambda xml: xml.encode("utf-16"),
    }
    corrupt_cases = {
        "unclosed row": lambda xml: xml.replace('</row><row r="20">', '<row r="20">'),
        "closed twice": lambda xml: xml.replace(row_30_tag, f"</row>{row_30_tag}"),
        "unknown string": lambda xml: xml.replace(
            '<c r="B20">', '<c t="s"><v>-1</v></c><c r="B20">'
        ),
        "cut short": lambda xml: xml[:-1],
    }
    valid_cases = fully_splittable_cases | partly_splittable_cases
    files_df = make_files_df(
        spark,
        {
            name: rewrite_workbook_part(xlsx_bytes, transform)
            for name, transform in (valid_cases | corrupt_cases).items()
        },
    )
    expected = sorted(
        (
            dict.fromkeys(valid_cases, "ok") | dict.fromkeys(corrupt_cases, "damaged")
        ).items()
    )
    cells = []
    for n_bytes in (BLOCK_BYTES, block_bytes):
        blocks_of(n_bytes)
        decoded_df = decode_workbooks(files_df, header_rows=2)
        assert (
            collect_statuses(decoded_df)
            == sorted(validate_workbooks(files_df).collect())
            == expected
        )
        cells.append(sorted(extract_sheet_cells(decoded_df).collect()))
    assert cells[0] == cells[1] and len(cells[0]) == 120 * len(valid_cases) + 1
    chunk_counts = dict(decoded_df.groupBy("path").count().collect())
    assert all(chunk_counts[name] > 4 for name in fully_splittable_cases)


def test_split_shared_strings_preserve_indices_for_any_layout(spark, blocks_of):
    xlsx_bytes = raw_files.xlsx(make_long_sheet(40))
    string_item = '<si><t xml:space="preserve">Ward 30</t></si>'
    prefixed_item = string_item.replace("si>", "y:si>")
    valid_cases = {
        "plain": lambda xml: '\N{BYTE ORDER MARK}<?xml version="1.0"?>\r\n'
        + xml.replace("<si>", "\n<si >"),
        "prefixed": lambda xml: re.sub("<(/?)", r"<\1x:", xml).replace(
            "xmlns", "xmlns:x"
        ),
        "runs": lambda xml: xml.replace(
            string_item,
            "<si><r><t>Ward</t></r><r><t> 30</t></r><rPh><t>x</t></rPh></si>",
        ),
        "comment": lambda xml: xml.replace(
            string_item, f"<!--{string_item * 20}-->{string_item}"
        ),
        "foreign item": lambda xml: xml.replace(
            string_item, f'<si xmlns="urn:other"/>{string_item}'
        ),
        "two prefixes": lambda xml: re.sub(
            'xmlns(="[^"]*")', r"xmlns\1 xmlns:y\1", xml
        ).replace(string_item, prefixed_item),
    }
    corrupt_cases = {
        "unclosed": lambda xml: xml.replace("Ward 9</t></si>", "Ward 9</t>"),
        "one short": lambda xml: xml.replace(string_item, ""),
        "cut short": lambda xml: xml[:-1],
    }
    workbooks = {
        name: rewrite_workbook_part(xlsx_bytes, transform, "sharedStrings.xml")
        for name, transform in (valid_cases | corrupt_cases).items()
    }
    blocks_of(200)
    decoded_df = decode_workbooks(make_files_df(spark, workbooks), header_rows=2)
    assert collect_statuses(decoded_df) == sorted(
        (
            dict.fromkeys(valid_cases, "ok") | dict.fromkeys(corrupt_cases, "damaged")
        ).items()
    )
    table_df = extract_sheet_table(
        decoded_df, {"label": "string", "n": "bigint", "note": "string"}
    )
    assert sorted(table_df.collect()) == sorted(
        (name, i, f"Ward {i}", i, "Note") for name in valid_cases for i in range(40)
    )
    for name in valid_cases:
        chunks = workbook._unpack(2, 2, 200, {"path": name, "content": workbooks[name]})
        assert (
            sum("piece" in chunk and chunk["piece"][0] is None for chunk in chunks) > 4
        )


def test_task_memory_does_not_grow_with_sheet_size(monkeypatch):
    monkeypatch.setattr(workbook, "_CHUNK_BYTES", 20_000)
    monkeypatch.setattr(sheet_cuts, "_LOOK_AHEAD", 20_000)
    # After an XML comment, the task cannot emit splits for other tasks and parses all rows itself.
    for opening_xml in ("<sheetData>", "<sheetData><!-- -->"):
        peak_bytes = []
        for n_rows in (1_500, 15_000):
            xlsx_bytes = rewrite_workbook_part(
                raw_files.xlsx(make_long_sheet(n_rows)),
                lambda xml: xml.replace("<sheetData>", opening_xml),
            )
            tracemalloc.start()
            deque(
                workbook._unpack(2, 2, 20_000, {"path": "a", "content": xlsx_bytes}),
                maxlen=0,
            )
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_small_file_with_large_output_is_decoded_atomically_in_bounded_memory(spark):
    def decode(file):
        for _ in range(200):
            yield {"filler": bytes(2**20), "held_mb": pa.total_allocated_bytes() >> 20}
        if file["content"]:
            raise UnreadableFile("damaged")

    decoded_df = decode_files(
        make_files_df(spark, {"a": b"", "b": b"!"}),
        decode,
        "filler binary, held_mb long",
    )
    valid_row, corrupt_row = sorted(
        decoded_df.groupBy("path", "status")
        .agg(F.count("*"), F.max("held_mb"))
        .collect()
    )
    assert (
        corrupt_row == ("b", "damaged", 1, None)
        and valid_row[:3] == ("a", "ok", 200)
        and valid_row[3] < 150
    )


def test_task_memory_is_bounded_for_many_small_files(spark):
    small_files_df = spark.range(3_000, numPartitions=1).selectExpr(
        "string(id) AS path", "binary(repeat('x', 8000)) AS content"
    )

    def decode(file):
        yield {"copy": file["content"], "held": pa.total_allocated_bytes()}

    def measure_peak_memory(rows):
        tracemalloc.start()
        deque(rows, maxlen=0)
        yield tracemalloc.get_traced_memory()[1:]
        tracemalloc.stop()

    def measure_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    assert (
        decode_files(small_files_df, decode, "copy binary, held long")
        .selectExpr("max(held) - min(held)")
        .first()[0]
        < 2**23
    )
    with arrow_batches_of(spark, 2**20):
        assert (
            map_rows(small_files_df, measure_peak_memory, "peak long").collect()[0].peak
            < 2**23
        )
    assert (
        max(
            small_files_df.mapInArrow(measure_batch_sizes, "n_bytes long").collect()
        ).n_bytes
        > 2**24
    )
