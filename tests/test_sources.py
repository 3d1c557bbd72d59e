"""Round-trip tests for readers and writers. Corrupt files and edge-case strings are synthetic."""

import json
import random
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.plans import files, publish
from geocensus.sources.delimited import read_csv, write_csv
from geocensus.sources.files import read_files
from geocensus.sources.geojson import (
    decode_geojson,
    geojson_features,
    read_geojson,
    write_geojson,
)
from geocensus.sources.shapefile import decode_shapefiles, shapefile_records
from geocensus.sources.tables import MissingColumnError, Tables
from geocensus.sources.workbook import (
    validate_workbooks,
    decode_workbooks,
    extract_sheet_cells,
    extract_sheet_table,
)
from tests import country, planar, raw_files
from tests.country import make_square

NFD_TEXT = unicodedata.normalize("NFD", "Hòa")
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "\t",
    'say "x", y',
    '""',
    "a\r\nb\rc\n",
    "#",
    "\\",
    "null",
    "<&>",
    NFD_TEXT,
]


def make_files_df(spark, contents: dict[str, bytes]):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def test_read_files_returns_all_files_including_empty_ones(spark, tmp_path):
    folder = tmp_path / "Quận 1+2 %41"
    folder.mkdir()
    contents = {"a.shp": b"\x00\xff", "a.dbf": b""}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    actual = read_files(spark, str(tmp_path)).select("path", "content")
    assert dict(actual.collect()) == {
        f"file://{folder / name}": content for name, content in contents.items()
    }


def test_decode_geojson_accepts_only_well_formed_feature_collections(spark):
    valid = raw_files.geojson(
        [{"name": 'Đà "Lạt"', "geometry": [[make_square(1, 2, 3)]]}, {"geometry": None}]
    )
    readable = {
        "whole": valid,
        "marked": b"\xef\xbb\xbf" + valid + b"\n",
        "no features": raw_files.geojson([]),
    }
    damaged = {f"cut {n}": valid[:-n] for n in range(1, len(valid))} | {
        "twice": valid + valid,
        "listed twice": valid + b"," + valid,
        "trailing": valid + b" x",
        "nested": b"[" + valid + b"]",
        "other type": valid.replace(b"FeatureCollection", b"Topology"),
        "no list": b'{"type": "FeatureCollection"}',
        "not text": valid.replace(b"NAME", b"\xff\xfe"),
        "single quotes": b"{'type': 'FeatureCollection', 'features': []}",
        "blank": b" ",
    }
    decoded = decode_geojson(
        make_files_df(spark, readable | damaged | {"empty": b""}), ["NAME"]
    )
    expected = (
        dict.fromkeys(readable, "ok")
        | dict.fromkeys(damaged, "damaged")
        | {"empty": "empty"}
    )
    assert dict(decoded.select("path", "status").collect()) == expected
    assert sorted(geojson_features(decoded).collect()) == [
        (path, *feature)
        for path in ("marked", "whole")
        for feature in [(0, 'Đà "Lạt"', [[make_square(1, 2, 3)]]), (1, None, None)]
    ]


def test_geojson_parses_uncommon_feature_formats(spark):
    text = b"""{"bbox": [0, 0, 1, 1], "crs": {"type": "name"}, "type": "FeatureCollection", "features": [
        {"properties": null, "geometry": {"type": "Polygon", "coordinates": [\r\n ]}},
        {"properties": {"name": "lower case", "OTHER": {"NAME": [1]}}},
        {"properties": {"NAME": "\\u0110\\n"}, "geometry": {"coordinates": [[[1, 2e-1]]], "type": "Polygon"}}
    ]}"""
    features = geojson_features(
        decode_geojson(make_files_df(spark, {"a": text}), ["NAME"])
    )
    assert features.drop("path").collect() == [
        (0, None, []),
        (1, None, None),
        (2, "Đ\n", [[[[1, 0.2]]]]),
    ]


def test_extracts_polygons_from_collections_and_reports_unparsed_geometries(
    spark, tmp_path
):
    first = [make_square(0, 0, 1)]
    second = [make_square(5, 5, 2)]
    polygon = {"type": "Polygon", "coordinates": first}
    point = {"type": "Point", "coordinates": [1, 2]}
    malformed_multipolygon = {"type": "MultiPolygon", "coordinates": first}

    def make_collection(*members):
        return {"type": "GeometryCollection", "geometries": members}

    cases = [
        (
            make_collection(
                polygon, point, {"type": "MultiPolygon", "coordinates": [second]}
            ),
            [first, second],
        ),
        (make_collection(point), []),
        (make_collection(polygon, malformed_multipolygon), None),
        (make_collection(polygon, make_collection(polygon)), None),
        (polygon, [first]),
        ({"type": "Polygon", "coordinates": [first]}, None),
        (malformed_multipolygon, None),
        (point, None),
        (None, None),
    ]
    content = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [{"geometry": shape} for shape, _ in cases],
        }
    )
    files_df = make_files_df(spark, {"a/wards.geojson": content.encode()})
    features = (
        geojson_features(decode_geojson(files_df)).orderBy("feature_no").collect()
    )
    assert [row.geometry for row in features] == [expected for _, expected in cases]

    files_df.write.parquet(str(tmp_path / "source_files.parquet"))
    assert set(
        map(
            tuple,
            files.geometry_type_audit(spark, str(tmp_path)).drop("path").collect(),
        )
    ) == {
        ("GeometryCollection", 4, 2, 2),
        ("Polygon", 2, 1, 5),
        ("MultiPolygon", 1, 1, 6),
        ("Point", 1, 1, 7),
        (None, 1, 0, None),
    }


@pytest.mark.parametrize("split_by", [None, "city"])
def test_write_geojson_round_trips_and_splits_output_files(spark, tmp_path, split_by):
    rng = random.Random(0)
    shapes = [
        None,
        [],
        [[]],
        [
            [country.make_star(1e-9, 90, 1e-7, 9, rng)],
            [make_square(0, 0, 3), make_square(1, 1, 1)],
        ],
    ]
    rows = [
        (
            i,
            rng.choice(["a/b=c", "", None]),
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(shapes),
        )
        for i in range(200)
    ]
    features = spark.createDataFrame(
        rows, f"id long, city string, name string, geometry {GEOMETRY_TYPE}"
    )
    path = str(tmp_path / "out")
    write_geojson(features, path, split_by=split_by, max_file_bytes=2_000)

    assert sorted(read_geojson(spark, path, dict(features.dtypes)).collect()) == rows
    decoded = geojson_features(
        decode_geojson(read_files(spark, path), ["id", "city", "name"])
    )
    assert (
        sorted(decoded.selectExpr("bigint(id)", "city", "name", "geometry").collect())
        == rows
    )
    part_files = list((tmp_path / "out").rglob("part-*"))
    assert (
        len(part_files) > 20 and max(file.stat().st_size for file in part_files) < 2_200
    )
    dir_city_pairs = {
        (file.parent, feature["properties"]["city"])
        for file in part_files
        for feature in json.loads(file.read_bytes())["features"]
    }
    assert len(dir_city_pairs) == 3 and len(dict(dir_city_pairs)) == (
        3 if split_by else 1
    )


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    records = [(text, i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, None),
        ("long" * 20_000, -1, ""),
    ]
    df = spark.createDataFrame(records, "a string, i long, b string")
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), df.schema).collect() == df.collect()
    assert (
        next((tmp_path / "out").glob("part-*"))
        .read_bytes()
        .startswith(b'a,i,b\n,0,\n"",1,""\n')
    )


def test_shapefile_holes_are_assigned_to_enclosing_shell(spark):
    land = make_square(0, 0, 10, True)
    lake = make_square(1, 1, 8)
    islet = make_square(2, 2, 6, True)
    pond = make_square(3, 3, 1)
    other_shell = make_square(20, 0, 9, True)
    touching_hole = [[20, 0], [23, 1], [21, 3], [20, 0]]
    orphan_hole = make_square(50, 50, 1)
    attributes = [{"name": " Đức 01 ", "n": 1.5}, {"n": "****"}, {}]
    contents = {
        "a.b/x.shp": raw_files.shp(
            [[pond, touching_hole, land, other_shell, islet, lake], None, [orphan_hole]]
        ),
        "a.b/x.dbf": raw_files.dbf({"NaMe": "C", "Skipped": "C", "N": "N"}, attributes),
    }
    decoded = decode_shapefiles(
        make_files_df(spark, contents),
        {"name": "string", "n": "double", "absent": "string"},
    )
    assert sorted(shapefile_records(decoded).drop("path").collect()) == [
        (
            1,
            " Đức 01",
            1.5,
            None,
            [[land, lake], [other_shell, touching_hole], [islet, pond]],
        ),
        (2, None, None, None, None),
        (3, None, None, None, [[orphan_hole]]),
    ]


def test_shapefile_requires_intact_shp_and_dbf(spark):
    shapes = raw_files.shp([[make_square(0, 0, 1, True)]] * 1_500)
    attributes = raw_files.dbf({"A": "C"}, [{}] * 1_500)
    cases = [
        (shapes, attributes, "ok"),
        (shapes, attributes[:-1], "ok"),
        (raw_files.shp([]), raw_files.dbf({"A": "C"}, []), "ok"),
        (b"", None, "empty"),
        (shapes[:50], None, "incomplete"),
        (shapes, b"", "damaged"),
        (shapes, attributes[:-2], "damaged"),
        (shapes[:-1], attributes, "damaged"),
        (shapes, raw_files.dbf({"A": "C"}, [{}] * 1_499), "damaged"),
    ]
    contents = {f"{i}.shp": shp for i, (shp, _, _) in enumerate(cases)}
    contents |= {
        f"{i}.dbf": dbf for i, (_, dbf, _) in enumerate(cases) if dbf is not None
    }
    decoded = sorted(decode_shapefiles(make_files_df(spark, contents)).collect())
    assert [row.status for row in decoded] == [status for _, _, status in cases]
    records = shapefile_records(
        decode_shapefiles(make_files_df(spark, contents), {"a": "string"})
    )
    assert dict(records.groupBy("path").count().collect()) == {
        "0.shp": 1_500,
        "1.shp": 1_500,
    }


@pytest.mark.parametrize("shared", [True, False])
def test_workbook_rows_round_trip(spark, shared):
    values = [
        (7, 7),
        (-3.0, -3),
        (2.5, None),
        ("12", None),
        (2**62 + 1, 2**62 + 1),
        (1e30, None),
    ]
    body = {
        3 * i: (EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)], *values[i % 5], values[5][0])
        for i in range(1_200)
    }
    rows = {2: ["title"], 3: ["header"], 5: [None, None]}
    rows |= {
        4 + i: [text, None, value, huge] for i, (text, value, _, huge) in body.items()
    }
    decoded = decode_workbooks(
        make_files_df(spark, {"a": raw_files.xlsx(rows, shared)})
    )
    columns = {
        "text": "string",
        "blank": "string",
        "n": "bigint",
        "huge": "bigint",
        "beyond": "bigint",
    }
    expected = [
        ("a", i, text, None, n, None, None) for i, (text, _, n, _) in body.items()
    ]
    assert sorted(extract_sheet_table(decoded, columns).collect()) == expected


def test_workbook_parses_uncommon_cell_formats(spark):
    cells = '<c t="s"><v>0</v></c><c s="1"/><c t="str"><f>A1</f><v>text</v></c><c><v>12</v></c><c t="e"><v>#N/A</v></c>'
    rich_text = "<si><r><t>Bến </t></r><r><rPr><b/></rPr><t>Nghé</t></r><rPh><t>hint</t></rPh></si>"
    workbook = raw_files.xlsx_from_xml(
        f"<row/><row/><row/><row>{cells}</row>", rich_text
    )
    table = extract_sheet_table(
        decode_workbooks(make_files_df(spark, {"a": workbook})),
        dict.fromkeys("abcde", "string"),
    )
    assert table.collect() == [("a", 0, "Bến Nghé", None, "text", "12", None)]


def test_group_headers_are_forward_filled_across_columns(spark):
    rows = {
        3: [None, "Total", "Urban", None, "Rural"],
        4: [None, None, "0-4", "5-9", "0-4"],
        6: ["A", 9, None, 0, 4, None, 1],
    }
    workbooks = make_files_df(
        spark, {"a": raw_files.xlsx(rows), "b": raw_files.xlsx({5: [1]})}
    )
    cells = extract_sheet_cells(decode_workbooks(workbooks, header_rows=2))
    assert sorted(cells.collect()) == [
        ("a", 1, 0, None, None, "A", None),
        ("a", 1, 1, "Total", None, None, 9),
        ("a", 1, 3, "Urban", "5-9", None, 0),
        ("a", 1, 4, "Rural", "0-4", None, 4),
        ("a", 1, 6, "Rural", None, None, 1),
        ("b", 0, 0, None, None, None, 1),
    ]


def test_decoders_tolerate_random_corruption(spark):
    rng = random.Random(1)

    def corrupt(content: bytes) -> bytes:
        corrupted = bytearray(content)
        for _ in range(rng.choice([1, 2, 8])):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                [0, 255, rng.randrange(256)]
            )
        return bytes(corrupted)

    originals = {
        "xlsx": raw_files.xlsx({4: ["a", 1]}),
        "shp": raw_files.shp(
            [[make_square(0, 0, 3, True), make_square(1, 1, 1)], None]
        ),
        "dbf": raw_files.dbf({"A": "N"}, [{"a": 1}, {}]),
        "geojson": raw_files.geojson(
            [{"a": "x", "geometry": [[make_square(0, 0, 3)]]}]
        ),
    }
    variants = {
        f"{i}.{extension}": corrupt(content)
        for extension, content in originals.items()
        for i in range(3_000)
    }
    files_df = make_files_df(spark, variants)
    for decoded in (
        validate_workbooks(files_df.filter("path LIKE '%.xlsx'")),
        decode_workbooks(files_df.filter("path LIKE '%.xlsx'")),
        decode_shapefiles(files_df, {"a": "double"}),
        decode_geojson(files_df.filter("path LIKE '%.geojson'"), ["A"]),
    ):
        statuses = Counter(row.status for row in decoded.collect())
        assert statuses.total() == 3_000 and set(statuses) == {"ok", "damaged"}


def test_file_scans_match_source_tables(spark, awkward_dir):
    tables = country.make_edge_case_tables()
    population = [tuple(row.values()) for row in tables["census_population"]]
    expected = [
        (f"{file}/population.xlsx", *rest)
        for file, *rest in population
        if set(rest[1:]) != {None}
    ]
    assert sorted(files.scan_excel(spark, awkward_dir).collect()) == sorted(expected)

    expected_cells = {
        (f"{row['file']}/{name}.xlsx", row["row_no"], col_no): value
        for name in ("age", "households")
        for row in tables[f"census_{name}"]
        for col_no, value in enumerate(list(row.values())[2:])
        if value is not None
    }
    actual_cells = files.scan_excel_multiheader(spark, awkward_dir).collect()
    assert {
        row[:3]: row.value if row.label is None else row.label for row in actual_cells
    } == expected_cells

    records = sorted(files.scan_shapefile(spark, awkward_dir).collect())
    source_rows = sorted(
        tables["survey_districts"] + tables["survey_wards"],
        key=lambda r: ("com_name" in r, r["fid"]),
    )
    for record, row in zip(records, source_rows, strict=True):
        rings = row["geometry"][0] if row["geometry"] else []
        assert record[2:7] == (
            row.get("com_name"),
            row["dist_name"],
            None,
            "007",
            row["pop_2019"],
        )
        assert record[7:10] == (len(rings[:1]), len(rings[1:]), 5 * len(rings))
        assert record.area_sqm == (
            pytest.approx(-sum(map(planar.signed_area, rings))) if rings else None
        )


def test_audit_quarantines_unreadable_files_and_maps_duplicates_to_first_copy(
    spark, tmp_path
):
    workbook = raw_files.xlsx({4: ["a"]})
    expected = {
        "b/x.xlsx": (workbook, "ok", "a/y.xlsx"),
        "a/y.xlsx": (workbook, "ok", None),
        "c/x.xlsx": (workbook, "ok", "a/y.xlsx"),
        "a/cut.xlsx": (workbook[:-1], "damaged", None),
        "b/cut.xlsx": (workbook[:-1], "damaged", None),
        "a/book.geojson": (workbook, "damaged", None),
        "a/x.geojson": (b"", "empty", None),
        "a/x.shp": (raw_files.shp([]), "incomplete", None),
    }
    rows = [{"path": path, "content": case[0]} for path, case in expected.items()]
    data_dir = country.write_tables(
        tmp_path / "in", {"source_files": [*rows, {"path": "b/x.dbf", "content": b""}]}
    )
    audit = files.source_file_audit(spark, data_dir, str(tmp_path / "out"))
    assert {row.path: row[1:] for row in audit.collect()} == {
        path: (path.split(".")[1], len(content), *audit_fields)
        for path, (content, *audit_fields) in expected.items()
    }
    quarantined = spark.read.parquet(
        str(tmp_path / "out" / "quarantined_files")
    ).select("path", "status")
    assert dict(quarantined.collect()) == {
        path: case[1] for path, case in expected.items() if case[1] != "ok"
    }


def test_missing_column_fails_only_jobs_that_require_it(spark, tmp_path):
    data_dir = country.write_tables(tmp_path, {})
    incomplete = country.to_arrow_table("census_population", []).drop_columns("urban")
    pq.write_table(incomplete, tmp_path / "census_population.parquet")
    with pytest.raises(MissingColumnError, match="census_population.* urban"):
        publish.ward_population(spark, data_dir)
    assert Tables(spark, data_dir).read("census_population", "total").count() == 0
