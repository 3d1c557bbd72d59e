"""Tests for ingesting files with non-default names, CRSs and encodings. All files and corruption are synthetic."""

import json

from geocensus.plans import files, intake, release
from geocensus.sources.sidecars import parse_cpg_encoding, parse_prj_epsg
from tests import country, raw_files
from tests.country import make_square

WGS84_WKT = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def make_utm_wkt(
    meridian: float, false_northing: int = 0, scale: float = 0.9996
) -> str:
    return (
        f'PROJCS["Zone 48N",{WGS84_WKT},PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",500000.0],'
        f'PARAMETER["False_Northing",{false_northing}], PARAMETER["Central_Meridian", {meridian}],'
        f'PARAMETER["Scale_Factor",{scale}],PARAMETER["Latitude_Of_Origin",0],UNIT["Meter",1.0]]'
    )


def write_source_files(directory, contents: dict[str, bytes]) -> str:
    rows = [{"path": path, "content": content} for path, content in contents.items()]
    return country.write_tables(directory, {"source_files": rows})


def shapefile(
    stem: str, rings: list | None, name: bytes = b"Ward", **sidecars: str
) -> dict[str, bytes]:
    fields = {"Com_Name": "C", "People": "N"}
    dbf = raw_files.dbf(fields, [{"com_name": "?" * len(name), "people": 7}]).replace(
        b"?" * len(name), name
    )
    sidecar_files = {
        f"{stem}.{extension}": text.encode() for extension, text in sidecars.items()
    }
    return {f"{stem}.shp": raw_files.shp([rings]), f"{stem}.dbf": dbf, **sidecar_files}


def test_parses_crs_and_encoding_from_sidecar_content():
    epsg_by_wkt = {
        WGS84_WKT: 4326,
        make_utm_wkt(105): 32648,
        make_utm_wkt(-177, 10_000_000): 32701,
        make_utm_wkt(105.75): None,
        make_utm_wkt(105, 0, 0.9999): None,
    }
    epsg_by_wkt |= {
        make_utm_wkt(105).replace("D_WGS_1984", "D_Other"): None,
        make_utm_wkt(105).replace('"Meter",1.0', '"Foot",0.3'): None,
    }
    assert {
        wkt: parse_prj_epsg(wkt.encode()) for wkt in [*epsg_by_wkt, ""]
    } == epsg_by_wkt | {"": None}
    encoding_by_cpg = {
        b" Utf-8\r\n": "utf-8",
        b"1258": "cp1258",
        b"99": None,
        b"latin": None,
        b"": None,
    }
    assert {cpg: parse_cpg_encoding(cpg) for cpg in encoding_by_cpg} == encoding_by_cpg


def test_shapefiles_are_converted_using_declared_crs_and_encoding_or_rejected(
    spark, tmp_path
):
    central_meridian_rings = [make_square(500_000, 0, 1, clockwise=True)]
    contents = {
        **shapefile("a/usual", central_meridian_rings, "Phú".encode()),
        **shapefile(
            "a/south",
            [make_square(500_000, 10_000_000, 1, True)],
            b"Ph\xfa",
            prj=make_utm_wkt(-51, 10_000_000),
            cpg="1252",
        ),
        **shapefile(
            "a b/degrees",
            [make_square(1, 2, 1, clockwise=True), make_square(5, 5, 1)],
            prj=WGS84_WKT,
        ),
        **shapefile("blank", None),
        **shapefile(
            "b/grid", central_meridian_rings, prj=make_utm_wkt(106), cpg="nonsense"
        ),
        **shapefile("b/text", central_meridian_rings, b"Ph\xfa"),
        **shapefile("b/cut", central_meridian_rings, prj=make_utm_wkt(106)),
    }
    contents["b/cut.shp"] = contents["b/cut.shp"][:-4]
    data_dir = write_source_files(tmp_path / "in", contents)
    output_dir = tmp_path / "out"
    rows = intake.convert_shapefiles(spark, data_dir, str(output_dir)).collect()
    assert {
        row.path: (*row[1:5], row.n_polygons, row.min_lon, row.min_lat) for row in rows
    } == {
        "a/usual.shp": (1, "converted", 32648, "Phú", 1, 105, 0),
        "a/south.shp": (1, "converted", 32722, "Phú", 1, -51, 0),
        "a b/degrees.shp": (1, "converted", 4326, "Ward", 2, 1, 2),
        "blank.shp": (1, "converted", 32648, "Ward", 0, None, None),
        "b/grid.shp": (None, "unknown_grid", *[None] * 5),
        "b/text.shp": (None, "bad_encoding", *[None] * 5),
    }
    part_files = list((output_dir / "converted_shapefiles").rglob("part-*"))
    assert [part_file.suffix for part_file in part_files] == [".geojson"] * 4
    assert all(
        json.loads(part_file.read_bytes())["features"][0]["properties"]["people"] == 7
        for part_file in part_files
    )
    assert (
        dict(spark.read.parquet(str(output_dir / "unconverted_files")).collect())[
            "b/cut.shp"
        ]
        == "damaged"
    )
    orphan_ring_row = (
        files.scan_shapefile(spark, data_dir).filter("path = 'a b/degrees.shp'").first()
    )
    assert (
        orphan_ring_row.n_polygons,
        orphan_ring_row.n_holes,
        orphan_ring_row.area_sqm,
    ) == (2, 0, 2)


def test_file_kind_is_inferred_from_content_unless_file_name_is_given(spark, tmp_path):
    ward = {"gid_3": None, "gid_2": "D", "name_1": "HồChíMinh", "geometry": None}
    contents = {
        "x/1.geojson": raw_files.geojson([ward]),
        "x/2.xlsx": raw_files.xlsx({3: ["label"], 4: [None] * 19 + ["band"]}),
        "x/cut.xlsx": b"PK",
        **shapefile("x/3", None),
        "notes.xlsx": raw_files.xlsx({3: ["a", "b"]}),
    }
    data_dir = write_source_files(tmp_path / "in", contents)
    output_dir = tmp_path / "out"
    rows = intake.delivery_manifest(spark, data_dir, str(output_dir)).collect()
    assert {
        row.path: (row.folder, row.kind, row.status) for row in rows if row.path
    } == {
        "x/1.geojson": ("x", "wards", "ok"),
        "x/2.xlsx": ("x", "households", "ok"),
        "x/cut.xlsx": ("x", None, "damaged"),
        "x/3.shp": ("x", "survey_wards", "ok"),
        "notes.xlsx": ("", "unknown", "ok"),
    }
    missing_kinds = ["age", "districts", "population", "survey_districts"]
    assert sorted(row[:2] for row in rows if row.status == "absent") == [
        *(
            ("", kind)
            for kind in ["age", "districts", "households", "population", "wards"]
        ),
        *(("x", kind) for kind in missing_kinds),
    ]
    assert spark.read.parquet(str(output_dir / "delivery_status")).collect() == [
        (False, missing_kinds)
    ]
    overridden_df = intake.delivery_manifest(
        spark, data_dir, str(output_dir), {"households": "notes.xlsx"}
    )
    assert overridden_df.filter("kind = 'households' AND status = 'ok'").select(
        "path"
    ).collect() == [("notes.xlsx",)]
    assert dict(spark.read.parquet(str(output_dir / "unused_files")).collect()) == {
        "x/2.xlsx": "ok",
        "x/cut.xlsx": "damaged",
    }


def test_release_is_incomplete_until_all_renamed_files_are_resolved(spark, tmp_path):
    original_files = country.to_raw_files(country.make_edge_case_tables())
    renamed_files = {
        "{}/2019 {}".format(*path.rsplit("/", 1)): content
        for path, content in original_files.items()
    }
    data_dir = write_source_files(tmp_path / "in", renamed_files)
    output_dir = str(tmp_path / "out")
    file_names = {"wards": "2019 wards.geojson", "districts": "2019 districts.geojson"}
    partial_release = release.full_release_from_files(
        spark, data_dir, output_dir, file_names
    ).collect()
    assert [row.n_rows > 0 for row in partial_release] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        not release.is_release_complete(spark, output_dir)
        and spark.read.parquet(f"{output_dir}/absent_kinds").count() == 5
    )

    intake.delivery_manifest(spark, data_dir, output_dir)
    full_release = release.full_release_from_files(
        spark, data_dir, output_dir, manifest=f"{output_dir}/manifest"
    ).collect()
    assert release.is_release_complete(spark, output_dir) and all(
        full.n_rows > partial.n_rows
        for full, partial in zip(full_release, partial_release)
    )
