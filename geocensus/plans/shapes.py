"""Reproject, measure, validate, repair and compare the national and survey polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions import geometry
from geocensus.functions.formulas import expand_struct
from geocensus.functions.projections import FROM_EQUAL_AREA, TO_EQUAL_AREA, from_utm
from geocensus.operators import topology
from geocensus.operators.overlay import intersect_geometries
from geocensus.operators.spatial_join import bbox_overlap_join
from geocensus.operators.validity import find_defects
from geocensus.sources.tables import Tables
from geocensus.storage import OutputFolder, materialize

VERTEX_KEY = ("polygon_no", "ring_no", "vertex_no")


def load_national_shapes(tables: Tables) -> DataFrame:
    """Load the `gid_3` and `geometry` of every ward in the national map."""
    return tables.read("national_wards", "gid_3", "geometry")


def with_centroid_in_degrees(df: DataFrame) -> DataFrame:
    """Replace the `centroid` column produced by `equal_area_centroid` with `lon` and `lat` in degrees."""
    projected_df = df.select("*", expand_struct("centroid").alias("lon", "lat")).drop(
        "centroid"
    )
    return FROM_EQUAL_AREA.of_points(projected_df, ("lon", "lat"), ("lon", "lat"))


def utm_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every vertex of the surveyed wards from UTM to WGS84 longitude and latitude."""
    tables = Tables(spark, data_dir)
    vertices_df = topology.vertices(
        tables.read("survey_wards", "fid", "geometry"), "fid"
    )
    wgs84_df = from_utm(tables.rules.survey_epsg).of_points(
        vertices_df, ("x", "y"), ("lon", "lat")
    )
    return wgs84_df.select("fid", *VERTEX_KEY, "lon", "lat")


def equal_area_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every district vertex to equal-area metres and back to degrees, returning both coordinate pairs."""
    vertices_df = topology.vertices(
        Tables(spark, data_dir).read("national_districts", "gid_2", "geometry"), "gid_2"
    )
    projected_df = TO_EQUAL_AREA.of_points(vertices_df, ("x", "y"), ("x", "y"))
    return FROM_EQUAL_AREA.of_points(projected_df, ("x", "y"), ("lon", "lat"))


def measure_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each national ward in square metres."""
    return load_national_shapes(Tables(spark, data_dir)).select(
        "gid_3", geometry.area_sqm("geometry").alias("area_sqm")
    )


def polygon_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each surveyed ward's area and perimeter in the survey CRS, and compare the area with `shape_area`."""
    return (
        Tables(spark, data_dir)
        .read("survey_wards", "fid", "shape_area", "geometry")
        .withColumns(
            {
                "area_sqm": geometry.planar_area("geometry"),
                "perimeter_m": geometry.perimeter("geometry"),
            }
        )
        .selectExpr(
            "fid",
            "area_sqm",
            "perimeter_m",
            "if(nanvl(shape_area, 0D) > 0, area_sqm / shape_area, NULL) AS area_ratio",
        )
    )


def ward_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each national ward's centroid, for label placement and distance calculations."""
    wards_df = load_national_shapes(Tables(spark, data_dir))
    return with_centroid_in_degrees(
        wards_df.select(
            "gid_3", geometry.equal_area_centroid("geometry").alias("centroid")
        )
    )


def geometry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the geometry defects of each national ward, with the number of affected rings."""
    return find_defects(load_national_shapes(Tables(spark, data_dir)), "gid_3")


def repair_rings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the national wards with cleaned, closed and oriented rings, and return the written vertices."""
    repaired_df = (
        Tables(spark, data_dir)
        .read("national_wards")
        .withColumn("geometry", geometry.repair("geometry"))
    )
    written_df = OutputFolder.for_input(
        spark, data_dir, out_dir, "repair_rings"
    ).write_table(repaired_df, "repaired_wards")
    return topology.vertices(written_df, "gid_3").withColumnsRenamed(
        {"x": "lon", "y": "lat"}
    )


def ward_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of national wards that share an edge, with the length of their shared border."""
    borders_df = topology.shared_borders(
        load_national_shapes(Tables(spark, data_dir)), "gid_3"
    )
    return borders_df.withColumnsRenamed({"id_a": "gid_a", "id_b": "gid_b"})


def dissolve_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve wards into city outlines, write them as closed rings, and return each outline's length and area."""
    wards_df = (
        Tables(spark, data_dir)
        .read("national_wards", "gid_1", "geometry")
        .filter("gid_1 IS NOT NULL")
    )
    outlines_df = topology.assemble_rings(
        topology.odd_edges(topology.edges(wards_df, "gid_1")), "gid_1"
    )
    written_df = OutputFolder.for_input(
        spark, data_dir, out_dir, "dissolve_cities"
    ).write_table(outlines_df, "city_outlines")
    edge_lengths_df = topology.edges(
        written_df.selectExpr("gid_1", "array(array(ring)) AS geometry"), "gid_1"
    ).select("gid_1", topology.edge_length_m().alias("edge_m"))
    return (
        wards_df.select(
            "gid_1",
            F.lit(True).alias("is_ward"),
            geometry.area_sqm("geometry").alias("ward_sqm"),
        )
        .unionByName(edge_lengths_df, allowMissingColumns=True)
        .groupBy("gid_1")
        .agg(
            F.count("is_ward").alias("n_wards"),
            F.count("edge_m").alias("n_edges"),
            F.expr("coalesce(sum(edge_m), 0D) AS outline_m"),
            F.sum("ward_sqm").alias("area_sqm"),
        )
    )


def district_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each district's area with its wards' total, also exposing orphaned wards and districts without wards."""
    tables = Tables(spark, data_dir)
    districts_df, wards_df = (
        tables.read(table_name, "gid_2", "geometry")
        .filter("gid_2 IS NOT NULL")
        .select(
            "gid_2",
            F.lit(is_ward).alias("is_ward"),
            geometry.area_sqm("geometry").alias("sqm"),
        )
        for table_name, is_ward in (
            ("national_districts", False),
            ("national_wards", True),
        )
    )
    return (
        districts_df.union(wards_df)
        .groupBy("gid_2")
        .agg(
            F.expr("any(NOT is_ward) AS known_district"),
            F.expr("sum(sqm) FILTER (WHERE NOT is_ward) AS district_sqm"),
            F.expr("count_if(is_ward) AS n_wards"),
            F.expr("sum(sqm) FILTER (WHERE is_ward) AS wards_sqm"),
        )
        .selectExpr("*", "try_divide(wards_sqm, district_sqm) AS coverage")
    )


def survey_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each overlapping national ward and survey record, compute the intersection as a fraction of each one's area."""
    tables = Tables(spark, data_dir)
    national_df = load_national_shapes(tables)
    wgs84_geometry = from_utm(tables.rules.survey_epsg).of_geometry("geometry")
    survey_df = materialize(
        tables.read("survey_wards", "fid", "geometry").withColumn(
            "geometry", wgs84_geometry
        )
    )
    candidate_pairs_df = materialize(
        bbox_overlap_join(national_df, "gid_3", survey_df, "fid")
    )
    return intersect_geometries(candidate_pairs_df, national_df, survey_df).selectExpr(
        "gid_3",
        "fid",
        "least(common_sqm / left_sqm, 1D) AS national_share",
        "least(common_sqm / right_sqm, 1D) AS survey_share",
    )
