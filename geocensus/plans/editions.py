"""Compare two editions of the ward map by spatial overlap, and reallocate census counts to the later edition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.names import fold, strip_qualifier
from geocensus.operators.cleaning import split_titles
from geocensus.operators.grouping import null_safe_join
from geocensus.operators.overlay import (
    intersect_footprints,
    compute_footprint,
    with_footprint,
)
from geocensus.operators.spatial_join import bbox_overlap_join
from geocensus.plans.atlas import build_atlas
from geocensus.plans.census import COUNT_COLUMNS
from geocensus.plans.shapes import load_national_shapes
from geocensus.sources.tables import Tables
from geocensus.storage import OutputFolder, materialize, materialize_all

# Overlap thresholds: the share of the smaller ward to exceed for a link, and of the larger to reach for the same shape.
MIN_LINK_SHARE = 0.5
SAME_SHAPE_SHARE = 0.99


def _compute_overlaps(
    old_wards: DataFrame, old_id_column: str, new_wards: DataFrame, new_id_column: str
) -> DataFrame:
    return materialize(
        intersect_footprints(
            bbox_overlap_join(old_wards, old_id_column, new_wards, new_id_column),
            old_wards,
            new_wards,
        )
    )


def boundary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the wards of both map editions by overlap area, and classify each change.

    A link is a split if its old ward has several links, or otherwise a merge if its new ward does. Other
    links are redrawn, renamed or unchanged. An unlinked ward was removed or added, or has no shape.
    """
    tables = Tables(spark, data_dir)

    def prepare_wards(wards: DataFrame, name_column: str) -> DataFrame:
        with_base_name = split_titles(
            wards, tables.rules, {name_column: strip_qualifier("name_3")}, {}
        )
        return with_footprint(with_base_name.withColumn(name_column, fold(name_column)))

    old_wards = tables.read(
        "national_wards", "gid_3", "name_3", "geometry"
    ).withColumnRenamed("gid_3", "old_id")
    new_wards = tables.read(
        "later_wards", "fid", "issued_at", "name_3", "geometry"
    ).withColumnRenamed("fid", "new_fid")
    old_wards, new_wards = materialize_all(
        prepare_wards(old_wards, "old_name"), prepare_wards(new_wards, "new_name")
    )
    links = _compute_overlaps(old_wards, "old_id", new_wards, "new_fid").filter(
        f"common_sqm > {MIN_LINK_SHARE} * least(left_sqm, right_sqm)"
    )
    links_with_counts = links
    for id_column, count_column in (
        ("old_id", "n_successors"),
        ("new_fid", "n_predecessors"),
    ):
        links_with_counts = null_safe_join(
            links_with_counts,
            links.groupBy(id_column).agg(F.count("*").alias(count_column)),
            [id_column],
        )

    old_wards = old_wards.selectExpr("old_id", "old_name", "land_sqm AS old_sqm")
    new_wards = new_wards.selectExpr(
        "new_fid", "new_name", "issued_at", "land_sqm AS new_sqm"
    )
    rows = links_with_counts.join(old_wards, "old_id").join(new_wards, "new_fid")
    for wards, id_column in ((old_wards, "old_id"), (new_wards, "new_fid")):
        rows = rows.unionByName(
            wards.join(links, id_column, "left_anti"), allowMissingColumns=True
        )
    change_sql = f"""CASE WHEN new_fid IS NULL THEN if(old_sqm > 0, 'removed', 'no_shape')
                      WHEN old_id IS NULL THEN if(new_sqm > 0, 'added', 'no_shape')
                      WHEN n_successors > 1 THEN 'split'
                      WHEN n_predecessors > 1 THEN 'merged'
                      WHEN common_sqm < {SAME_SHAPE_SHARE} * greatest(old_sqm, new_sqm) THEN 'redrawn'
                      WHEN old_name <=> new_name THEN 'unchanged'
                      ELSE 'renamed' END AS change"""
    return rows.selectExpr("old_id", "new_fid", "issued_at", change_sql, "common_sqm")


def rebase_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reallocate ward populations to the later wards by areal interpolation, and write the crosswalk and the new map.

    Where later wards overlap, weights are scaled down to avoid double counting. `known_share` is the fraction
    of a later ward that the census covers, and the row with a null `fid` holds the unallocated population.
    """
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "rebase_population")
    ward_counts = (
        build_atlas(tables)
        .filter("total IS NOT NULL")
        .select("ward_id", *COUNT_COLUMNS)
    )
    source_wards, target_wards = materialize_all(
        ward_counts.join(
            with_footprint(load_national_shapes(tables).toDF("ward_id", "geometry")),
            "ward_id",
        ),
        with_footprint(tables.read("later_wards", "fid", "geometry")),
    )
    overlaps = _compute_overlaps(source_wards, "ward_id", target_wards, "fid")
    covered_areas = overlaps.groupBy("ward_id").agg(
        F.sum("common_sqm").alias("covered_sqm")
    )
    weights = null_safe_join(overlaps, covered_areas, ["ward_id"]).selectExpr(
        "ward_id",
        "fid",
        "common_sqm / greatest(left_sqm, covered_sqm) AS weight",
        "common_sqm",
    )
    crosswalk = outputs.write_table(weights, "ward_crosswalk")

    weighted_sums = [
        F.expr(f"sum({name} * weight) AS {name}") for name in COUNT_COLUMNS
    ]
    allocated = (
        crosswalk.join(source_wards, "ward_id")
        .groupBy("fid")
        .agg(*weighted_sums, F.sum("common_sqm").alias("known_sqm"))
    )
    ratios = {
        "known_share": "try_divide(known_sqm, land_sqm)",
        "density": "try_divide(total, land_sqm) * 1e6",
    }
    # Recomputing the areas is cheaper than keeping the published geometries materialized until this point.
    published = tables.read("later_wards").withColumn(
        "land_sqm", compute_footprint("geometry")["land_sqm"]
    )
    wards = published.join(allocated, "fid", "left").fillna(
        0.0, [*COUNT_COLUMNS, "known_sqm"]
    )
    wards = wards.withColumns(
        {name: F.expr(ratio) for name, ratio in ratios.items()}
    ).drop("known_sqm")
    rebased = outputs.write_table(wards, "rebased_wards").select(
        "fid", *COUNT_COLUMNS, *ratios
    )

    uncovered_share_sql = (
        "1D - least(zeroifnull(try_divide(covered_sqm, land_sqm)), 1D)"
    )
    unallocated_sums = [
        f"zeroifnull(sum({name} * ({uncovered_share_sql}))) AS {name}"
        for name in COUNT_COLUMNS
    ]
    return rebased.unionByName(
        source_wards.join(covered_areas, "ward_id", "left").selectExpr(
            *unallocated_sums
        ),
        allowMissingColumns=True,
    )
