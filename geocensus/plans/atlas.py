"""Build the ward atlas (one row per ward, with no double-counted population) and the analyses based on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocensus.functions.counts import (
    AGE_BANDS,
    SETTLEMENT_TYPES,
    YOUNG_AGE_BANDS,
    sum_counts,
    sum_valid_counts,
    age_columns,
    positive_finite_or_null,
    density_per_km2,
)
from geocensus.levels import DISTRICT, WARD
from geocensus.operators import graphs, linkage
from geocensus.operators.cleaning import with_normalized_keys
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.ordering import ordered_scan
from geocensus.operators.pivots import ROW_KEY
from geocensus.operators.topology import shared_borders, spanning_links
from geocensus.plans.boundaries import (
    GeometryTransform,
    as_is,
    get_best_survey_records,
    build_deduplicated_units,
    build_unique_wards,
)
from geocensus.plans.census import (
    COUNT_COLUMNS,
    PLACE_KEY,
    normalize_report,
    get_latest_places,
)
from geocensus.plans.shapes import load_national_shapes
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder, materialize

ATLAS_COLUMNS = (
    "ward_id",
    "dist_id",
    "city",
    "area_sqm",
    "n_places",
    *COUNT_COLUMNS,
    "density",
)
N_DENSITY_CLASSES = 5
N_DENSEST = 10
LEGEND_PERCENTILES = (10, 25, 50, 75, 90, 99)
URBAN_DENSITY = 1_500


def assign_to_wards(places: DataFrame, wards: DataFrame) -> DataFrame:
    """Add the best-matching `ward_id` to each place and drop unmatched rows. `places` must be unique on `PLACE_KEY`."""
    matched = linkage.find_best_match(
        with_normalized_keys(places, PLACE_KEY), wards, WARD, places.columns
    )
    return matched.filter("ward_id IS NOT NULL").select("ward_id", *places.columns)


def with_place_totals(wards: DataFrame, assigned_places: DataFrame) -> DataFrame:
    """Add `n_places` and the summed counts of each ward's assigned places. Counts are null for wards with no places."""
    count_aggs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    ward_totals = assigned_places.groupBy("ward_id").agg(
        F.count("*").alias("n_places"), *count_aggs
    )
    return wards.join(ward_totals, "ward_id", "left").fillna({"n_places": 0})


def _with_population(
    wards: DataFrame, inputs: InputSource, candidate_wards: DataFrame
) -> DataFrame:
    return with_place_totals(
        wards,
        assign_to_wards(get_latest_places(inputs).drop(*ROW_KEY), candidate_wards),
    )


def build_atlas(inputs: InputSource, **transforms: GeometryTransform) -> DataFrame:
    """Return one row per mapped ward, with its names, the `ATLAS_COLUMNS` and any columns derived by `transforms`."""
    wards = _with_population(
        build_unique_wards(inputs, **transforms),
        inputs,
        build_deduplicated_units(inputs, WARD),
    )
    return wards.withColumn("density", density_per_km2("total"))


def _get_wards_with_density(tables: Tables, *columns: str) -> DataFrame:
    return build_atlas(tables).filter("density IS NOT NULL").select(*columns)


def _get_district_age_totals(
    tables: Tables, count_columns: Sequence[str], **metrics: Column
) -> DataFrame:
    """Return the `metrics` for each `dist_id`, computed from the latest age row that matches only that district."""
    age_rows = normalize_report(tables, "census_age", count_columns).withColumns(
        metrics
    )
    matched = linkage.find_best_match(
        age_rows,
        build_deduplicated_units(tables, DISTRICT),
        DISTRICT,
        [*ROW_KEY, *metrics],
    )
    return get_latest_records(
        matched.filter("n_candidates = 1"), ["dist_id"], ROW_KEY
    ).select("dist_id", *metrics)


def ward_atlas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one record per ward with its geometry, population and density, without double counting."""
    atlas = build_atlas(Tables(spark, data_dir), geometry=as_is).select(
        *ATLAS_COLUMNS, "geometry"
    )
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "ward_atlas")
    return outputs.write_table(atlas, "ward_atlas").drop("geometry")


def density_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin wards into density quintiles, with each class's range for the map legend."""
    return with_density_class(
        materialize(build_atlas(Tables(spark, data_dir)).select("ward_id", "density"))
    )


def with_density_class(wards: DataFrame) -> DataFrame:
    """Add the 1-based `density_class` and its `class_min` and `class_max`. `wards` should be materialized."""
    wards_with_density = wards.filter("density IS NOT NULL")
    legend = (
        ordered_scan(
            wards_with_density.groupBy("density").count(),
            [],
            ["density"],
            {"n_below": "count"},
        )
        .withColumn("n_wards", wards_with_density.selectExpr("count(*)").scalar())
        .groupBy(
            F.expr(
                f"int(1 + {N_DENSITY_CLASSES} * n_below DIV n_wards) AS density_class"
            )
        )
        .agg(F.min("density").alias("class_min"), F.max("density").alias("class_max"))
        .selectExpr("collect_list(struct(*))")
    )
    matching_class_sql = "filter(legend, entry -> density >= entry.class_min AND density <= entry.class_max)"
    return wards.withColumn("legend", legend.scalar()).selectExpr(
        *wards.columns, f"inline_outer({matching_class_sql})"
    )


def densest_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most densely populated wards of each city."""
    # Spark applies the top-ten limit within each task before the shuffle.
    position = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("density"), "ward_id")
    )
    columns = ["ward_id", "total", "area_sqm", "density"]
    ranked = _get_wards_with_density(Tables(spark, data_dir), "city", *columns).select(
        "city", position.alias("position"), *columns
    )
    return ranked.filter(f"position <= {N_DENSEST}")


def city_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's overall density with its population-weighted density.

    `half_area_share` is the smallest fraction of the city's area that contains half of its population.
    """
    wards = materialize(
        _get_wards_with_density(
            Tables(spark, data_dir), "city", "ward_id", "total", "area_sqm", "density"
        )
    )
    running_totals = ordered_scan(
        wards, ["city"], ["density", "ward_id"], {"in_sparser_wards": "total"}
    )
    half_totals = wards.groupBy("city").agg(F.expr("sum(total) / 2D AS half"))
    denser_half_share_sql = (
        "least(greatest(try_divide(in_sparser_wards + total - half, total), 0D), 1D)"
    )
    return (
        null_safe_join(running_totals, half_totals, ["city"])
        .groupBy("city")
        .agg(
            F.count("*").alias("n_wards"),
            F.sum("total").alias("total"),
            F.sum("area_sqm").alias("area_sqm"),
            F.expr("sum(total * density) AS weighted"),
            F.expr(f"sum(area_sqm * {denser_half_share_sql}) AS half_sqm"),
        )
        .withColumn("density", density_per_km2("total"))
        .selectExpr(
            "city",
            "n_wards",
            "total",
            "area_sqm",
            "density",
            "if(total > 0, greatest(weighted / total, density), NULL) AS lived_density",
            "if(total > 0, half_sqm / area_sqm, NULL) AS half_area_share",
        )
    )


def density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ward density for each city and the country, using mergeable sketches."""
    return (
        _get_wards_with_density(Tables(spark, data_dir), "city", "density")
        .rollup("city")
        .agg(
            F.expr("if(grouping(city) = 0, 'city', 'country') AS level"),
            F.count("*").alias("n_wards"),
            F.percentile_approx(
                "density", [percent / 100 for percent in LEGEND_PERCENTILES]
            ).alias("densities"),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{LEGEND_PERCENTILES}, densities)) AS (percent, density)",
        )
        .select("level", "city", "percent", "n_wards", "density")
    )


def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join population, young population and household totals from the three reports for each map district."""
    tables = Tables(spark, data_dir)
    wards = materialize(build_deduplicated_units(tables, WARD))
    place_households = get_latest_places(
        tables, "census_households", ["total", "urban_total", "rural_total"]
    )
    assigned_households = assign_to_wards(
        place_households.select(*PLACE_KEY, "total"), wards
    )
    ward_households = assigned_households.groupBy("ward_id").agg(
        F.sum("total").alias("households")
    )
    district_totals = (
        _with_population(wards, tables, wards)
        .join(ward_households, "ward_id", "left")
        .groupBy("dist_id")
        .agg(
            F.count("*").alias("n_wards"),
            F.sum("total").alias("total"),
            F.sum("households").alias("households"),
        )
    )
    young_columns = age_columns(SETTLEMENT_TYPES, YOUNG_AGE_BANDS)
    return (
        tables.read("national_districts", "gid_2")
        .toDF("dist_id")
        .join(district_totals, "dist_id", "left")
        .join(
            _get_district_age_totals(
                tables, young_columns, total_15_34=sum_counts(young_columns)
            ),
            "dist_id",
            "left",
        )
        .selectExpr(
            "dist_id",
            "coalesce(n_wards, 0) AS n_wards",
            "total",
            "total_15_34",
            "households",
            "try_divide(total_15_34, total) AS young_share",
            "try_divide(total, households) AS persons_per_household",
        )
    )


def ward_young_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ward's population aged 15 to 34 by applying its district's urban and rural shares to its counts."""
    tables = Tables(spark, data_dir)
    wards = with_young_population(build_atlas(tables), tables)
    return wards.select(
        "ward_id",
        "dist_id",
        "total",
        "young",
        density_per_km2("young").alias("young_density"),
    )


def with_young_population(wards: DataFrame, tables: Tables) -> DataFrame:
    """Add the estimated `young` population to atlas wards, or null if no age row matches only their district."""
    young_shares = {
        f"{settlement}_share": F.try_divide(
            sum_valid_counts(age_columns([settlement], YOUNG_AGE_BANDS)),
            sum_valid_counts(age_columns([settlement], AGE_BANDS)),
        )
        for settlement in SETTLEMENT_TYPES
    }
    young_sql = "urban * coalesce(urban_share, rural_share) + rural * coalesce(rural_share, urban_share)"
    district_shares = _get_district_age_totals(
        tables, age_columns(SETTLEMENT_TYPES), **young_shares
    )
    return (
        wards.join(district_shares, "dist_id", "left")
        .withColumn("young", F.expr(young_sql))
        .drop(*young_shares)
    )


def census_vs_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each surveyed ward's census population with the survey's figures for 2019 and 2009."""
    tables = Tables(spark, data_dir)
    wards = build_deduplicated_units(tables, WARD)
    return (
        _with_population(
            wards.filter(F.col("city") == tables.rules.surveyed_city), tables, wards
        )
        .join(
            get_best_survey_records(tables, "pop_2009", "pop_2019"),
            list(WARD.survey_keys),
        )
        .select(
            "ward_id",
            "fid",
            "total",
            "pop_2009",
            "pop_2019",
            F.try_divide("total", positive_finite_or_null("pop_2019")).alias(
                "census_ratio"
            ),
            F.try_divide("total", positive_finite_or_null("pop_2009")).alias(
                "growth_ratio"
            ),
        )
    )


def urban_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent wards with at least 1,500 people per square kilometre, across district and city borders."""
    tables = Tables(spark, data_dir)
    dense_wards = materialize(
        build_atlas(tables)
        .filter(f"density >= {URBAN_DENSITY}")
        .select("ward_id", "total")
    )
    shapes = (
        load_national_shapes(tables)
        .withColumnRenamed("gid_3", "ward_id")
        .join(dense_wards, "ward_id", "left_semi")
    )
    components = graphs.connected_components(spanning_links(shapes, "ward_id")).toDF(
        "ward_id", "label"
    )
    members = dense_wards.join(components, "ward_id", "left").withColumn(
        "label", F.coalesce("label", "ward_id")
    )
    clusters = members.groupBy("label").agg(
        F.min("ward_id").alias("cluster_id"),
        F.count("*").alias("cluster_wards"),
        F.sum("total").alias("cluster_total"),
    )
    return null_safe_join(members, clusters, ["label"]).drop("label", "total")


def fill_density_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ward densities with the mean of neighbouring wards, iterating inwards from each gap's edge."""
    tables = Tables(spark, data_dir)
    wards = materialize(
        build_atlas(tables).selectExpr("ward_id AS node", "density AS value")
    )
    shapes = load_national_shapes(tables).withColumnRenamed("gid_3", "node")
    gap_shapes = shapes.join(wards.filter("value IS NULL"), "node", "left_semi")
    imputed = graphs.fill_from_neighbours(
        wards, shared_borders(shapes, "node", around=gap_shapes)
    )
    return imputed.toDF("ward_id", "hops", "density")
