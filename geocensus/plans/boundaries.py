"""Clean the national map and the city survey, and merge them into refined boundaries.

The builders accept `transforms` as keyword arguments. Each maps an output column to a function that
derives it from a geometry in degrees, e.g. `area_sqm=area_sqm` or `geometry=as_is`. Transforms run
before any join, so polygons are shuffled only when requested, and are not read if no transform is given.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.functions.geometry import area_sqm, extent_columns, planar_area
from geocensus.functions.projections import from_utm
from geocensus.levels import DISTRICT, WARD, AdminLevel
from geocensus.operators import cleaning
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.regions import replace_region, split_region
from geocensus.sources.geojson import read_geojson, write_geojson
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder, materialize_all

GeometryTransform = Callable[[Column], Column]


def as_is(geometry: Column) -> Column:
    """Return the geometry unchanged (the identity transform)."""
    return geometry


def _read_features(
    inputs: InputSource,
    table: str,
    columns: list[str],
    transforms: dict[str, GeometryTransform],
) -> DataFrame:
    if not transforms:
        return inputs.read(table, *columns)
    features = inputs.read(table, *columns, "geometry")
    if table.startswith("survey"):
        features = features.withColumn(
            "geometry", from_utm(inputs.rules.survey_epsg).of_geometry("geometry")
        )
    return features.select(
        *columns,
        *(
            transform(F.col("geometry")).alias(name)
            for name, transform in transforms.items()
        ),
    )


def load_national_units(
    inputs: InputSource,
    level: AdminLevel,
    *,
    drop_copies: bool = False,
    **transforms: GeometryTransform,
) -> DataFrame:
    """Load national map units with cleaned names. Wards inherit parent names from districts; orphans are dropped."""
    if level is DISTRICT:
        features = _read_features(
            inputs,
            "national_districts",
            ["gid_2", "name_1", "name_2", "type_2"],
            transforms,
        )
        units = cleaning.clean_district_names(
            features.distinct() if drop_copies else features, inputs.rules
        )
    else:
        features = _read_features(
            inputs, "national_wards", ["gid_3", "gid_2", "name_3", "type_3"], transforms
        )
        districts = load_national_units(inputs, DISTRICT, drop_copies=drop_copies)
        units = cleaning.clean_ward_names(
            features.distinct() if drop_copies else features, districts, inputs.rules
        )
    return units.select(*level.boundary_columns, *transforms)


def load_survey_records(
    inputs: InputSource,
    level: AdminLevel,
    *columns: str,
    **transforms: GeometryTransform,
) -> DataFrame:
    """Load survey records with the national map's normalized join keys and the requested `columns`."""
    label_columns = [cleaning.SURVEY_LABELS[key][0] for key in level.survey_keys]
    records = _read_features(
        inputs, f"survey_{level.name}s", [*label_columns, *columns], transforms
    )
    return cleaning.clean_survey_names(records, level, inputs.rules)


def build_refined_units(
    inputs: InputSource, level: AdminLevel, **transforms: GeometryTransform
) -> DataFrame:
    """Build the published boundaries. Units in the surveyed city get one row per survey record matching their name."""
    survey = load_survey_records(inputs, level, **transforms)
    return replace_region(
        load_national_units(inputs, level, **transforms),
        survey,
        inputs.rules.surveyed_city,
        level.survey_keys,
    )


def build_deduplicated_units(
    inputs: InputSource, level: AdminLevel, **transforms: GeometryTransform
) -> DataFrame:
    """Like `build_refined_units`, but drop duplicate source records. Without `transforms`, return one row per unit.

    Deduplication runs before the joins to avoid fan-out.
    """
    national = load_national_units(
        inputs, level, drop_copies=inputs.has_copies, **transforms
    )
    survey = load_survey_records(inputs, level, **transforms).distinct()
    return replace_region(
        national, survey, inputs.rules.surveyed_city, level.survey_keys
    )


def build_units_with_area(inputs: InputSource, level: AdminLevel) -> DataFrame:
    """Like `build_deduplicated_units`, with `area_sqm`. Both sources are materialized to avoid recomputation on reuse."""
    national, survey = materialize_all(
        load_national_units(
            inputs, level, drop_copies=inputs.has_copies, area_sqm=area_sqm
        ),
        load_survey_records(inputs, level, area_sqm=area_sqm).distinct(),
    )
    return replace_region(
        national, survey, inputs.rules.surveyed_city, level.survey_keys
    )


def build_unique_wards(
    inputs: InputSource, **transforms: GeometryTransform
) -> DataFrame:
    """Return one row per published ward, with `area_sqm`, keeping the largest survey geometry if there are several."""
    survey = load_survey_records(inputs, WARD, "fid", area_sqm=area_sqm, **transforms)
    largest_records = get_latest_records(
        survey, WARD.survey_keys, ["area_sqm", "~fid"]
    ).drop("fid")
    national = load_national_units(inputs, WARD, area_sqm=area_sqm, **transforms)
    return replace_region(
        national, largest_records, inputs.rules.surveyed_city, WARD.survey_keys
    )


def get_best_survey_records(inputs: InputSource, *columns: str) -> DataFrame:
    """Return the `fid` and `columns` of the survey record with the largest positive planar area for each ward name."""
    records = load_survey_records(
        inputs, WARD, *dict.fromkeys(["fid", "geometry", *columns])
    )
    records_with_area = records.select(
        *WARD.survey_keys, "fid", *columns, planar_area("geometry").alias("plane_sqm")
    )
    return (
        get_latest_records(records_with_area, WARD.survey_keys, ["plane_sqm", "~fid"])
        .filter("plane_sqm > 0")
        .drop("plane_sqm")
    )


def build_wards_with_fallback(inputs: InputSource) -> DataFrame:
    """Return one row per ward with `geometry`, its `source` ("survey" or "national") and the survey's `fid`.

    When the survey geometry is used, the national geometry is kept in `replaced`.
    """
    city_wards, other_wards = split_region(
        load_national_units(inputs, WARD, geometry=as_is), inputs.rules.surveyed_city
    )
    survey = get_best_survey_records(inputs, "geometry").select(
        *WARD.survey_keys,
        "fid",
        from_utm(inputs.rules.survey_epsg).of_geometry("geometry").alias("surveyed"),
    )
    merged = city_wards.join(survey, list(WARD.survey_keys), "left").unionByName(
        other_wards, allowMissingColumns=True
    )
    return merged.selectExpr(
        *WARD.boundary_columns,
        "if(fid IS NULL, 'national', 'survey') AS source",
        "fid",
        "coalesce(surveyed, geometry) AS geometry",
        "if(fid IS NULL, NULL, geometry) AS replaced",
    )


def count_swap_matches(inputs: InputSource, level: AdminLevel) -> DataFrame:
    """For each unit in the surveyed city and each survey record, count its matches on the other side of the join."""
    join_keys = level.survey_keys
    city_units, _ = split_region(
        load_national_units(inputs, level), inputs.rules.surveyed_city
    )
    combined = city_units.selectExpr(
        "'national' AS side", f"{level.id} AS unit_id", *join_keys
    ).union(
        load_survey_records(inputs, level, "fid").selectExpr(
            "'survey'", "string(fid)", *join_keys
        )
    )
    key_counts = combined.groupBy(*join_keys).agg(
        F.expr("count_if(side = 'national') AS n_national"),
        F.expr("count_if(side = 'survey') AS n_survey"),
    )
    return (
        null_safe_join(combined, key_counts.dropna(), join_keys, "left")
        .selectExpr(
            "side",
            "unit_id",
            *join_keys,
            "coalesce(if(side = 'survey', n_national, n_survey), 0) AS n_partners",
        )
        .selectExpr(
            "*",
            "CASE n_partners WHEN 0 THEN 'unmatched' WHEN 1 THEN 'single' ELSE 'multiple' END AS outcome",
        )
    )


def clean_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the national map's districts with corrected base names, canonical titles and normalized join keys."""
    return load_national_units(Tables(spark, data_dir), DISTRICT)


def clean_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the national map's wards with cleaned ward, district and city names."""
    return load_national_units(Tables(spark, data_dir), WARD)


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records of both survey layers with their join keys to the national map and their extents in degrees."""
    tables = Tables(spark, data_dir)
    districts, wards = (
        load_survey_records(tables, level, "fid", geometry=as_is).withColumn(
            "layer", F.lit(level.name)
        )
        for level in (DISTRICT, WARD)
    )
    records = wards.unionByName(districts, allowMissingColumns=True)
    return records.select(
        "layer", "fid", *WARD.survey_keys, *extent_columns("geometry")
    )


def survey_swap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join matches of each surveyed ward and each survey record.

    Swapping in the survey geometries drops wards with no match and duplicates wards with several.
    """
    return count_swap_matches(Tables(spark, data_dir), WARD)


def ward_boundaries_with_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one GeoJSON feature per ward, falling back to the national polygon where the survey has none."""
    path = (
        OutputFolder.for_input(spark, data_dir, out_dir, "fallback")
        .claim("ward_boundaries_with_fallback")
        .path
    )
    wards = build_wards_with_fallback(Tables(spark, data_dir)).withColumn(
        "area_sqm", area_sqm("geometry")
    )
    write_geojson(wards.drop("replaced"), path, mode="overwrite")
    summary = wards.select("ward_id", "dist_id", "city", "source", "fid", "area_sqm")
    return read_geojson(spark, path, dict(summary.dtypes))
