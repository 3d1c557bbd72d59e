"""Cluster wards into market segments."""

from pyspark.sql import DataFrame, SparkSession

from geocensus.operators import clustering
from geocensus.operators.pivots import ROW_KEY
from geocensus.plans.census import SIZE_GROUPS, load_households_by_size
from geocensus.sources.tables import Tables
from geocensus.storage import OutputFolder, materialize

N_SEGMENTS = 4


def household_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster wards into four segments by household size distribution using k-means, and write the cluster centres.

    Segments are numbered in ascending order of their share of large households.
    """
    feature_cols = [f"{name}_share" for name in SIZE_GROUPS]
    features_df = materialize(
        load_households_by_size(Tables(spark, data_dir))
        .filter(f"households > 0 AND least({', '.join(SIZE_GROUPS)}) >= 0")
        .selectExpr(
            *ROW_KEY,
            "households",
            *(f"{name} / households AS {name}_share" for name in SIZE_GROUPS),
        )
    )
    seeds, centres = clustering.k_means(
        features_df, feature_cols, N_SEGMENTS, tolerance=0.002
    )
    ranked_clusters = sorted(
        range(len(centres)), key=lambda cluster: centres[cluster][::-1].tolist()
    )
    centres_df = spark.createDataFrame(
        [
            (segment, *centres[cluster].tolist())
            for segment, cluster in enumerate(ranked_clusters, start=1)
        ],
        ", ".join(["segment int", *(f"{name} double" for name in feature_cols)]),
    )
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "household_segments")
    outputs.write_table(centres_df.repartition(1), "household_segment_centres")
    if not ranked_clusters:
        return features_df.selectExpr(
            *ROW_KEY, "households", "int(NULL) AS segment", "double(NULL) AS distance"
        )
    distances_sql = ", ".join(
        clustering.euclidean_distance_sql(feature_cols, centre) for centre in centres
    )
    segments_sql = ", ".join(
        str(ranked_clusters.index(cluster) + 1) for cluster in range(len(centres))
    )
    return clustering.with_nearest_centre(features_df, feature_cols, seeds).selectExpr(
        *ROW_KEY,
        "households",
        f"array({segments_sql})[cluster] AS segment",
        f"array({distances_sql})[cluster] AS distance",
    )
