"""Build a sequence packing plan from raw documents: quality filter, exact and near deduplication, then packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.llm import dedup, jaccard, queries
from geocensus.storage import OutputFolder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the documents and labels in `sf_dir`.

    Rows are scored on their text only, and all columns are preserved. Null and empty texts are scored
    with the fraction of positive labels, so they are retained if most labels are positive.
    """
    return docs.filter(
        queries.fit_quality_model(spark, sf_dir).score(F.col("text"))
        >= queries.MIN_QUALITY
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id and all its columns.

    Null text is treated as empty, null ids sort first, and identical rows are reduced to one.
    """
    return dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping each cluster's smallest id.

    All columns are preserved. Texts without words are always retained, null ids sort last, and
    identical rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, including duplicates. Null and empty texts yield only an EOS token."""
    return queries.build_packing_plan(docs)


# Every stage reads untruncated texts and returns an empty result for empty input.
STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Tables are written to `out_dir`, or to a new directory under `spark.checkpoint.dir` if it is not set.
    """
    output_folder = OutputFolder.for_state(spark, out_dir, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.write_table(stage(spark, docs, sf_dir), name)
    return docs
