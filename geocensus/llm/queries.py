"""Queries that apply the LLM data operators to stored tables and report checksums for auditing the output.

Each query takes a SparkSession and the directory containing `documents.parquet` and the other tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocensus.llm import (
    chat,
    dedup,
    jaccard,
    licenses,
    packing,
    pieces,
    quality,
    search,
    sharding,
    urls,
)
from geocensus.llm.decontamination import find_contamination
from geocensus.llm.filter_audit import audit_filters
from geocensus.llm.license_texts import BASE_PHRASES, TEMPLATES
from geocensus.llm.measures import compute_text_metrics
from geocensus.llm.text import null_to_empty

MIN_QUALITY = 0.3
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)
# The audited filters reject texts that are short, repetitive, heavily capitalized, contain markup or are duplicates.
FILTER_FAILURE_CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table at `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a position in a sequence of 2,048 byte-level tokens."""
    return packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(
            docs, _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible and return each piece with its position."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth embedding, quantized at a scale of 64."""
    vector = search.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def summarize_conversations(examples: DataFrame) -> DataFrame:
    """Summarize each conversation's turns and trained text, parsed from the `chat.build_prefix_examples` output."""
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_last"), chat.parse_turns(F.col("text"))).alias("turns"),
        F.struct("example_no", chat.extract_trained_text().alias("text")).alias(
            "reply"
        ),
        F.length("text").alias("n_chars"),
    )
    turn_lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(
            F.when(F.isnotnull("turns"), F.sha2(F.concat_ws("", turn_lines), 256))
        ).alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return aggregated.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base license phrase count and positions, all detected licenses and the top score."""
    documents, spans = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    is_base = F.col("template").isin(
        [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    )

    def concat_distinct(label: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.collect_set(label)))

    match_stats = spans.groupBy("row_key").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start_word"))).alias("last_word"),
        concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
        concat_distinct(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    report = documents.join(match_stats, "row_key", "left").drop("row_key")
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all documents into eight shards of nearly equal byte size by language, source and length."""
    dimensions = [
        F.col("lang"),
        F.col("source"),
        F.log1p(F.octet_length(null_to_empty("text"))),
    ]
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), dimensions, n_shards=8
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, returning checksums of the token ids and decoded text."""
    model = pieces.PieceModel.load(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return pieces.encode_documents(
        read_table(spark, data_dir, "documents"), model, read_back=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    return dedup.find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to similarity to URLs that match a rule."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.CompressionClassifier:
    """Fit a classifier on the stored quality labels, excluding the 20% holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .selectExpr("doc_id", "quality AS label")
        .filter(~_is_held_out())
    )
    return quality.fit_classifier(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    score = fit_quality_model(spark, data_dir).score(F.col("text")).alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.9 on three-word shingles."""
    groups = jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def summarize_runs(doc_runs: DataFrame) -> DataFrame:
    """Summarize `periodic.find_periodic_runs` per document: the most repeated run (first on ties) and two checksums."""
    most_repeated = """aggregate(runs, get(runs, 0),
                                 (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return doc_runs.withColumn("best", F.expr(most_repeated)).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(concat_ws('', {run_lines}), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes, including labeled text, per language and filter order."""
    metrics = compute_text_metrics(read_table(spark, data_dir, "documents"), "lang")
    label_conditions = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(
            F.bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        )
    )
    audit = audit_filters(
        metrics.join(labels, "doc_id", "left"),
        {
            name: F.expr(condition)
            for name, condition in FILTER_FAILURE_CONDITIONS.items()
        },
        part=null_to_empty("lang"),
        tracked={name: F.col(name) for name in label_conditions},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )
