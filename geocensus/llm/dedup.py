"""Find exact duplicate documents by comparing chunk manifests: ordered lists of collision-checked chunk identifiers.

Content-defined chunking splits a shared passage into the same chunks regardless of its offset. Each task
shuffles its distinct chunks once; all later stages move only manifests.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocensus.llm.rows import select_kept_rows, row_key
from geocensus.llm.text import lower_ascii, evaluate_once, null_to_empty
from geocensus.operators.grouping import broadcast_if_small, null_safe_join
from geocensus.storage import materialize

CHUNK_BYTES = 2_048

_SENTENCE_PATTERN = r"[^\n.]++[\n.]?|[\n.]"
# Longer segments lack these delimiters (e.g. in other scripts) and are split into phrases by a sliding-window hash.
_MAX_SENTENCE_LENGTH = 1_024
_PHRASE_CHARACTERS = 64
_WINDOW_BYTES = 16


def _split_phrases(stretch: Column) -> Column:
    """Split long text at character boundaries chosen by hashing the preceding bytes, never in a run of equal bytes."""

    def split_bytes(data: Column) -> Column:
        def window_before(pos: Column) -> Column:
            return F.substring(data, pos - _WINDOW_BYTES, _WINDOW_BYTES)

        def is_boundary(pos: Column) -> Column:
            is_char_start = ~F.substring(data, pos, 1).between(b"\x80", b"\xbf")
            is_selected = F.xxhash64(window_before(pos)) % _PHRASE_CHARACTERS == 0
            return (
                is_selected
                & is_char_start
                & (window_before(pos) != window_before(pos - 1))
            )

        def split_at(boundaries: Column) -> Column:
            starts = F.array_prepend(boundaries, 1)
            ends = F.array_append(boundaries, F.length(data) + 1)
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.substring(data, start, end - start).cast("string"),
            )

        return evaluate_once(
            F.filter(F.sequence(F.lit(_WINDOW_BYTES + 2), F.length(data)), is_boundary),
            split_at,
        )

    is_long = F.octet_length(stretch) > _MAX_SENTENCE_LENGTH
    return F.when(
        is_long, evaluate_once(stretch.cast("binary"), split_bytes)
    ).otherwise(F.array(stretch))


def _split_long_sentences(sentences: Column) -> Column:
    has_long = F.exists(
        sentences, lambda sentence: F.octet_length(sentence) > _MAX_SENTENCE_LENGTH
    )
    return F.when(
        has_long, F.flatten(F.transform(sentences, _split_phrases))
    ).otherwise(sentences)


def content_defined_chunks(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Split text into chunks of about `chunk_bytes`, each ending at a sentence or phrase selected by its hash.

    Boundaries do not depend on offsets, so an edit changes only nearby chunks in any script.
    """

    def build_chunks(segments: Column) -> Column:
        def mark_boundary(segment: Column, i: Column) -> Column:
            is_selected = F.pmod(
                F.xxhash64(segment), F.lit(chunk_bytes)
            ) < F.octet_length(segment)
            return F.when(is_selected | (i + 1 == F.size(segments)), i)

        def split_at(boundaries: Column) -> Column:
            def concat_segments(last_idx: Column, i: Column) -> Column:
                indices = F.sequence(
                    F.coalesce(F.get(boundaries, i - 1) + 1, F.lit(0)), last_idx
                )
                return F.concat_ws(
                    "", F.transform(indices, lambda idx: F.get(segments, idx))
                )

            return F.transform(boundaries, concat_segments)

        return evaluate_once(
            F.filter(F.transform(segments, mark_boundary), lambda idx: idx.isNotNull()),
            split_at,
        )

    return evaluate_once(
        evaluate_once(
            F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0),
            _split_long_sentences,
        ),
        build_chunks,
    )


def build_chunk_manifests(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    chunk_bytes: int = CHUNK_BYTES,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return `row_key`, `text_sha256` and the chunk manifest (`recipe`) for each row.

    Two manifests are equal if and only if the normalized texts are. A chunk is identified by its `fingerprint`,
    which is checked for collisions by comparing chunk contents. Colliding chunks also get a variant number, so
    collisions affect performance but not correctness.
    """
    texts = docs.select(row_key(), normalize(null_to_empty("text")).alias("text"))
    chunks_expr = content_defined_chunks(F.col("text"), chunk_bytes)

    def build_shuffle_records(chunks: Column) -> Column:
        fingerprints = F.transform(chunks, lambda chunk: fingerprint(chunk)).alias(
            "fingerprints"
        )
        # Include the partition id so duplicate rows from different tasks are not grouped together.
        manifest = F.struct(
            "row_key",
            F.sha2("text", 256).alias("text_sha256"),
            fingerprints,
            F.col("task"),
        )
        return F.arrays_zip(
            F.array_prepend(chunks, None).alias("chunk"),
            F.array(manifest).alias("recipe"),
        )

    # Shuffle manifests together with chunks so that each text is read and chunked only once.
    records = texts.withColumn("task", F.spark_partition_id()).select(
        F.inline_outer(evaluate_once(chunks_expr, build_shuffle_records))
    )
    record_counts = records.toDF("chunk", "recipe").groupBy("chunk", "recipe").count()
    fingerprint_col = F.when(F.isnotnull("chunk"), fingerprint(F.col("chunk"))).alias(
        "fingerprint"
    )
    fingerprinted = materialize(
        record_counts.select(fingerprint_col, "recipe", "count")
    )
    collisions = (
        fingerprinted.filter("recipe IS NULL")
        .groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    collisions = broadcast_if_small(collisions)

    manifests = fingerprinted.filter("recipe IS NOT NULL").selectExpr(
        "recipe.*", "explode(sequence(1, count))"
    )
    if collisions.isEmpty():
        manifests = manifests.withColumn("variants", F.lit(None).cast("array<int>"))
    else:
        # An outer explode stops Spark from chunking each text again just to check that the array is non-empty.
        chunks = texts.select(
            "row_key", F.posexplode_outer(chunks_expr).alias("place", "chunk")
        )
        colliding_chunks = chunks.withColumn(
            "fingerprint", fingerprint(F.col("chunk"))
        ).join(collisions, "fingerprint")
        manifests = manifests.join(
            _resolve_fingerprint_collisions(colliding_chunks), "row_key", "left"
        )
    return manifests.select(
        "row_key", "text_sha256", F.struct("fingerprints", "variants").alias("recipe")
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks within each fingerprint, and return each document's variant numbers in text order."""
    chunks = materialize(chunks.distinct())
    variant_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    variants = (
        chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    ordered_variants = F.sort_array(F.collect_list(F.struct("place", "variant")))[
        "variant"
    ]
    return (
        chunks.join(variants, ["fingerprint", "chunk"])
        .groupBy("row_key")
        .agg(ordered_variants.alias("variants"))
    )


def find_exact_duplicates(docs: DataFrame, **manifest_options) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for each row.

    Full texts are compared after `normalize` (see `build_chunk_manifests`), treating null as empty. The largest
    id in each duplicate group is kept, with null ids sorting lowest. Identical rows are each counted and get the
    same result. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    manifests = materialize(
        build_chunk_manifests(docs, **manifest_options).withColumn(
            "doc_id", F.col("row_key.doc_id")
        )
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("row_key").alias("keeper"), F.count("*").alias("group_size")
    )
    return null_safe_join(manifests, groups, ["recipe"]).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **manifest_options) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row chosen by `find_exact_duplicates` with all its columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, **manifest_options))
