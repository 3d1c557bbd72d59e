"""Detect benchmark text in a training corpus with suffix arrays, and remove the contaminated documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. A binary search for
each benchmark suffix finds its longest exact match in the shard, and all occurrences of a match form one range
of the array (Lee et al., "Deduplicating training data makes language models better", 2022). Documents are
never shuffled. The benchmark is broadcast in size-bounded blocks, with one corpus pass per block. Shards are
at least as large as a block, so searching a shard never costs much more than building it.

A corpus that is searched more than once can persist its arrays in a `SuffixIndex`, whose module defines the
word tokenization. Word positions are zero-based.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.llm.rows import row_key
from geocensus.llm.suffix_index import (
    ROW_KEY_TYPE,
    SHARD_BYTES,
    SortedShard,
    SuffixIndex,
    split_into_shards,
    select_keyed_texts,
    tokenize_lowercase,
)
from geocensus.llm.suffixes import common_prefix_lengths, prefix_keys
from geocensus.llm.text import null_to_empty
from geocensus.llm.words import (
    Ragged,
    interval_mask,
    group_values_by_row,
    ragged_indices,
)
from geocensus.operators.grouping import broadcast_if_small, null_safe_join
from geocensus.operators.ordering import ordered_scan
from geocensus.storage import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_ITEM_IDS_AT_ONCE = 1 << 20
_SPANS_TYPE = "array<struct<start: long, end: long>>"

SearchFn = Callable[["_Items", Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class _Items:
    """A tokenized block of benchmark items. Each word starts a suffix that runs to the end of its item."""

    def __init__(self, block: pa.Table):
        self.ids = block["item_id"].combine_chunks()
        self.words, self.vocabulary = tokenize_lowercase(block["text"].combine_chunks())
        self.item, self.word_no = ragged_indices(self.words.lengths)
        self.starts = np.arange(len(self.item)) + self.item

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the items as indices into `vocabulary`, with -1 for unknown words and after each item."""
        token_ids = (
            pc.index_in(self.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        return np.insert(token_ids[self.words.values], self.words.offsets[1:], -1)


class _ShardMatcher:
    """A shard's suffix array, with the benchmark items encoded in the shard's vocabulary."""

    def __init__(self, rows: pa.RecordBatch, items: _Items):
        self.row_keys, vocabulary, texts, self.order = SortedShard.of(rows)
        (self.symbols, self.doc_starts), self.n_words = texts, texts.lengths - 1
        self._sought = items.spelled_in(vocabulary)
        self._bits = int(self.symbols[-1] + 1).bit_length()
        self._sought_keys = prefix_keys(self._sought + 1, self._bits)
        self._keys = prefix_keys(self.symbols + 1, self._bits)[self.order]

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, "right") - 1

    def longest_matches(self, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of each benchmark suffix's longest match in this shard.

        The longest match is always adjacent to the suffix's insertion point in the suffix array.
        """
        insert_idx = self._bisect(
            starts, np.full(len(starts), len(self._sought)), past_equals=False
        )
        neighbours = (
            self.order.take(insert_idx + offset, mode="clip") for offset in (-1, 0)
        )
        return np.maximum(
            *(
                common_prefix_lengths(self._sought, starts, self.symbols, pos)
                for pos in neighbours
            )
        )

    def occurrences(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct passages and, for each input passage, its index among them.

        Each distinct passage is a row of (suffix array start, exclusive end, passage length).
        """
        ranges = np.column_stack(
            [
                *(self._bisect(starts, lengths, right) for right in (False, True)),
                lengths,
            ]
        )
        unique_ranges, inverse = np.unique(ranges, axis=0, return_inverse=True)
        return unique_ranges, inverse.ravel()

    def _bisect(
        self, starts: np.ndarray, lengths: np.ndarray, past_equals: bool
    ) -> np.ndarray:
        """Return each benchmark passage's insertion point in the suffix array. Prefix keys alone resolve most."""
        keys = self._sought_keys[starts]
        tail_mask = (1 << self._bits * (63 // self._bits - lengths).clip(min=0)) - 1
        low = self._keys.searchsorted(keys & ~tail_mask)
        high = self._keys.searchsorted(keys | tail_mask, "right")
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            query_starts = starts[active]
            shard_starts = self.order[middle]
            lcp = common_prefix_lengths(
                self._sought, query_starts, self.symbols, shard_starts
            )
            is_greater = (
                self._sought[query_starts + lcp] > self.symbols[shard_starts + lcp]
            )
            go_right = np.where(lcp >= lengths[active], past_equals, is_greater)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
            active = active[low[active] < high[active]]
        return low


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)


def _find_matching_windows(
    window_words: int, items: _Items, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    widths = np.minimum(items.words.lengths, window_words)[items.item]
    for rows in shards:
        matcher = _ShardMatcher(rows, items)
        matched = np.flatnonzero(matcher.longest_matches(items.starts) >= widths)
        # Deduplicate windows to avoid quadratic work on phrases frequent in both the corpus and the benchmark.
        windows, window_inverse = matcher.occurrences(
            items.starts[matched], widths[matched]
        )
        window_idx, offset = ragged_indices(windows[:, 1] - windows[:, 0])
        positions = matcher.order[windows[window_idx, 0] + offset]

        is_hit = interval_mask(
            positions, positions + windows[window_idx, 2], len(matcher.symbols)
        )
        span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        span_docs = matcher.documents_at(span_bounds[:, 0])
        spans = pa.StructArray.from_arrays(
            list(span_bounds.T - matcher.doc_starts[span_docs]), ["start", "end"]
        )
        spans = group_values_by_row(span_docs, len(matcher.row_keys), spans)

        pair_windows, window_items = _distinct_pairs(
            window_inverse, items.item[matched]
        )
        window_items = Ragged.of_lengths(window_items, np.bincount(pair_windows))
        doc_spans = pa.record_batch(
            {"row_key": matcher.row_keys, "n_words": matcher.n_words, "spans": spans}
        )
        yield from _attach_item_ids(
            doc_spans,
            matcher.documents_at(positions),
            window_idx,
            window_items,
            items.ids,
        )


def _attach_item_ids(
    docs: pa.RecordBatch,
    match_docs: np.ndarray,
    held: np.ndarray,
    window_items: Ragged,
    ids: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Append the `ids` of each document's matching items to `docs`, yielding batches of bounded size.

    Document `match_docs[i]` contains window `held[i]`, and `window_items` lists the items containing each window.
    Windows with the same item set are deduplicated, so an instruction that prefixes every item is expanded once
    per document.
    """
    item_set_ids = window_items.to_binary().dictionary_encode().indices.to_numpy()
    match_docs, held = _distinct_pairs(
        match_docs, np.unique(item_set_ids, return_index=True)[1][item_set_ids[held]]
    )
    n_items = window_items.lengths[held]
    batch_ids = (
        np.bincount(match_docs, n_items, docs.num_rows).cumsum() // _ITEM_IDS_AT_ONCE
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), docs.num_rows]
    ):
        in_batch = slice(*match_docs.searchsorted([start, end]))
        pair, offset = ragged_indices(n_items[in_batch])
        doc, item = _distinct_pairs(
            match_docs[in_batch][pair] - start,
            window_items.values[window_items.offsets[held[in_batch][pair]] + offset],
        )
        yield docs[start:end].append_column(
            "item_ids", group_values_by_row(doc, end - start, ids.take(item))
        )


def _find_longest_matches(
    items: _Items, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the task's best match for each suffix: the minimum by (-length, doc_id is null, doc_id, doc_word)."""
    best = np.zeros((len(items.starts), 4), np.int64)
    for rows in shards:
        matcher = _ShardMatcher(rows, items)
        ids = matcher.row_keys.field("doc_id")
        doc, word = ragged_indices(matcher.n_words + 1)
        locations = np.column_stack(
            [np.asarray(ids.is_null())[doc], ids.fill_null(0).to_numpy()[doc], word]
        )
        location_order = np.lexsort(locations.T[::-1])
        lengths = matcher.longest_matches(items.starts)
        matched = np.flatnonzero(lengths >= np.maximum(-best[:, 0], 1))
        ranges, range_inverse = matcher.occurrences(
            items.starts[matched], lengths[matched]
        )
        location_ranks = np.append(np.argsort(location_order)[matcher.order], 0)
        best_positions = location_order[
            np.minimum.reduceat(location_ranks, ranges[:, :2].ravel())[::2]
        ]
        candidates = np.column_stack(
            [-lengths[matched], locations[best_positions[range_inverse]]]
        )
        first_diff = np.arange(len(matched)), (candidates != best[matched]).argmax(
            axis=1
        )
        is_better = (candidates < best[matched])[first_diff]
        best[matched[is_better]] = candidates[is_better]
    matched = np.flatnonzero(best[:, 0])
    neg_lengths, is_null, doc_id, doc_word = best[matched].T.copy()
    yield pa.record_batch(
        {
            "item_id": items.ids.take(items.item[matched]),
            "item_word": items.word_no[matched],
            "n_words": -neg_lengths,
            "doc_id": pa.array(doc_id, mask=is_null > 0),
            "doc_word": doc_word,
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the distinct items into one or more blocks, each under `block_bytes` excluding its last item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty("text").alias("text")
    ).distinct()
    items = materialize(
        items.withColumn(
            "n_bytes", F.octet_length(F.concat_ws("", "item_id", "text")) + 8
        )
    )
    if (items.agg(F.sum("n_bytes")).first()[0] or 0) <= block_bytes:
        return [items]
    with_offsets = ordered_scan(
        items.withColumn("key", F.xxhash64("item_id", "text")),
        [],
        ["key"],
        {"before": "n_bytes"},
    )
    items = materialize(
        with_offsets.withColumn("block", F.expr(f"before DIV {block_bytes}"))
    )
    return [
        items.filter(F.col("block") == block)
        for (block,) in items.select("block").distinct().collect()
    ]


def _search_benchmark_blocks(
    docs: DataFrame | SuffixIndex,
    benchmark: DataFrame,
    search_fn: SearchFn,
    schema: str,
    shard_bytes: int,
    block_bytes: int,
) -> list[DataFrame]:
    """Run `search_fn` over the corpus and return one DataFrame per benchmark block.

    All passes but the last are materialized, so only one block is broadcast at a time.
    """
    corpus = (
        docs.shards() if isinstance(docs, SuffixIndex) else select_keyed_texts(docs)
    )

    def one_pass(block: DataFrame, is_last: bool) -> DataFrame:
        items = block.select("item_id", "text").toArrow()
        items_bc = corpus.sparkSession.sparkContext.broadcast(items)
        n_bytes = max(shard_bytes, items["text"].nbytes)
        matches = corpus.mapInArrow(
            lambda rows: search_fn(
                _Items(items_bc.value), split_into_shards(rows, n_bytes)
            ),
            schema,
        )
        if not is_last:
            matches = materialize(matches)
            items_bc.destroy()
        return matches

    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    return [
        *(one_pass(block, is_last=False) for block in earlier_blocks),
        one_pass(last_block, is_last=True),
    ]


def _merge_spans(spans: str) -> Column:
    """Merge overlapping and adjacent spans."""
    return F.expr(
        f"""aggregate(sort_array({spans}), cast(array() AS {_SPANS_TYPE}), (done, span) -> CASE
                WHEN span.start <= try_element_at(done, -1).end
                THEN array_append(slice(done, 1, size(done) - 1), named_struct(
                    'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, span.end)))
                ELSE array_append(done, span) END)"""
    )


def find_contamination(
    docs: DataFrame | SuffixIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Locate windows of `benchmark` (`item_id`, `text`) in each row of `docs`, a DataFrame or its index.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Returns `row_key`,
    `doc_id`, `n_words`, the maximal `spans` (`start`, exclusive `end`) covered by matching windows, their total
    word count `n_hit`, and the `item_ids` of those windows as sorted strings. `shard_bytes` and `block_bytes`
    affect only memory use and speed.

    Null and empty texts have no words in either input, and a text longer than a shard is indexed whole. Duplicate
    rows and rows with null ids are reported like any other. Item ids are deduplicated, and an item with a null id
    matches but is not listed. An empty benchmark matches nothing, and an empty corpus returns no rows. Other
    columns are ignored, regardless of their names.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    schema = f"row_key {ROW_KEY_TYPE}, n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    *earlier_results, matches = _search_benchmark_blocks(
        docs,
        benchmark,
        partial(_find_matching_windows, window_words),
        schema,
        shard_bytes,
        block_bytes,
    )
    if earlier_results:
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(f"more_{name}")
            for name in ("spans", "item_ids")
        )
        earlier_matches = (
            reduce(DataFrame.union, earlier_results)
            .filter("size(spans) > 0")
            .groupBy("row_key")
            .agg(*agg_exprs)
        )
        matches = null_safe_join(
            matches, earlier_matches, ["row_key"], "left"
        ).withColumns(
            {
                "spans": _merge_spans("concat(spans, coalesce(more_spans, array()))"),
                "item_ids": F.expr(
                    "concat(item_ids, coalesce(more_item_ids, array()))"
                ),
            }
        )
    return matches.selectExpr(
        "row_key",
        "row_key.doc_id",
        "n_words",
        "spans",
        "aggregate(spans, 0L, (n_hit, span) -> n_hit + span.end - span.start) AS n_hit",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index: SuffixIndex | None = None,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving duplicates and all columns regardless of name.

    `index` affects only speed. Rows missing from it, or indexed with different text, are searched directly.
    """
    corpora = (index, index.lacking(docs)) if index else (docs,)
    matches = reduce(
        DataFrame.union,
        (find_contamination(corpus, benchmark, window_words) for corpus in corpora),
    )
    contaminated_keys = matches.filter("n_hit > 0").select("row_key").distinct()
    keyed_docs = docs.select(row_key(), F.struct("*").alias("whole"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "row_key", "left_anti"
    ).select("whole.*")


def longest_matches(
    docs: DataFrame | SuffixIndex,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in any one document starting at each `item_id` (as a string) and `item_word`.

    `n_words` is the match length, and `doc_id` and `doc_word` are its location. Ties are broken by smallest
    `doc_id` (nulls last), then by smallest `doc_word`. Words absent from the corpus, null or empty texts and empty
    tables produce no rows. Items with the same id, including null, are grouped together and only their best match
    per position is kept. Other columns are ignored, regardless of their names.
    """
    schema = "item_id string, item_word long, n_words long, doc_id long, doc_word long"
    candidates = reduce(
        DataFrame.union,
        _search_benchmark_blocks(
            docs, benchmark, _find_longest_matches, schema, shard_bytes, block_bytes
        ),
    )
    best = F.expr(
        "min_by(struct(n_words, doc_id, doc_word), struct(-n_words, doc_id IS NULL, doc_id, doc_word))"
    )
    return (
        candidates.groupBy("item_id", "item_word")
        .agg(best.alias("best"))
        .select("item_id", "item_word", "best.*")
    )
