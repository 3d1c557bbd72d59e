"""Upserts into plain Parquet, for clusters without a table format that supports MERGE."""

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.sources.tables import to_ddl
from geocensus.storage import Location

RANGE_BYTES = 32 * 1024 * 1024

_PART_NAME_PATTERN = re.compile(r"(\d+)-(changes|since-(\d+)|snapshot)")
_MAX_LIVE_PARTS = 16
_HASH_BITS = 16


class KeyedTable:
    """A merge-on-read table with one current row per key, whose maintenance cost scales with the batch sizes.

    An upsert writes only its own rows, to the directory `<batch>-changes`. Readers deduplicate by key, keeping
    the row with the greatest `newest_by` values; on ties, the last write wins. When there are too many parts
    or a large one is written, the newest parts of comparable size are compacted into `<batch>-since-<first batch>`,
    or into `<batch>-snapshot` if all parts are included, so a large old part is rarely rewritten. Compacted parts
    are ordinary Parquet with one row per key, hash-partitioned on the first key column into ranges of about
    `range_bytes`, so a lookup reads only the partitions that hold its keys.

    A part is visible only after its write has committed. Concurrent writers are not supported. Nothing is
    deleted automatically; `superseded` lists the parts that are safe to remove.
    """

    def __init__(
        self,
        folder: Location,
        columns: dict[str, str],
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        range_bytes: int = RANGE_BYTES,
    ):
        self.folder = folder
        self.columns = columns
        self.keys = keys
        self.newest_by = newest_by
        self.range_bytes = range_bytes

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert new keys and replace older rows. The operation is idempotent.

        Streaming callers pass their own `batch` ID, so replaying a batch that has already
        been committed is a no-op.
        """
        parts = self._live_parts()
        last_batch_id = _parse_batch_id(parts[0]) if parts else -1
        if batch is None:
            batch = last_batch_id + 1
        if batch > last_batch_id:
            changes = get_latest_records(
                df.select(*self.columns), self.keys, self.newest_by
            )
            changes_dir = self.folder / f"{batch:012d}-changes"
            changes.withColumn("_batch", F.expr(f"{batch}L")).write.parquet(
                changes_dir.path, mode="overwrite"
            )
            if (
                len(parts) >= _MAX_LIVE_PARTS
                or changes_dir.n_bytes() > self.range_bytes
            ):
                self._merge_newest(at_least=2 if len(parts) >= _MAX_LIVE_PARTS else 1)

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were just before the batch ID `before`.

        `matching` holds some of the key columns and filters the result to their values, before any shuffle.
        """
        parts, key_ranges = self._live_parts(before), None
        if (
            matching is not None
            and self.keys[0] in matching.columns
            and any(map(_is_compacted, parts))
        ):
            finest_ranges = (
                matching.select(self._range(_HASH_BITS)).distinct().collect()
            )
            key_ranges = {
                range_id >> shift
                for (range_id,) in finest_ranges
                for shift in range(_HASH_BITS + 1)
            }
        stored_df = self._scan(parts, key_ranges)
        if matching is not None:
            stored_df = null_safe_join(
                stored_df, matching, matching.columns, "left_semi"
            )
        return (self._current(stored_df) if len(parts) > 1 else stored_df).select(
            *self.columns
        )

    def compact(self) -> DataFrame:
        """Compact the table into a single snapshot and return its current rows."""
        if (n_parts := len(self._live_parts())) > 1:
            self._merge_newest(at_least=n_parts)
        return self.read()

    def superseded(self) -> list[Location]:
        """Return the part directories that are no longer needed for new reads or for replaying the last batch."""
        if not (live_parts := self._live_parts()):
            return []
        required_parts = {
            *live_parts,
            *self._live_parts(before=_parse_batch_id(live_parts[0])),
        }
        candidates = (
            name
            for name in self.folder.names()
            if _PART_NAME_PATTERN.fullmatch(name) and name not in required_parts
        )
        return [
            self.folder / name
            for name in candidates
            if _parse_batch_id(name) <= _parse_batch_id(live_parts[0])
        ]

    def _range(self, bits: int) -> Column:
        """Return the ID of the key's hash range, out of 2 ** `bits` ranges. Halving the ID gives its parent range."""
        first_key = F.col(self.keys[0]).cast(self.columns[self.keys[0]])
        return F.shiftright(
            F.pmod(F.xxhash64(first_key), F.lit(2**_HASH_BITS)) + 2**_HASH_BITS,
            _HASH_BITS - bits,
        )

    def _merge_newest(self, at_least: int) -> None:
        parts = self._live_parts()
        sizes = [(self.folder / name).n_bytes() for name in parts]
        n_merged = next(
            (n for n in range(at_least, len(parts)) if sizes[n] > 2 * sum(sizes[:n])),
            len(parts),
        )
        suffix = (
            "snapshot"
            if n_merged == len(parts)
            else f"since-{_parse_batch_id(parts[n_merged]) + 1}"
        )
        bits = min((sum(sizes[:n_merged]) // self.range_bytes).bit_length(), _HASH_BITS)
        merged_df = self._current(self._scan(parts[:n_merged])).withColumn(
            "key_range", self._range(bits)
        )
        path = (self.folder / f"{_parse_batch_id(parts[0]):012d}-{suffix}").path
        merged_df.hint("rebalance", "key_range").write.parquet(
            path, mode="overwrite", partitionBy="key_range"
        )

    def _live_parts(self, before: int | None = None) -> list[str]:
        """Return the committed parts that have not been superseded by compaction, newest first."""
        parts = []
        upper_bound = math.inf if before is None else before
        for name in reversed(self.folder.names()):
            match = _PART_NAME_PATTERN.fullmatch(name)
            if (
                match
                and _parse_batch_id(name) < upper_bound
                and (self.folder / name).is_committed()
            ):
                parts.append(name)
                upper_bound = 0 if match[2] == "snapshot" else int(match[3] or match[1])
        return parts

    def _scan(self, parts: list[str], key_ranges: set[int] | None = None) -> DataFrame:
        spark = self.folder.spark
        columns = self.columns | {"_batch": "bigint"}
        partition_filter = (
            "true"
            if key_ranges is None
            else f"key_range IN ({', '.join(map(str, [0, *key_ranges]))})"
        )
        scans = [
            spark.read.schema(f"{to_ddl(columns)}, key_range int")
            .parquet((self.folder / name).path)
            .filter(partition_filter)
            for name in filter(_is_compacted, parts)
        ]
        if change_paths := [
            (self.folder / name).path for name in parts if not _is_compacted(name)
        ]:
            scans.append(spark.read.schema(to_ddl(columns)).parquet(*change_paths))
        if not scans:
            null_columns = (
                f"cast(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in columns.items()
            )
            return spark.range(1).selectExpr(*null_columns).limit(0)
        return reduce(DataFrame.union, (scan.select(*columns) for scan in scans))

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return get_latest_records(stored_df, self.keys, [*self.newest_by, "_batch"])


def _is_compacted(part: str) -> bool:
    return not part.endswith("changes")


def _parse_batch_id(part: str) -> int:
    return int(_PART_NAME_PATTERN.fullmatch(part)[1])
