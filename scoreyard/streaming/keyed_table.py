"""A Parquet table with one current row per key, which can be queried while a stream updates it."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, desc, lit, octet_length, row_number
from pyspark.sql.types import StructType

from scoreyard.operators.joins import fits_broadcast
from scoreyard.storage import files
from scoreyard.storage.tables import write_new_version
from scoreyard.storage.versions import get_latest_version

_MANIFEST_FILE = "_manifest.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when an upsert can't commit because another job modified the table."""


class _Manifest(NamedTuple):
    """A table snapshot listing the active version directories and their sizes, oldest first."""

    part_bytes: dict[str, int]
    n_upserts: int
    schema: dict


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `precedence` values per `key`.

    Ties go to the latest upsert. Upserts are idempotent and each appends a part, so their cost
    scales with the change rather than the table. Reads deduplicate by key. When there are more than
    `max_parts` parts, the smaller ones are compacted into one. Replaced parts are retained for
    active readers; those written by this instance are deleted after being unused for `retention`.

    A write is committed once its manifest lists the parts, so upserts are atomic for readers.
    Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    max_parts: int = 32
    retention: timedelta = timedelta(days=7)
    _own_parts: dict[str, str] = field(default_factory=dict, init=False, repr=False)
    _unused: deque[tuple[float, str]] = field(
        default_factory=deque, init=False, repr=False
    )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows with distinct keys. Existing rows with higher precedence are kept."""
        old_manifest = self._manifest()
        n_upserts = old_manifest.n_upserts + 1
        versioned_df = df.withColumn("_upsert_no", lit(n_upserts).cast("bigint"))
        new_manifest = self._commit(old_manifest, versioned_df, n_upserts)
        if len(new_manifest.part_bytes) > self.max_parts:
            parts_to_compact = _select_parts_to_compact(new_manifest.part_bytes)
            compacted_df = self._resolve(new_manifest, parts_to_compact).orderBy(
                *self.key
            )
            self._commit(
                new_manifest, compacted_df, n_upserts, replaced=parts_to_compact
            )
            self._retire(parts_to_compact)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._manifest().n_upserts > 0

    def read(self, superseded: bool = False) -> DataFrame:
        """Read the current snapshot, with support for predicate pushdown and column pruning.

        Setting `superseded` skips deduplication, so the result may include older rows for a key.
        """
        manifest = self._manifest()
        if not manifest.n_upserts:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        read_parts = self._scan if superseded else self._resolve
        return read_parts(manifest, list(manifest.part_bytes)).drop("_upsert_no")

    def _scan(self, manifest: _Manifest, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(f"{self.path}/{name}" for name in parts))

    def _resolve(self, manifest: _Manifest, parts: Sequence[str]) -> DataFrame:
        """Read the parts and drop superseded rows, found using only the key and ordering columns.

        Superseded rows never outnumber changed rows, so a small change set shuffles no full rows.
        """
        if len(parts) == 1:
            return self._scan(manifest, parts)
        order_cols = [*self.precedence, "_upsert_no"]
        base_df = self._scan(manifest, parts[:1]).select(*self.key, *order_cols)
        changes_df = self._scan(manifest, parts[1:]).select(*self.key, *order_cols)
        key_bytes = octet_length(concat_ws("", *self.key)) + 16 * len(
            changes_df.columns
        )
        join_hint = (
            "broadcast" if fits_broadcast(changes_df, key_bytes) else "shuffle_hash"
        )
        candidates_df = _null_safe_join(
            base_df, changes_df.hint(join_hint), self.key, "semi"
        ).union(changes_df)
        rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(*map(desc, order_cols))
        )
        superseded_df = candidates_df.withColumn("_place", rank).filter(
            col("_place") > 1
        )
        join_keys = [*self.key, "_upsert_no"]
        return _null_safe_join(
            self._scan(manifest, parts),
            superseded_df.hint(join_hint),
            join_keys,
            "anti",
        )

    def _commit(
        self,
        old_manifest: _Manifest,
        df: DataFrame,
        n_upserts: int,
        replaced: Sequence[str] = (),
    ) -> _Manifest:
        version_path = write_new_version(df, self.path)
        if self._manifest() != old_manifest:
            raise ConcurrentWriteError(f"another job is writing to {self.path}")
        active_parts = {
            name: size
            for name, size in old_manifest.part_bytes.items()
            if name not in replaced
        }
        name = version_path.rpartition("/")[2]
        size = files.total_bytes(self.spark, version_path)
        new_manifest = _Manifest(
            active_parts | {name: size}, n_upserts, df.schema.jsonValue()
        )
        files.write_json(
            self.spark, f"{version_path}/{_MANIFEST_FILE}", new_manifest._asdict()
        )
        self._own_parts[name] = version_path
        return new_manifest

    def _retire(self, parts: Iterable[str]) -> None:
        now = time.monotonic()
        owned_paths = [
            self._own_parts.pop(name) for name in parts if name in self._own_parts
        ]
        self._unused.extend((now, path) for path in owned_paths)
        while (
            self._unused and self._unused[0][0] <= now - self.retention.total_seconds()
        ):
            files.remove_own_folder(self.spark, self._unused.popleft()[1])

    def _manifest(self) -> _Manifest:
        version_path = get_latest_version(self.spark, self.path, _MANIFEST_FILE)
        if version_path is None:
            return _Manifest(part_bytes={}, n_upserts=0, schema={})
        return _Manifest(
            **files.read_json(self.spark, f"{version_path}/{_MANIFEST_FILE}")
        )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    conditions = [
        col(f"row.{name}").eqNullSafe(col(f"other.{name}")) for name in join_keys
    ]
    return left_df.alias("row").join(right_df.alias("other"), conditions, how)


def _select_parts_to_compact(part_bytes: dict[str, int]) -> list[str]:
    """Select two or more of the newest parts to compact.

    Leading parts that are larger than all later parts combined are not rewritten.
    """
    names = list(part_bytes)
    sizes = list(part_bytes.values())
    for index, size in enumerate(sizes[:-2]):
        if size <= sum(sizes[index + 1 :]):
            return names[index:]
    return names[-2:]
