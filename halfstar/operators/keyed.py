"""Upserts on a Parquet table, with a cost proportional to the changed rows rather than the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable
from halfstar.sources.bucketed import (
    file_bucket_id,
    row_bucket_id,
    isin_with_pushdown,
    get_max_buckets,
)
from halfstar.sources.output import OutputFolder, WriteSpec

# Above this many keys per bucket, bucket pruning skips almost nothing.
_KEYS_PER_BUCKET = 8
_KEYS_PUSHED_DOWN = 128


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which the latest rows for a key supersede all its earlier rows. Keys are never null.

    The table and each batch of changes are bucketed and sorted by key, so reads never shuffle the stored rows.
    Changes carry an increasing ``_version``. Beyond ``max_parts`` the newest parts are compacted; an older part is
    included only once they have reached its size. A table that exceeds twice ``rows_per_bucket`` is rebucketed, so
    the read cost per key stays bounded.
    """

    output: OutputFolder
    name: str
    keys: Sequence[str]
    max_parts: int = 12
    rows_per_bucket: int = 4_000_000

    def exists(self) -> bool:
        return bool(self.output.parts(self.name))

    def n_buckets(self) -> int:
        return self.output.existing_parts(self.name)[0].n_buckets

    def read(
        self, only: MeasuredTable | None = None, lasting: str = "true"
    ) -> DataFrame:
        """Return the latest rows, optionally restricted to those matching ``only`` on the key columns it contains.

        If ``only`` has every key column, it is the only side shuffled and buckets without its keys are pruned. For a
        few keys, only the pages that may contain them are read. ``lasting`` must be a monotonic predicate: once a row
        passes, all its later versions do (e.g. a lower bound on an increasing timestamp), so it can be pushed down.
        """
        parts = self.output.existing_parts(self.name)
        rows = self.output.load(parts).df.where(lasting)
        n_buckets = parts[0].n_buckets
        if only and set(self.keys) <= set(only.df.columns):
            requested_keys = only.df.to(rows.select(*self.keys).schema)
            if only.n_rows <= _KEYS_PER_BUCKET * n_buckets:
                bucket_ids = (
                    requested_keys.select(row_bucket_id(self.keys, n_buckets))
                    .distinct()
                    .collect()
                )
                rows = rows.where(file_bucket_id().isin([row[0] for row in bucket_ids]))
            if only.n_rows <= _KEYS_PUSHED_DOWN:
                rows = rows.where(
                    isin_with_pushdown(
                        self.keys[0],
                        sorted({row[0] for row in requested_keys.collect()}),
                    )
                )
            rows = rows.join(requested_keys, list(self.keys), "semi")
        elif only:
            rows = lookup(
                rows,
                only,
                [key for key in self.keys if key in only.df.columns],
                how="semi",
            )
        return (self._standing(rows) if len(parts) > 1 else rows).drop("_version")

    def replace(
        self,
        rows: DataFrame,
        weight: str | None = None,
        about_rows: int = 0,
        n_input_buckets: int | None = None,
    ) -> WriteSpec:
        """Build a write spec that overwrites the table, with enough buckets for ``about_rows``; pass it to ``publish``.

        Rows already partitioned into ``n_input_buckets`` buckets, one per task, keep that layout and are not shuffled,
        provided there is at least one bucket per core.
        """
        spark = self.output.spark
        is_dealt = (
            spark.sparkContext.defaultParallelism
            <= (n_input_buckets or 0)
            <= get_max_buckets(spark)
        )
        n_buckets = n_input_buckets if is_dealt else self._buckets_for(about_rows)
        return WriteSpec(
            rows,
            weight=weight,
            bucket_by=tuple(self.keys),
            n_buckets=n_buckets,
            is_dealt=is_dealt,
        )

    def upsert(self, rows: DataFrame, is_dealt: bool = False) -> WriteSpec:
        """Build a write spec that upserts ``rows`` by key; pass it to ``publish``.

        ``is_dealt`` indicates that the rows are already partitioned into one task per table bucket.
        """
        parts = self.output.parts(self.name)
        if not parts:
            return self.replace(rows)
        n_retained, n_buckets, n_stored = (
            len(parts),
            parts[0].n_buckets,
            self.output.count(self.name),
        )
        if (
            n_stored > 2 * n_buckets * self.rows_per_bucket
            and self._buckets_for(n_stored) > n_buckets
        ):
            n_retained, n_buckets = 0, self._buckets_for(n_stored)
        elif n_retained >= self.max_parts:
            n_retained = self.max_parts // 2
            while n_retained and parts[n_retained - 1].n_rows <= sum(
                part.n_rows for part in parts[n_retained:]
            ):
                n_retained -= 1
        changes = rows.selectExpr("*", f"{len(parts)} AS _version")
        if parts_to_compact := parts[n_retained:]:
            combined = changes.unionByName(
                self.output.load(parts_to_compact).df, allowMissingColumns=True
            )
            changes = self._standing(combined).selectExpr(
                "* EXCEPT (_version)", f"{n_retained} AS _version"
            )
        layout = {
            "bucket_by": tuple(self.keys),
            "n_buckets": n_buckets,
            "is_dealt": is_dealt and not parts_to_compact,
        }
        return WriteSpec(
            changes, append=True, supersedes=len(parts_to_compact), **layout
        )

    def _buckets_for(self, n_rows: int) -> int:
        """Return the bucket count for ``n_rows``: at least one per shuffle partition, capped at the session limit."""
        spark = self.output.spark
        min_buckets = int(
            spark.conf.get("spark.sql.shuffle.partitions", None)
            or spark.sparkContext.defaultParallelism
        )
        return min(
            get_max_buckets(spark), max(min_buckets, -(-n_rows // self.rows_per_bucket))
        )

    def _standing(self, rows: DataFrame) -> DataFrame:
        """Return the rows with the latest version for each key. Rows from the initial write have a null version."""
        max_version_expr = (
            f"max(_version) OVER (PARTITION BY {', '.join(self.keys)}) AS _newest"
        )
        return (
            rows.selectExpr("*", max_version_expr)
            .where("_version <=> _newest")
            .drop("_newest")
        )
