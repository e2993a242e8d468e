"""A job's output folder: plain Parquet tables, committed atomically one step at a time.

Each step writes its tables to a new numbered subfolder, followed by a small commit marker::

    000001-split/splits/split=train/part-....parquet
    000001-split/_STEP.json

Readers ignore subfolders without a marker, so steps are atomic and a restarted job can tell which ones
completed. Nothing is ever overwritten or deleted. A folder supports only one writer at a time.
Markers periodically include a snapshot of all earlier state, so opening a folder reads only the last few.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.errors import StaleOutputError, check_count
from halfstar.runtime.files import HadoopFileSystem
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import new_scratch_path
from halfstar.sources.bucketed import read_bucketed, write_bucketed

COMMIT_MARKER = "_STEP.json"
STEPS_PER_SUMMARY = 32
_MAX_TIMESTAMP = 2**63 - 1
_STEP_FOLDER_PATTERN = re.compile(r"([0-9]+)-.+")

# Reader and writer options that make each format round-trip losslessly.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "text": {"lineSep": "\n"},
}


@dataclass(frozen=True)
class WriteSpec:
    """Write options for a table. A bare DataFrame is equivalent to ``WriteSpec(df)``, which replaces the table.

    If the written row count differs from ``expected_rows``, the step fails and is not committed. For ``weight``, see
    ``MeasuredTable``. ``clock`` names an integer time column whose min and max are recorded so that ``read_between``
    can prune parts. Appended rows replace the table's last ``supersedes`` parts. ``is_dealt`` means that each
    bucket's rows are already in a single partition, so no repartition is needed.
    """

    df: DataFrame
    append: bool = False
    supersedes: int = 0
    partition_by: str | list[str] | None = None
    bucket_by: Sequence[str] = ()
    n_buckets: int = 0
    weight: str | None = None
    clock: str | None = None
    format: str = "parquet"
    expected_rows: int | None = None
    is_dealt: bool = False


def append(df: DataFrame, clock: str | None = None) -> WriteSpec:
    """Return a ``WriteSpec`` that appends ``df`` to a table."""
    return WriteSpec(df, append=True, clock=clock)


@dataclass(frozen=True)
class TablePart:
    """Metadata for the files that one step wrote to one table."""

    folder: str
    append: bool
    format: str
    schema: dict[str, Any]
    n_rows: int
    variable_bytes: dict[str, int]
    null_columns: list[str]
    weight: str | None
    totals: dict[str, int]
    supersedes: int = 0
    bucket_by: Sequence[str] = ()
    n_buckets: int = 0


@dataclass(frozen=True)
class Step:
    name: str
    notes: dict[str, Any]
    parts: dict[str, TablePart]
    inputs: dict[str, Any] | None = None


class OutputFolder:
    """The tables and steps committed under ``path``, which defaults to a new folder in the shared scratch space.

    ``steps`` holds the latest committed step for each name, oldest first.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_scratch_path(spark, "output")
        self.steps: dict[str, Step] = {}
        self._tables: dict[str, list[TablePart]] = {}
        self._files = HadoopFileSystem(spark, self.path)
        matches = filter(
            None, map(_STEP_FOLDER_PATTERN.fullmatch, self._files.names(self.path))
        )
        folders = sorted((int(match[1]), match[0]) for match in matches)
        self._last_number = folders[-1][0] if folders else 0
        self._n_unsummed = self._read_markers(
            [f"{self.path}/{folder}/{COMMIT_MARKER}" for _, folder in reversed(folders)]
        )

    def step(self, name: str) -> Step | None:
        """Return the latest committed step with this name, or None."""
        return self.steps.get(name)

    def is_done(
        self, name: str, inputs: Mapping[str, Any], may_redo: bool = False
    ) -> bool:
        """Return whether the step was committed with these inputs. Raise if its inputs differ, unless ``may_redo``."""
        step = self.step(name)
        if step and step.inputs != inputs and not may_redo:
            raise StaleOutputError(
                f"{self.path} holds step {name!r} of other inputs or other settings: {step.inputs}, not {dict(inputs)}"
            )
        return step is not None and step.inputs == inputs

    def publish(
        self,
        step: str,
        notes: Mapping[str, Any] | None = None,
        inputs: dict[str, Any] | None = None,
        in_order: bool = False,
        **tables: DataFrame | WriteSpec,
    ) -> OutputFolder:
        """Write the tables concurrently, or sequentially if ``in_order``, then commit them atomically."""
        self._last_number += 1
        folder = f"{self._last_number:06d}-{step}"

        def write_table(name: str) -> TablePart:
            return self._write(f"{folder}/{name}", tables[name])

        parts = (
            map(write_table, tables)
            if in_order
            else map_concurrently(self.spark, write_table, tables)
        )
        marker = asdict(
            Step(step, dict(notes or {}), dict(zip(tables, parts, strict=True)), inputs)
        )
        if self._n_unsummed >= STEPS_PER_SUMMARY:
            marker["before"] = {
                "steps": list(map(asdict, self.steps.values())),
                "tables": {
                    name: list(map(asdict, active_parts))
                    for name, active_parts in self._tables.items()
                },
            }
        self._files.write_text(
            f"{self.path}/{folder}/{COMMIT_MARKER}", json.dumps(marker)
        )
        self._n_unsummed = 1 if "before" in marker else self._n_unsummed + 1
        self._apply(_parse_step(marker))
        return self

    def parts(self, table: str) -> list[TablePart]:
        """Return the table's active parts: its last full replacement and everything appended since."""
        return self._tables.get(table, [])

    def parts_between(self, table: str, start: int, end: int) -> list[TablePart]:
        """Return the non-empty parts whose recorded time range overlaps ``[start, end]``."""
        non_empty = (part for part in self.parts(table) if part.n_rows)
        return [
            part
            for part in non_empty
            if part.totals["clock_min"] <= end and part.totals["clock_max"] >= start
        ]

    def location(self, table: str) -> str:
        """Return the path of the table's latest part."""
        return f"{self.path}/{self.existing_parts(table)[-1].folder}"

    def count(self, table: str) -> int:
        """Return the table's row count as recorded at write time."""
        return sum(part.n_rows for part in self.parts(table))

    def read(self, table: str) -> DataFrame:
        return self.measured(table).df

    def read_between(
        self, table: str, clock: str, start: int, end: int = _MAX_TIMESTAMP
    ) -> DataFrame:
        """Read the rows whose ``clock`` column is in ``[start, end]``, pruning other parts before file listing."""
        candidate_parts = (
            self.parts_between(table, start, end) or self.existing_parts(table)[:1]
        )
        return self.load(candidate_parts).df.where(
            f"{clock} >= {start} AND {clock} <= {end}"
        )

    def measured(self, table: str) -> MeasuredTable:
        """Return the table with its recorded size statistics, for use with ``lookup``."""
        return self.load(self.existing_parts(table))

    def load(self, parts: list[TablePart]) -> MeasuredTable:
        """Load the given parts of a single table, for example to read an earlier version."""
        first_part = parts[0]
        schema = StructType.fromJson(parts[-1].schema)
        folders = [part.folder for part in parts]
        if first_part.bucket_by:
            alternatives = ",".join(folder.replace(",", "\\,") for folder in folders)
            glob_pattern = f"{self._files.address(self.path)}/{{{alternatives}}}"
            df = read_bucketed(
                self.spark,
                glob_pattern,
                schema,
                first_part.bucket_by,
                first_part.n_buckets,
            )
        else:
            paths = [f"{self.path}/{folder}" for folder in folders]
            df = self.spark.read.load(
                paths,
                first_part.format,
                schema,
                **_FORMAT_OPTIONS.get(first_part.format, {}),
            )
        return MeasuredTable(
            df=df.selectExpr(*schema.names),
            n_rows=sum(part.n_rows for part in parts),
            variable_bytes={
                name: sum(part.variable_bytes[name] for part in parts)
                for name in first_part.variable_bytes
            },
            null_columns=tuple({name for part in parts for name in part.null_columns}),
            weight=first_part.weight if len(parts) == 1 else None,
            totals=first_part.totals if len(parts) == 1 else {},
        )

    def existing_parts(self, table: str) -> list[TablePart]:
        """Like ``parts``, but raise ``LookupError`` if the table has not been published."""
        if parts := self.parts(table):
            return parts
        raise LookupError(f"{self.path} has no published table {table!r}")

    def _write(self, folder: str, table: DataFrame | WriteSpec) -> TablePart:
        spec = table if isinstance(table, WriteSpec) else WriteSpec(table)

        def save(df: DataFrame) -> DataFrame:
            path = f"{self.path}/{folder}"
            options = _FORMAT_OPTIONS.get(spec.format, {})
            if spec.bucket_by:
                write_bucketed(
                    df, self._files.address(path), spec.bucket_by, spec.n_buckets
                )
            else:
                df.write.save(
                    path, spec.format, partitionBy=spec.partition_by, **options
                )
            return df

        range_aggs = {
            f"clock_{agg}": f"{agg}({spec.clock})"
            for agg in ("min", "max")
            if spec.clock
        }
        needs_repartition = spec.bucket_by and not spec.is_dealt
        output_df = (
            spec.df.repartition(spec.n_buckets, *spec.bucket_by)
            if needs_repartition
            else spec.df
        )
        stats = measure(output_df, spec.weight, store=save, **range_aggs)
        if spec.expected_rows is not None:
            check_count(folder, stats.n_rows, spec.expected_rows)
        return TablePart(
            folder=folder,
            append=spec.append,
            format=spec.format,
            schema=spec.df.schema.jsonValue(),
            n_rows=stats.n_rows,
            variable_bytes=dict(stats.variable_bytes),
            null_columns=list(stats.null_columns),
            weight=spec.weight,
            totals=dict(stats.totals),
            supersedes=spec.supersedes,
            bucket_by=spec.bucket_by,
            n_buckets=spec.n_buckets,
        )

    def _apply(self, step: Step) -> None:
        self.steps.pop(step.name, None)
        self.steps[step.name] = step
        for name, part in step.parts.items():
            previous_parts = self.parts(name) if part.append else []
            self._tables[name] = [
                *previous_parts[: len(previous_parts) - part.supersedes],
                part,
            ]

    def _read_markers(self, paths_newest_first: list[str]) -> int:
        """Restore state by replaying the commit markers from the latest snapshot on, and return how many were read."""
        markers = []
        for path in filter(self._files.exists, paths_newest_first):
            markers.append(json.loads(self._files.read_text(path)))
            if snapshot := markers[-1].get("before"):
                self.steps = {
                    step["name"]: _parse_step(step) for step in snapshot["steps"]
                }
                self._tables = {
                    name: [TablePart(**part) for part in parts]
                    for name, parts in snapshot["tables"].items()
                }
                break
        for marker in reversed(markers):
            self._apply(_parse_step(marker))
        return len(markers)


def _parse_step(marker: Mapping[str, Any]) -> Step:
    parts = {name: TablePart(**part) for name, part in marker["parts"].items()}
    return Step(marker["name"], marker["notes"], parts, marker.get("inputs"))


def write_report(
    output: OutputFolder, tables: Mapping[str, DataFrame], format: str = "parquet"
) -> OutputFolder:
    """Atomically publish named result tables as Parquet, ORC, JSON or CSV, replacing their previous versions."""
    return output.publish(
        "report",
        **{name: WriteSpec(table, format=format) for name, table in tables.items()},
    )
