"""Repair conversation structure to an optional system turn followed by alternating user and assistant turns."""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.functions.literals import named
from halfstar.llm.buckets import aggregate_by_key
from halfstar.llm.stitching import lattice_udf, resolve_chunk_boundaries
from halfstar.llm.viterbi import START, UNUSABLE_SYMBOL, EditCosts, Lattice
from halfstar.operators.lookup import equi_join, lookup
from halfstar.operators.ranking import with_position
from halfstar.runtime.scratch import frees_scratch, spill

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_FAULT_SQL = r"""CASE
    WHEN text NOT RLIKE '[^\\x20\\x09-\\x0D]' THEN 'blank'
    WHEN is_repeat THEN 'duplicate'
    WHEN text NOT RLIKE '[.!?][\\x20\\x09-\\x0D]*+\\z' THEN 'truncated' END"""
_ROLE_INITIAL_SQL = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_SORTED_ROWS_SQL = f"sort_array(collect_list(struct(turn, role, text, is_repeat, {_FAULT_SQL} AS fault, {_ROLE_INITIAL_SQL} AS initial)))"
_SYMBOLS_SQL = f"""array_join(transform(rows, row -> CASE
    WHEN row.fault IS NULL THEN row.initial WHEN row.fault = 'truncated' THEN upper(row.initial) ELSE '{UNUSABLE_SYMBOL}' END
), '')"""
_EDIT_SCRIPT_SCHEMA = "audit string, cost long, sources array<int>, roles array<string>"
_REPAIRED_TURNS_SQL = """zip_with(script.sources, script.roles, (source, new_role) ->
    struct(coalesce(new_role, rows[source].role) AS role, if(source IS NULL, '', rows[source].text) AS text))"""


@frees_scratch
def plan_repairs(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    id_column: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    chunk_rows: int = 256,
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``, one row per chunk.

    Each row gets the first fault that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an
    earlier row) or *truncated* (not ending in ``.``, ``!`` or ``?``). The edits are keep (K), reassign role (R), delete
    (D) and insert an empty turn (I); blank and duplicate rows must be deleted. The edit codes form the ``audit``, and
    the lexicographically smallest audit breaks ties. Pass the result to ``repaired_turns`` or ``build_repair_report``.

    Conversations longer than ``chunk_rows`` are split into chunks that are solved in separate tasks and reconciled by
    ``resolve_chunk_boundaries``. The repairs do not depend on the chunk size.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as a single space, and
    rows with a null id form one conversation. Repeated rows count as duplicates. Texts are read in full, other columns
    are ignored regardless of name, and empty input yields an empty result.
    """
    if chunk_rows < 1:
        raise ValueError(f"a chunk needs at least one row, not {chunk_rows}")
    df = turns.select(
        col(id_column).alias("conv_id"),
        col(turn).cast("long").alias("turn"),
        coalesce(role, lit(" ")).alias("role"),
        coalesce(text, lit(" ")).alias("text"),
    )
    long_convs = aggregate_by_key(df, "conv_id", having=f"n > {chunk_rows}")
    plan = _trace_edit_scripts(
        _chunk_short_conversations(lookup(df, long_convs, "conv_id", how="anti")),
        costs,
        is_whole=True,
    )
    if not long_convs.n_rows:
        return plan
    chunks = _chunk_long_conversations(
        lookup(df, long_convs, "conv_id", how="semi"), chunk_rows
    )
    boundaries = resolve_chunk_boundaries(
        chunks.selectExpr("start", "symbols", "following IS NULL AS is_last"),
        costs,
        chunk_rows,
    )
    return plan.unionByName(
        _trace_edit_scripts(
            chunks.join(spill(boundaries), "start"), costs, is_whole=False
        )
    )


def _chunk_short_conversations(df: DataFrame) -> DataFrame:
    """Collect each short conversation into a single self-contained chunk, shuffling the texts only once."""
    is_repeat = expr(
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    )
    chunks = (
        df.repartition("conv_id")
        .withColumn("is_repeat", is_repeat)
        .groupBy("conv_id")
        .agg(*named(rows=_SORTED_ROWS_SQL))
    )
    return chunks.select(
        "*",
        *named(
            start="0L",
            symbols=_SYMBOLS_SQL,
            following="cast(NULL AS struct<turn: long, initial: string>)",
        ),
        *named(after="cast(NULL AS array<double>)", state=str(START)),
    )


def _chunk_long_conversations(df: DataFrame, chunk_rows: int) -> DataFrame:
    """Split long conversations into chunks by global row position. ``following`` describes the next chunk's first row."""
    materialized = spill(df.withColumn("serial", monotonically_increasing_id()))
    indexed = with_position(materialized, materialized.columns)
    indexed = indexed.withColumn(
        "content", expr("struct(conv_id, role, sha2(text, 256) AS digest)")
    )
    first_seen = aggregate_by_key(
        indexed, "content", having="n > 1", first="min(position)"
    )
    flagged = lookup(indexed, first_seen, "content", ["first"]).withColumn(
        "is_repeat", expr("(first < position) <=> true")
    )
    chunks = flagged.groupBy("conv_id", *named(block=f"position div {chunk_rows}"))
    chunks = chunks.agg(
        *named(start="min(position)", stop="max(position) + 1", rows=_SORTED_ROWS_SQL)
    )
    chunks = spill(
        chunks.select(
            "*",
            *named(symbols=_SYMBOLS_SQL, head="struct(rows[0].turn, rows[0].initial)"),
        )
    )
    chunk_heads = chunks.selectExpr("conv_id", "start AS stop", "head")
    return equi_join(
        chunks,
        chunk_heads,
        ["conv_id", "stop"],
        "left",
        ["head AS following"],
        nullable=["conv_id"],
    )


def _trace_edit_scripts(
    chunks: DataFrame, costs: EditCosts, is_whole: bool
) -> DataFrame:
    """Compute and apply each chunk's edit script. The Python UDF receives the symbols; the texts stay in the JVM."""
    traced = chunks.withColumn(
        "script",
        lattice_udf(costs, Lattice.trace, _EDIT_SCRIPT_SCHEMA)(
            "symbols", "after", "state"
        ),
    )
    result_columns = named(
        audit="script.audit", cost="script.cost", repaired=_REPAIRED_TURNS_SQL
    )
    return traced.select(
        "conv_id",
        "start",
        lit(is_whole).alias("is_whole"),
        "rows",
        "following",
        *result_columns,
    )


@frees_scratch
def repaired_turns(plan: DataFrame) -> DataFrame:
    """Return the repaired ``(conv_id, turn, role, text)`` rows, numbered from 0. Fully deleted conversations have none."""
    turns = plan.selectExpr(
        "conv_id", "start", "is_whole", "posexplode(repaired) AS (place, row)"
    )
    long_turns = with_position(
        turns.where("NOT is_whole"), ["conv_id", "start", "place"]
    )
    long_turns = lookup(
        long_turns,
        aggregate_by_key(long_turns, "conv_id", first="min(position)"),
        "conv_id",
        ["first"],
    )
    short_turns = turns.where("is_whole").selectExpr(
        "conv_id", "bigint(place) AS turn", "row.*"
    )
    return short_turns.unionByName(
        long_turns.selectExpr("conv_id", "position - first AS turn", "row.*")
    )


def build_repair_report(
    plan: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Summarize each conversation's faults and edits as ``(conv_id, *COUNT_COLUMNS, audit, repaired_sha256)``.

    ``gaps`` counts the turn numbers missing between the min and max, and is null on 64-bit overflow. ``illegal`` counts
    adjacent rows whose role initials are not ``su``, ``ua`` or ``au``. The digest covers the repaired turns formatted
    as ``role:text`` lines. If the single-column ``expected_ids`` is given, the report contains exactly those
    conversations; any without rows get zero counts, an empty audit and the digest of the empty string.
    """
    chunk_stats = plan.selectExpr(
        "*",
        "concat_ws('', rows.initial, following.initial) AS initials",
        "array_distinct(array_compact(array_append(rows.turn, following.turn))) AS turns",
    ).selectExpr(
        "conv_id",
        "start",
        "is_whole",
        "coalesce(cast(array_max(turns) AS decimal(20)) - array_min(turns) + 1 - size(turns), 0) AS gaps",
        *(
            f"bigint(size(filter(rows.fault, fault -> fault = '{name}'))) AS {name}"
            for name in FAULTS
        ),
        "length(initials) - 1L - regexp_count(initials, '(?=su|ua|au).') AS illegal",
        "cost",
        "audit",
        r"binary(array_join(transform(repaired, row -> concat(row.role, ':', row.text)), '\n')) AS lines",
    )
    short_report = chunk_stats.where("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    schema = to_arrow_schema(short_report.schema)
    sorted_chunks = (
        chunk_stats.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "start")
    )
    report = short_report.unionByName(
        sorted_chunks.mapInArrow(
            lambda batches: _merge_chunks(batches, schema), short_report.schema
        )
    )
    if expected_ids is not None:
        ids = expected_ids.toDF("conv_id").distinct()
        defaults = {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
            **dict.fromkeys(COUNT_COLUMNS, 0),
        }
        report = equi_join(
            ids, report, ["conv_id"], "left", report.columns[1:], nullable=["conv_id"]
        ).fillna(defaults)
    return report.withColumn("gaps", col("gaps").try_cast("long"))


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate each conversation's chunks. SHA-256 is not mergeable, so lines are hashed in order, chunk by chunk."""
    chunks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conv_id, conv_chunks in itertools.groupby(chunks, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for chunk in conv_chunks:
            totals = {name: total + chunk[name] for name, total in totals.items()}
            audits.append(chunk["audit"])
            if chunk["lines"]:
                digest.update(separator + chunk["lines"])
                separator = b"\n"
        row = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
