"""Shared streaming helpers: exactly-once micro-batch commits and deduplication of redelivered events."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import frees_scratch, spill
from halfstar.sources.output import OutputFolder, TablePart, WriteSpec, append

Tables = Mapping[str, DataFrame | WriteSpec]
BatchHandler = Callable[[DataFrame], Tables]


def publish_batches(
    stream: DataFrame,
    output: OutputFolder,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish ``handler(batch)`` as one step per micro-batch, every ``interval`` or until available input is exhausted.

    After a restart Spark may replay the last batch. If its step was committed, it is skipped; otherwise none of
    its tables were visible and it is reprocessed. Either way it takes effect exactly once.
    """

    @frees_scratch
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        last_step = output.step("batch")
        if last_step is None or last_step.notes["number"] != batch_id:
            # Materialize the batch first, since it is read several times and rereading the source may be expensive.
            output.publish(
                "batch",
                notes={"number": batch_id},
                **handler(spill(batch, read_with=output.spark)),
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{output.path}/checkpoint"
    )
    return writer.trigger(**trigger).start()


def with_deduplication(
    output: OutputFolder,
    handler: BatchHandler,
    key: str = "event_id",
    time_expr: str = "unix_micros(received_at)",
    hour: int = 3_600_000_000,
) -> BatchHandler:
    """Wrap ``handler`` so that it receives each ``key`` once, however late or out of order duplicates arrive.

    Keys are committed to ``seen`` atomically with the batch's other tables. Duplicates share their ``time_expr`` value,
    so a batch is checked only against earlier batches that overlap one of its hourly buckets. An old redelivery
    therefore scans one old batch rather than every batch since. ``hour`` is one hour in the units of ``time_expr``.
    """
    hour_start_expr = f"{time_expr} - pmod({time_expr}, {hour}L)"

    def overlaps_any_hour(part: TablePart, hour_starts: list[int]) -> bool:
        return any(
            part.totals["clock_min"] - hour < start <= part.totals["clock_max"]
            for start in hour_starts
        )

    def deduplicate_and_process(batch: DataFrame) -> Tables:
        time_aggs = {
            "first": f"min({time_expr})",
            "last": f"max({time_expr})",
            "hours": f"collect_set({hour_start_expr})",
        }
        incoming = measure(batch.dropDuplicates([key]), store=spill, **time_aggs)
        new_df, (min_time, max_time, hour_starts) = (
            incoming.df,
            incoming.totals.values(),
        )
        candidate_parts = (
            output.parts_between("seen", min_time, max_time) if incoming.n_rows else []
        )
        if overlapping_parts := [
            part for part in candidate_parts if overlaps_any_hour(part, hour_starts)
        ]:
            seen_df = output.load(overlapping_parts).df.where(
                f"clock BETWEEN {min_time} AND {max_time}"
            )
            new_df = spill(new_df.join(seen_df, key, "anti").select(*batch.columns))
        return {
            **handler(new_df),
            "seen": append(
                new_df.selectExpr(key, f"{time_expr} AS clock"), clock="clock"
            ),
        }

    return deduplicate_and_process
