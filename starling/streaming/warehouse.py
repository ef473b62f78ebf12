"""Streams into the raw layer of a warehouse, each micro-batch published once.

A scheduled load, run as often as wanted, cleans and merges what has arrived (`loads.run_load` with `rounds`).
Streams and loads may publish at the same time, since they write different tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starling.plans.loads import LoadResult, stage_raw
from starling.plans.warehouse import PublishConflict, Warehouse


def stream_into(wh: Warehouse, stream: DataFrame, table: str, name: str, checkpoint: str,
                before_publish: Callable[[int], None] | None = None) -> None:
    """Append all rows that `stream` has by now to the raw `table`, and return.

    The stream's `name` and the number of its last micro-batch are published with the rows. If the job stops between
    writing and publishing, the micro-batch comes again and what was written stays unseen; if it stops right after
    publishing, the repeated micro-batch is known by its number. `before_publish` is called with that number.
    """
    def take(rows: DataFrame, number: int) -> None:
        while True:
            run = wh.begin()
            if run.marks.get(f"stream.{name}", -1) >= number:
                return
            try:
                stage_raw(run, {table: rows}, LoadResult(run.run_id))
                run.mark(f"stream.{name}", number)
                if before_publish is not None:
                    before_publish(number)
                run.publish()
                return
            except PublishConflict:
                run.discard()
            except BaseException:
                run.discard()
                raise

    query = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
