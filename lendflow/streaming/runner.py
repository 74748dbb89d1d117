"""Starting streaming queries and running them over everything available."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _caught_up(progress: dict) -> bool:
    """Every source's processed end offset equals the latest offset it reported."""
    sources = progress.get("sources") or []
    return bool(sources) and all(
        src.get("latestOffset") is not None and src.get("endOffset") == src.get("latestOffset") for src in sources
    )


def _wait_caught_up(q: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Block until the last committed batch reached every source's latest offset."""
    while q.isActive:
        lp = q.lastProgress
        st = q.status
        if lp is not None and not st["isTriggerActive"] and (_caught_up(lp) or not st["isDataAvailable"]):
            return
        time.sleep(poll_seconds)


def run_until_caught_up(writer: DataStreamWriter, processing_time: str | None = None) -> StreamingQuery:
    """Start a query, process all input available now, and stop.

    With no ``processing_time`` the query uses the available-now trigger,
    which processes the backlog in as many micro-batches as the source's rate
    limits give and then stops. With a processing-time trigger the query runs
    as a continuous job would and is stopped once it has caught up.
    """
    if processing_time is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        return stop_when_caught_up(writer.trigger(processingTime=processing_time).start())
    if q.exception() is not None:
        raise q.exception()
    return q


def stop_when_caught_up(q: StreamingQuery) -> StreamingQuery:
    """Stop a running query once it has processed everything its sources hold; raise its error if it failed."""
    try:
        _wait_caught_up(q)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
