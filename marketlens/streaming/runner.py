"""Locations and triggers shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketlens.sources import warehouse_root

STREAM_NAMESPACE = "streams"


def source_tag(source: str) -> str:
    """Short stable tag of a source location, so each source keeps its own progress."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]


def sink_path(spark: SparkSession, name: str, source: str) -> str:
    return f"{warehouse_root(spark)}/{STREAM_NAMESPACE}.db/{name}_{source_tag(source)}"


def checkpoint_path(spark: SparkSession, name: str, source: str) -> str:
    """Progress and state of a stream, kept inside its output folder.

    Keeping them together means the recorded progress always describes the
    rows actually in the output; the leading underscore hides the folder
    from readers of the table.
    """
    return f"{sink_path(spark, name, source)}/_progress"


def together(*steps: Callable[[], None]) -> None:
    """Run independent steps side by side, as small jobs leave most of a cluster idle."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        for step in [pool.submit(copy_context().run, step) for step in steps]:
            step.result()


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything that has arrived, then stop (progress stays in the checkpoint).

    A scheduler can rerun the job; it resumes from the checkpoint and only
    processes files that arrived since. For a continuously running job,
    use a processing-time trigger instead.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
