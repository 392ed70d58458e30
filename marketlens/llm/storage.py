"""Where operators keep what several executors must read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from marketlens.sources.tables import discard, ensure_checkpoint_dir
from marketlens.sources.tables import materialize as stored

__all__ = ["discard", "shared_path", "stored"]


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the cluster shares (``spark.checkpoint.dir``)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
