"""Streaming checkpoints, one per query specification.

A checkpoint holds a query's offsets and aggregation state.  Resuming it
under a changed filter or window would silently mix old and new counts, so
each specification keeps its checkpoint under its own fingerprint, and the
folder records the specification it belongs to: opening it for another one
fails instead of resuming foreign state.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


class CheckpointMismatch(RuntimeError):
    """A checkpoint folder made by another query specification."""


def spec_checkpoint(root: str, fingerprint: str, name: str = "query") -> str:
    return f"{root.rstrip('/')}/{name}-{fingerprint}"


def claim_checkpoint(spark: SparkSession, path: str, fingerprint: str, description: dict | None = None) -> str:
    """Record which specification owns ``path``; refuse one owned by another."""
    marker = f"{path}/_spec"
    try:
        owner = spark.read.text(marker).first()
    except AnalysisException:
        owner = None
    if owner is not None:
        found = json.loads(owner[0]).get("fingerprint")
        if found != fingerprint:
            raise CheckpointMismatch(f"checkpoint {path} belongs to spec {found}, not {fingerprint}")
        return path
    body = json.dumps({"fingerprint": fingerprint, "spec": description or {}}, sort_keys=True, default=str)
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("errorifexists").text(marker)
    return path
