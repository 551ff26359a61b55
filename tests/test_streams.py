"""Streaming jobs: final snapshots equal the batch answer; restarts and fan-out."""

from __future__ import annotations

import pytest
from wintally.session import new_run_dir
from wintally.spec import flagship_spec
from wintally.streaming.checkpoints import CheckpointMismatch, claim_checkpoint
from wintally.streaming.stats_stream import stats_of_messages

KEY = ["window_start", "window_end", "group_value"]


def _batch(spark, tables, spec):
    return stats_of_messages(spark.read.parquet(f"{tables}/trip_messages.parquet"), spec)


def test_changed_spec_refuses_foreign_checkpoint(spark):
    path = new_run_dir(spark, "claim") + "/stats"
    claim_checkpoint(spark, path, flagship_spec().fingerprint())
    claim_checkpoint(spark, path, flagship_spec().fingerprint())
    with pytest.raises(CheckpointMismatch):
        claim_checkpoint(spark, path, flagship_spec(threshold=4).fingerprint())
    assert flagship_spec().fingerprint() != flagship_spec(comparison="greater").fingerprint()
