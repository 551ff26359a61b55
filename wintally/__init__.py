"""wintally: windowed statistics over event streams such as taxi trips, on Spark.

The library cleans trip CSV data, replays it as message streams, decodes and
filters the records, and reports count, sum, minimum, maximum, mean, standard
deviation, variance and approximate median per group over tumbling or sliding
event-time windows.  Results are published as JSON messages and kept in a
result table with keyed upserts.  The same DataFrame functions serve batch
jobs and Structured Streaming.
"""

from .operators.window_stats import window_statistics
from .spec import SpecError, StatsSpec, flagship_spec

__all__ = ["StatsSpec", "SpecError", "flagship_spec", "window_statistics"]
