"""Query specification of the windowed-statistics job.

A specification says which trips to keep (a column compared with a number),
how to bucket them in event time (tumbling or sliding windows), which column
to group by and which measure to summarise.  :class:`StatsSpec` is the typed
form; :meth:`StatsSpec.from_args` accepts the eight positional strings of the
command-line form, including its lenient fallbacks, and warns about them.
"""

from __future__ import annotations

import hashlib
import json
import re
import warnings
from dataclasses import asdict, dataclass, field

from .schemas import PICKUP_TIME, TRIP_TYPES, is_numeric

COMPARISONS = ("greater", "less", "equal")

# Length units a window or slide may be written in, with their seconds.
DURATION_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}

_DURATION = re.compile(r"^([+-]?\d+) (second|minute|hour|day|week)s?$", re.IGNORECASE)
_INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")


class SpecError(ValueError):
    """A specification that cannot run; ``reason`` names the failing part."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def parse_duration(text: str, what: str = "window") -> int:
    """Seconds in ``'<integer> <unit>'``; months and zero lengths are refused."""
    m = _DURATION.match(text) if isinstance(text, str) else None
    if not m:
        raise SpecError(what, f"{what} length {text!r} is not '<integer> <unit>'")
    seconds = int(m.group(1)) * DURATION_UNITS[m.group(2).lower()]
    if seconds <= 0:
        raise SpecError(what, f"{what} length {text!r} must be positive")
    return seconds


def _seconds(value: int | str, what: str) -> int:
    if isinstance(value, int) and not isinstance(value, bool):
        if value <= 0:
            raise SpecError(what, f"{what} length must be positive")
        return value
    return parse_duration(value, what)


@dataclass(frozen=True)
class StatsSpec:
    """One windowed-statistics query.

    ``window`` and ``slide`` are lengths in seconds or text such as
    ``'120 minutes'``; ``slide=None`` means tumbling windows.  Windows are
    aligned to 1970-01-01 00:00 UTC and include their start, not their end.
    """

    window: int | str
    slide: int | str | None
    filter_column: str
    comparison: str
    threshold: int | float
    group_column: str
    measure: str
    time_column: str = PICKUP_TIME
    min_count: int = 1
    exact_median: bool = False
    median_accuracy: int = 10000
    comparison_word: str | None = None
    threshold_text: str | None = None
    filter_text: str | None = None
    label: str | None = None
    window_s: int = field(init=False)
    slide_s: int = field(init=False)

    def __post_init__(self):
        window_s = _seconds(self.window, "window")
        slide_s = window_s if self.slide is None else _seconds(self.slide, "slide")
        if slide_s > window_s:
            raise SpecError("slide", "a slide longer than its window leaves gaps")
        if self.comparison not in COMPARISONS:
            raise SpecError("comparison", f"comparison must be one of {COMPARISONS}")
        if self.min_count < 1:
            raise SpecError("min_count", "min_count must be at least 1")
        object.__setattr__(self, "window_s", window_s)
        object.__setattr__(self, "slide_s", slide_s)

    @property
    def tumbling(self) -> bool:
        return self.slide_s == self.window_s

    @property
    def condition(self) -> str:
        """The label published with every result row of this query."""
        if self.label is not None:
            return self.label
        column = self.filter_text if self.filter_text is not None else self.filter_column
        word = self.comparison_word if self.comparison_word is not None else self.comparison
        value = self.threshold_text if self.threshold_text is not None else str(self.threshold)
        return f"Data where {column} {word} {value}"

    def fingerprint(self) -> str:
        """A stable hash of everything that changes the results.

        Streaming checkpoints live under this hash so that a changed query
        never resumes the state of another.
        """
        d = asdict(self)
        d.pop("window")
        d.pop("slide")
        text = json.dumps(d, sort_keys=True, default=str)
        return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]

    def with_options(self, **changes) -> StatsSpec:
        base = {k: v for k, v in asdict(self).items() if k not in ("window_s", "slide_s")}
        base.update(window=self.window_s, slide=None if self.tumbling else self.slide_s)
        base.update(changes)
        return StatsSpec(**base)

    def check_columns(self, types: dict) -> None:
        """Fail early when a column is missing or of the wrong kind."""
        lower = {k.lower(): k for k in types}
        for what, name, numeric in (
            ("filter_column", self.filter_column, True),
            ("group_column", self.group_column, False),
            ("measure", self.measure, True),
            ("time_column", self.time_column, False),
        ):
            real = lower.get(name.lower())
            if real is None:
                raise SpecError(what, f"unknown {what} {name!r}")
            if numeric and not is_numeric(types[real]):
                raise SpecError(what, f"{what} {name!r} is not numeric")

    @classmethod
    def from_args(
        cls,
        window: str,
        slide: str,
        kind: str,
        filter_column: str,
        threshold: str,
        group_column: str,
        measure: str,
        comparison: str,
        columns: dict | None = None,
        **options,
    ) -> StatsSpec:
        """Build a query from the eight positional strings of the command line.

        As on the command line, a window kind other than ``tumbling`` means
        sliding and a comparison word other than ``greater`` or ``less``
        (case-insensitive) means equal; the label keeps the word as typed.
        Both fallbacks raise a warning.  Column names match the trip schema
        case-insensitively.
        """
        if kind is None:
            raise SpecError("window_kind", "window kind is missing")
        window_s = parse_duration(window, "window")
        tumbling = kind.lower() == "tumbling"
        if not tumbling and kind.lower() != "sliding":
            warnings.warn(f"window kind {kind!r} is not tumbling: using sliding windows", stacklevel=2)
        slide_s = window_s if tumbling else parse_duration(slide, "slide")
        if slide_s > window_s:
            raise SpecError("slide", "a slide longer than its window leaves gaps")
        if not isinstance(threshold, str) or not _INTEGER.match(threshold):
            raise SpecError("threshold", f"threshold {threshold!r} is not an integer")
        word = comparison.lower() if isinstance(comparison, str) else ""
        canonical = word if word in ("greater", "less") else "equal"
        if word not in COMPARISONS:
            warnings.warn(
                f"comparison {comparison!r} is not greater, less or equal: comparing for equality",
                stacklevel=2,
            )
        types = columns if columns is not None else TRIP_TYPES
        lower = {k.lower(): k for k in types}

        def resolve(what: str, name: str, numeric: bool) -> str:
            real = lower.get(name.lower()) if isinstance(name, str) else None
            if real is None:
                raise SpecError(what, f"unknown {what} {name!r}")
            if numeric and not is_numeric(types[real]):
                raise SpecError(what, f"{what} {name!r} is not numeric")
            return real

        f_col = resolve("filter_column", filter_column, True)
        g_col = resolve("group_column", group_column, False)
        m_col = resolve("measure", measure, True)
        return cls(
            window=window_s,
            slide=None if tumbling else slide_s,
            filter_column=f_col,
            comparison=canonical,
            threshold=int(threshold.strip()),
            group_column=g_col,
            measure=m_col,
            comparison_word=comparison,
            threshold_text=threshold,
            filter_text=filter_column,
            **options,
        )


def flagship_spec(**options) -> StatsSpec:
    """The documented query: 120-minute tumbling windows of trip_distance per
    VendorID over trips with fewer than three passengers."""
    base = dict(
        window="120 minutes",
        slide=None,
        filter_column="passenger_count",
        comparison="less",
        threshold=3,
        group_column="VendorID",
        measure="trip_distance",
    )
    base.update(options)
    return StatsSpec(**base)


__all__ = ["StatsSpec", "SpecError", "parse_duration", "flagship_spec", "COMPARISONS"]
