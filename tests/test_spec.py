"""Query specifications: lengths, the eight-argument form, fingerprints."""

from __future__ import annotations

import warnings

import pytest

from wintally.spec import SpecError, StatsSpec, flagship_spec, parse_duration


@pytest.mark.parametrize("text,seconds", [("120 minutes", 7200), ("1 hour", 3600), ("7 days", 604800),
                                          ("2 WEEKS", 1209600), ("30 second", 30), ("1 Day", 86400)])
def test_durations(text, seconds):
    assert parse_duration(text) == seconds


@pytest.mark.parametrize("text", ["1 month", "0 minutes", "-5 minutes", " 120 minutes", "120minutes", "two hours",
                                  None, "1.5 hours"])
def test_bad_durations(text):
    with pytest.raises(SpecError) as e:
        parse_duration(text, "window")
    assert e.value.reason == "window"


def test_flagship_label_and_shape():
    s = flagship_spec()
    assert (s.window_s, s.slide_s, s.tumbling) == (7200, 7200, True)
    assert s.condition == "Data where passenger_count less 3"


def test_command_line_fallbacks_warn_and_keep_the_typed_words():
    with pytest.warns(UserWarning):
        s = StatsSpec.from_args("120 minutes", "60 minutes", "tumbling", "passenger_count", "3", "VendorID",
                                "trip_distance", "lesser")
    assert s.comparison == "equal" and s.condition == "Data where passenger_count lesser 3"
    with pytest.warns(UserWarning):
        s = StatsSpec.from_args("2 hours", "1 hour", "hopping", "extra", "1", "VendorID", "trip_distance", "Greater")
    assert (s.tumbling, s.slide_s, s.comparison) == (False, 3600, "greater")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        s = StatsSpec.from_args("120 minutes", "x", "Tumbling", "PASSENGER_COUNT", " 3 ", "vendorid",
                                "trip_distance", "LESS")
    assert (s.filter_column, s.group_column, s.threshold, s.comparison) == ("passenger_count", "VendorID", 3, "less")


@pytest.mark.parametrize("args,reason", [
    (("120 minutes", "60 minutes", None, "passenger_count", "3", "VendorID", "trip_distance", "less"), "window_kind"),
    (("1 month", "1 month", "tumbling", "passenger_count", "3", "VendorID", "trip_distance", "less"), "window"),
    (("60 minutes", "90 minutes", "sliding", "passenger_count", "3", "VendorID", "trip_distance", "less"), "slide"),
    (("120 minutes", "60 minutes", "tumbling", "passenger_count", "2.5", "VendorID", "trip_distance", "less"),
     "threshold"),
    (("120 minutes", "60 minutes", "tumbling", "store_and_fwd_flag", "3", "VendorID", "trip_distance", "less"),
     "filter_column"),
    (("120 minutes", "60 minutes", "tumbling", "passenger_count", "3", "nope", "trip_distance", "less"),
     "group_column"),
    (("120 minutes", "60 minutes", "tumbling", "passenger_count", "3", "VendorID", "tpep_pickup_datetime", "less"),
     "measure"),
])
def test_command_line_rejections(args, reason):
    with pytest.raises(SpecError) as e:
        StatsSpec.from_args(*args)
    assert e.value.reason == reason


def test_typed_form_refuses_unknown_words():
    with pytest.raises(SpecError):
        flagship_spec(comparison="lesser")
    with pytest.raises(SpecError):
        flagship_spec(window="60 minutes", slide="90 minutes")


def test_fingerprint_changes_with_anything_that_changes_results():
    base = flagship_spec().fingerprint()
    assert base == flagship_spec().fingerprint()
    others = [flagship_spec(threshold=4), flagship_spec(slide="60 minutes"), flagship_spec(measure="fare_amount"),
              flagship_spec(min_count=2), flagship_spec(comparison_word="LESS"), flagship_spec(exact_median=True)]
    assert len({base, *[o.fingerprint() for o in others]}) == 1 + len(others)
    assert flagship_spec(window=7200).fingerprint() == base
