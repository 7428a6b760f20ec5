"""Tests for the arithmetic, distance, surrogate key, text and URL functions."""

from __future__ import annotations

import hashlib
import math
import re

import pytest

from tests.support import evaluate
from vitrine.functions import arithmetic, geo, keys, urls
from vitrine.functions.expressions import quote_text


def evaluate_on_strings(spark, strings, *expressions):
    return evaluate(spark, "t STRING", [(value,) for value in strings], *expressions)


def test_arithmetic_handles_nulls_and_zeros(spark):
    expressions = (
        arithmetic.safe_add("a", "b"),
        arithmetic.safe_divide("a", "b"),
        arithmetic.log_natural("b"),
    )
    actual = evaluate(
        spark, "a INT, b INT", [(3, 1), (3, 0), (3, -2), (None, None)], *expressions
    )
    assert actual == [(4, 3.0, 0.0), (3, None, None), (1, -1.5, None), (0, None, None)]


def test_width_bucket_includes_lower_bound(spark):
    rows = [(-1e9,), (9.99,), (10.0,), (19.99,), (20.0,), (49.99,), (50.0,), (None,)]
    assert evaluate(
        spark, "x DOUBLE", rows, arithmetic.width_bucket("x", 10, 50, 4)
    ) == [0, 0, 1, 1, 2, 4, 5, None]


def test_haversine_distance_for_identical_distant_and_antipodal_points(spark):
    point_pairs = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 90.0, 0.0),
        (-87.5, 0.0, 87.5, 180.0),
    ]
    distances = (
        geo.haversine_distance("a", "b", "c", "d", unit) for unit in ("mi", "km")
    )
    miles, kilometres = zip(
        *evaluate(
            spark, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", point_pairs, *distances
        )
    )
    assert miles == pytest.approx([0, 3961 * math.pi / 2, 3961 * math.pi])
    assert kilometres == pytest.approx([distance * 1.60934 for distance in miles])


def test_only_legacy_surrogate_key_treats_null_as_empty(spark):
    key_exprs = keys.surrogate_key("n", "t"), keys.surrogate_key(
        "n", "t", nulls_as_empty=True
    )
    non_empty, empty, null = evaluate(
        spark, "n INT, t STRING", [(-1, "é"), (-1, ""), (-1, None)], *key_exprs
    )
    assert set(non_empty) == {hashlib.md5("-1-é".encode()).hexdigest()}
    assert null[0] != empty[0]
    assert null[1] == empty[1]


def test_extracts_url_host_path_and_parameter(spark):
    expected = {
        "https://a.example:80/x/y?k.=1&z=2#f": ("a.example:80", "x/y", "1"),
        "a.example?kk.=2#f": ("a.example", "", "2#f"),
        "a.example": ("a.example", "a.example", None),
        "android-app://app.example/?k.=&kx=3": ("app.example", "/app.example/", None),
        None: (None, None, None),
    }
    actual = evaluate_on_strings(
        spark,
        expected,
        urls.url_host("t"),
        urls.url_path("t"),
        urls.url_parameter("t", "k."),
    )
    assert actual == list(expected.values())


def test_quote_text_round_trips_special_characters(spark):
    text = "it's a \\ and a \\n"
    assert evaluate_on_strings(spark, [""], quote_text(text)) == [text]
