"""Test column expressions on synthetic edge cases."""

import math
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from wagescope.functions.lists import item_set, join_sorted, list_count, split_list
from wagescope.functions.numeric import clip, finite, magnitude_bucket, rounded_percent
from wagescope.functions.parsing import null_if_marker, parse_date, parse_number
from wagescope.functions.text import level_rank, match_flag, normalize_code, strip


def evaluate(spark, function, values):
    table = pa.table(
        {
            "cell": pa.array(
                values, pa.string() if all(value is None for value in values) else None
            )
        }
    )
    return [
        result
        for (result,) in spark.createDataFrame(table)
        .select(function(F.col("cell")))
        .collect()
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parse_number,
            {" 12 ": 12, "+12.": 12, ".5": 0.5, "1e3": 1000, "\u00a0-2E-1\n": -0.2},
        ),
        (
            parse_number,
            dict.fromkeys(
                [
                    "1,000",
                    "12d",
                    "0x1p3",
                    "inf",
                    "NaN",
                    "1e999",
                    ".",
                    "1 2",
                    "٣",
                    "",
                    None,
                ]
            ),
        ),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29), "\t2024-05-01 ": date(2024, 5, 1)},
        ),
        (
            parse_date,
            dict.fromkeys(
                [
                    "2023-02-29",
                    "2024-05",
                    "2024-5-1",
                    "2024-05-01 10:00",
                    "0000-01-01",
                    None,
                ]
            ),
        ),
        (
            null_if_marker,
            {"": None, "N/A": None, "nan": None, "NAN": "NAN", " NA": " NA", " ": " "},
        ),
        (normalize_code, {" en\n": "EN", "straße": "STRASSE", None: None}),
        (list_count, {"a,,a, ": 2, " , ": 0, None: 0}),
        (
            lambda col: join_sorted(item_set(col)),
            {"b, a,b,B": "B, a, b", "😀,\uffff": "\uffff, 😀", None: ""},
        ),
        (
            lambda col: level_rank(col, ["S", "M"]),
            {"S": 1, "M": 2, "m": None, None: None},
        ),
        (
            lambda col: match_flag(col, lit("Österreich")),
            {" österreich ": 1, "Austria": 0, None: 0},
        ),
        (lambda col: match_flag(col, lit(None)), {"": 0, None: 1}),
        (finite, {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None}),
        (
            lambda col: clip(col, lit(0.0), lit(1.0)),
            {-1.0: 0, 0.5: 0.5, 2.0: 1, None: None},
        ),
        (lambda col: rounded_percent(col, lit(800)), {1: 0.12, 3: 0.38}),
    ],
)
def test_expression(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(" ,,\t\n\x85\u00a0\u3000\u200baZé😀", max_size=12),
        min_size=40,
        max_size=40,
    )
)
def test_strip_and_split_match_python(spark, texts):
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]
    expected = [
        [token.strip() for token in text.split(",") if token.strip()] for text in texts
    ]
    assert evaluate(spark, split_list, texts) == expected


def test_long_strings_are_parsed_without_truncation(spark):
    padding = " " * 300_000
    assert evaluate(spark, split_list, [f"a{padding}b{padding},{padding}c"]) == [
        [f"a{padding}b", "c"]
    ]
    assert evaluate(
        spark, parse_number, ["0" * 300_000 + "7", "7" * 300_000 + "x"]
    ) == [7, None]


def test_magnitude_buckets_cover_contiguous_ranges(spark):
    magnitudes = [1.07**power for power in range(-60, 60)]
    buckets = evaluate(
        spark,
        lambda col: magnitude_bucket(col, 4),
        sorted([*magnitudes, 0.0, *(-x for x in magnitudes)]),
    )
    runs = [
        bucket
        for index, bucket in enumerate(buckets)
        if index == 0 or bucket != buckets[index - 1]
    ]
    assert len(runs) == len(set(runs)) < len(buckets) / 2
