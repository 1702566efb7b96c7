"""Tests for parsing raw lines and CSV sheets. All lines, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from tastekin.operators.ratings import get_latest_ratings
from tastekin.sources import sheet
from tests.support import assert_same_rows, create_df

LINES = {
    "1\t2\t3\t881250949": (1, 2, 3.0),
    " 7 \t 8 \t 2.5\r": (7, 8, 2.5),
    "\x00+0000000000000000000007\x1f\t-8\t.5e1": (7, -8, 5.0),
    f"{-(2**63)}\t{2**63 - 1}\t1.": (-(2**63), 2**63 - 1, 1.0),
    "user\titem\trating": "skipped",
    "": "skipped",
    "1.0\t2\t3": "skipped",
    "\xa01\t2\t3": "skipped",
    "\x7f1\t2\t3": "skipped",
    "١\t2\t3": "skipped",
    "1\u2028\t2\t3": "skipped",
    f"{2**63}\t2\t3": "skipped",
    "3": "bad_movie",
    "3\tx\t9": "bad_movie",
    "3\t\t4": "bad_movie",
    "3\t4": "bad_rating",
    "3\t4\tNaN": "bad_rating",
    "3\t4\tInfinity": "bad_rating",
    "3\t4\t4f": "bad_rating",
    "3\t4\t0x4p0": "bad_rating",
    "3\t4\t" + "4" * 50_000 + "x": "bad_rating",
    "3\t4\t0.99": "out_of_range",
    "3\t4\t1e999": "out_of_range",
}


def numbered(spark, lines):
    return create_df(spark, enumerate(lines), "line_id BIGINT, line STRING")


def test_parses_ratings_and_titles_from_sheet(spark):
    records = ["id,title,rating", "1,Old name,5", '2,"Crow, A",', "3,Warmth", "4,Sun,0"]
    lines_df = numbered(spark, [*records, "1,New name", '"5", ,"2.5"', "6,Ten,10", ""])
    assert_same_rows(
        sheet.parse_sheet_ratings(lines_df, user_id=77),
        [(1, 77, 1, 5.0), (6, 77, 5, 2.5)],
    )
    expected_titles = {1: "New name", 2: "Crow, A", 3: "Warmth", 4: "Sun", 6: "Ten"}
    assert_same_rows(sheet.parse_sheet_titles(lines_df), expected_titles.items())
