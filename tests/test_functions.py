"""Example-based and property-based tests for column expressions."""

import csv
import io
import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outyears.functions.delimited import csv_fields, split_csv_records
from outyears.functions.fiscal import budget_stage, index_base_year, label_year
from outyears.functions.headers import column_names
from outyears.functions.numbers import as_plain_text, dollars, plain_number
from outyears.functions.text import (
    clean_name,
    row_fingerprint,
    pad_code,
    remove_first,
    trigrams,
)
from outyears.settings import INDEX_BASE_YEARS
from tests import brute_force

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)

CASES = {
    "dollars": (
        dollars,
        {
            "1,234": 1234e3,
            "-5,000": -5e6,
            "$12.5": 12500,
            "(7)": 7000,
            "1e3": 1e6,
            "12abc": 12000,
            ".5": 500,
            "-$5": 5000,
            "\N{MINUS SIGN}5": 5000,
            "1.5,3": 1500,
            ".....": 0,
            "": 0,
            None: 0,
            "9" * 25: 1e25 * 1000,
        },
    ),
    "plain_number": (
        plain_number,
        {
            "1.5": 1.5,
            "+2e1": 20,
            "-.5": -0.5,
            "1,204.5": None,
            "NaN": None,
            "1d": None,
            "1\n": None,
        },
    ),
    "label_year": (
        label_year,
        {
            "2021 estimate": 2021,
            "1946 1/": 1946,
            "1948*": None,
            "TQ": None,
            "Fiscal Year": None,
            "9" * 12: None,
        },
    ),
    "pad_code": (
        pad_code,
        {"51": "051", "1234": "1234", " 7": "0 7", "": "000", None: None},
    ),
    "remove_first": (lambda text: remove_first(text, "x"), {"x19x": "19x", "19": "19"}),
    "clean_name": (
        clean_name,
        {" A \tB\r\n": "a b", "ÉCOLE": "École", " \n": None, None: None},
    ),
    "trigrams": (
        trigrams,
        {
            "aaaa": ["aaa"],
            "ab": [],
            "a\U0001f3dbb c": ["a\U0001f3dbb", "\U0001f3dbb ", "b c"],
        },
    ),
    "budget_stage": (
        budget_stage,
        {-9: "actual", -2: "actual", -1: "enacted", 0: "PBR", 1: "FYDP", None: None},
    ),
    "index_base_year": (
        lambda vintage: index_base_year(vintage, INDEX_BASE_YEARS),
        {
            2007: None,
            2010: 2000,
            2011: 2005,
            2014: 2005,
            2019: 2009,
            2020: 2012,
            2024: 2012,
        },
    ),
}


def evaluate(spark, expression, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expression, cases = CASES[name]
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_dollars_fast_paths_match_reference(spark):
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("07-+,.e :", repeat=n)
    ]
    assert evaluate(spark, dollars, texts) == [
        brute_force.dollars(text) for text in texts
    ]


@few_examples
@given(st.lists(st.floats(allow_nan=False) | st.floats(1e6, 1e22), min_size=50))
def test_exported_numbers_round_trip_exactly(spark, numbers):
    assert [float(text) for text in evaluate(spark, as_plain_text, numbers)] == numbers


def test_headers_are_normalised_and_unique(spark):
    cases = [
        ("Function.Code", "function_code"),
        (" On- or Off- Budget\n", "on_or_off_budget"),
        ("1976", "x1976"),
        (None, "x"),
        ("É", "x_2"),
        ("Note", "note"),
        ("NOTE", "note_2"),
        ("note 2", "note_2_2"),
        ("note", "note_3"),
    ]
    header, expected = map(list, zip(*cases))
    assert evaluate(spark, column_names, [header]) == [expected]


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    digests = spark.createDataFrame(rows * 2, "x string, y string").select(
        row_fingerprint(["x", "y"])
    )
    assert digests.distinct().count() == len(rows)


@few_examples
@given(
    st.lists(st.lists(st.lists(st.text('a1 ,"\n\r\\\t'), min_size=1)), min_size=5),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parsing_matches_standard_library(spark, files, line_ending):
    texts = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(records)
        texts.append(buffer.getvalue())
    parsed = evaluate(
        spark, lambda text: F.transform(split_csv_records(text), csv_fields), texts
    )
    assert parsed == [brute_force.parse_csv_rows(text) for text in texts]


def test_long_csv_records_do_not_cause_stack_overflow(spark):
    record = ",".join(['"' + 'a""' * 50_000 + '"', *["1"] * 50_000])
    [[fields]] = evaluate(
        spark, lambda text: F.transform(split_csv_records(text), csv_fields), [record]
    )
    assert fields == ['a"' * 50_000, *["1"] * 50_000]
