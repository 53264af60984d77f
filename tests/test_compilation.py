"""Tests for the fact table's business rules."""

import pytest

from outyears import Edition, ExportOptions
from outyears.operators.reshape import unpivot_amounts
from outyears.plans.compilation import edition_facts, ledger_all_vintages
from outyears.plans.exports import export_current_vintage, export_real_gdp
from outyears.schema import AUTHORITY, FACT_COLUMNS
from tests.builders import make_deflator_table, line, write_tables
from tests.compare import assert_same_rows, collect_rows

# Values from the 2022 deflator table: GDP in billions and the deflator index, followed by the
# published rebased index and real GDP at 2012 and 2022 prices.
PUBLISHED_GDP = {
    1940: (
        "98.2",
        "0.0771",
        0.06538885590704775,
        1273670557717.2502,
        1501784954604.4097,
    ),
    1948: (
        "261.9",
        "0.1269",
        0.10762445933338988,
        2063829787234.042,
        2433461702127.659,
    ),
    2012: ("16056.45", "1", 0.8481044864727334, 16056450000000, 18932160195000),
    2022: ("23499.7", "1.1791", 1, 19930201000763.293, 23499700000000),
    2026: (
        "27533.225",
        "1.2755",
        1.0817572724959716,
        21586221089768.72,
        25452313286946.293,
    ),
}

MANDATORY_DEFENSE_LINE = line(agency_code="007", x2020="1")


def test_real_gdp_matches_published_values_exactly(spark, tmp_path):
    deflator_rows = [
        (2022, fy, str(fy), gdp, index)
        for fy, (gdp, index, *_) in PUBLISHED_GDP.items()
    ]
    data_dir = write_tables(
        tmp_path, [], deflator_rows=make_deflator_table(deflator_rows)
    )
    result = export_real_gdp(spark, data_dir, export=ExportOptions(data_dir))
    actual = {fy: values[2:] for fy, *values in collect_rows(result)}
    assert actual == {fy: list(values[2:]) for fy, values in PUBLISHED_GDP.items()}

    [export_path] = tmp_path.glob("GDP*.csv")
    exported_rows = [
        record.split(",")[2:] for record in export_path.read_text().splitlines()[1:]
    ]
    assert exported_rows == [
        list(map(str, values[1:])) for values in PUBLISHED_GDP.values()
    ]


@pytest.mark.parametrize(
    ("other", "edition", "expected"),
    [
        (line(2010, bea_category="Discretionary"), Edition(), "BCA.security"),
        (
            line(2010, bea_category="Discretionary"),
            Edition(security_per_line=True),
            "BCA.non.security",
        ),
        (
            line(2010, bea_category="Discretionary"),
            Edition(from_year=2011),
            "BCA.non.security",
        ),
        (
            line(2010, AUTHORITY, bea_category="Discretionary"),
            Edition(),
            "BCA.non.security",
        ),
        (line(2010, bea_category="discretionary"), Edition(), "BCA.non.security"),
    ],
)
def test_any_discretionary_line_in_edition_enables_security_category(
    spark, tmp_path, other, edition, expected
):
    facts = export_current_vintage(
        spark, write_tables(tmp_path, [MANDATORY_DEFENSE_LINE, other]), edition
    )
    assert collect_rows(facts, "bca_original_security_category") == [(expected,)]


@pytest.mark.parametrize("anchors", [[], ["1.1", "1.2"], ["0"], ["n/a"]])
def test_invalid_anchor_year_fails_before_writing_output(spark, tmp_path, anchors):
    deflator_rows = [
        (2022, 1, "2021", "5", "1"),
        *((2022, 2, "2022", "5", index) for index in anchors),
    ]
    data_dir = write_tables(
        tmp_path,
        [MANDATORY_DEFENSE_LINE],
        deflator_rows=make_deflator_table(deflator_rows),
    )
    with pytest.raises(ValueError, match="anchor year"):
        ledger_all_vintages(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("edition", "years"),
    [
        (Edition(to_year=2014), [2005, 2014]),
        (Edition(index_base_year=2017), [2017, 2022]),
        (Edition(index_base_year=2022), [2022]),
    ],
)
def test_price_column_names_use_edition_years(spark, odd_dir, edition, years):
    price_columns = [
        f"{prefix}_gdp_{year}"
        for prefix in ("deflator_index", "amount_deflated")
        for year in years
    ]
    expected = [
        *FACT_COLUMNS,
        "line_id",
        "reporting_code",
        "grant_split",
        *price_columns,
    ]
    assert edition_facts(spark, odd_dir, edition).columns == expected


def test_fact_table_is_partitioned_by_release_and_never_overwritten(spark, tmp_path):
    data_dir = write_tables(tmp_path, [MANDATORY_DEFENSE_LINE, line(2019, x1990="2")])
    ledger_all_vintages(spark, data_dir, str(tmp_path))
    partitions = sorted(
        path.name for path in (tmp_path / "facts/budget_type=outlays").iterdir()
    )
    assert partitions == ["base_year=2019", "base_year=2022"]
    with pytest.raises(Exception, match="already exists"):
        ledger_all_vintages(spark, data_dir, str(tmp_path))


def test_unpivot_detects_year_columns_by_name(spark):
    lines = spark.createDataFrame(
        [("2", "kept", None, "9")],
        "x2031 string, x12 string, x1950 string, note string",
    )
    assert_same_rows(
        collect_rows(unpivot_amounts(lines)),
        [("kept", "9", 1950, 0.0), ("kept", "9", 2031, 2000.0)],
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"from_year": 2020, "to_year": 2019},
        {"from_year": 2007},
        {"budget_type": "receipts"},
    ],
)
def test_rejects_invalid_edition_settings(settings):
    with pytest.raises(ValueError):
        Edition(**settings)
