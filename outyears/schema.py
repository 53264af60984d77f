"""Column groups, constants and table schemas.

A *vintage* (``base_year``) is one year's edition of the ledger, and a *release* is a vintage and a
budget type. A *line* is a sheet row with one text cell per fiscal year (``fy``). A *fact* is a line
and a year whose amount is not zero.
"""

AUTHORITY = "budget.authority"
OUTLAYS = "outlays"
BUDGET_TYPES = (AUTHORITY, OUTLAYS)

# Releases have had one consistent layout since this vintage; earlier ones are not supported.
FIRST_VINTAGE = 2008
LATEST_VINTAGE = 2022
VINTAGES = range(FIRST_VINTAGE, LATEST_VINTAGE + 1)

FIRST_OUTLAY_YEAR = 1962
FIRST_AUTHORITY_YEAR = 1976

# A vintage reports actuals up to two years before its base year, and plans for at most five years
# after it.
ACTUALS_LAG_YEARS = 2
PLAN_HORIZON = 5

DISCRETIONARY = "Discretionary"
BEA_CATEGORIES = (DISCRETIONARY, "Mandatory", "Net interest")
BUDGET_STATUSES = ("On-budget", "Off-budget")

# The quarter between fiscal years 1976 and 1977. It is not part of either and produces no facts.
TRANSITION_QUARTER = "tq"
YEAR_COLUMN_PATTERN = "x[0-9]{4}"

RELEASE_KEY = ("budget_type", "base_year")
ACCOUNT_KEY = ("agency_code", "bureau_code", "account_code")
ACCOUNT_NAME_COLUMNS = ("agency_name", "bureau_name", "account_name")

# Metadata columns added during ingestion. They are not part of the published data.
INGESTION_COLUMNS = ("line_id", "received_at", "file_id", "sheet_row")

IDENTIFIER_COLUMNS = (
    "agency_code",
    "agency_name",
    "bureau_code",
    "bureau_name",
    "account_code",
    "account_name",
    "treasury_agency_code",
    "reporting_code",
    "subfunction_code",
    "subfunction_title",
    "bea_category",
    "grant_split",
    "on_or_off_budget",
)

# The leading columns of the fact table. Further identifiers follow, then the price columns.
FACT_COLUMNS = (
    "budget_type",
    "base_year",
    "function_code",
    "function_title",
    "subfunction_code",
    "subfunction_title",
    "agency_code",
    "agency_name",
    "bureau_code",
    "bureau_name",
    "account_code",
    "account_name",
    "treasury_agency_code",
    "bea_category",
    "on_or_off_budget",
    "current_year_math",
    "enacted_category",
    "national_defense_yes_or_no",
    "bca_revised_defense_category",
    "bca_original_security_category",
    "fy",
    "amount",
)
PRICE_PREFIXES = ("deflator_index_gdp_", "amount_deflated_gdp_")

# Names reserved for the derived columns that jobs add to a line.
DERIVED_COLUMNS = (
    *(name for name in FACT_COLUMNS if name not in (*RELEASE_KEY, *IDENTIFIER_COLUMNS)),
    *"columns years cells index cell price_level real_amount digest verdict broken_rules".split(),
)

# The partition column of an append-only line table. It is dropped on read.
APPEND_NUMBER_COLUMN = "append_no"

# Line tables are omitted: they gain a column every year, so their schema is merged from all their
# files.
TABLE_SCHEMAS = {
    "ledger_workbooks": "file_id bigint, file_path string, fetched_at timestamp, content binary",
    "ledger_csv_files": "file_id bigint, file_path string, fetched_at timestamp, content string",
    "deflator_rows": (
        "row_id bigint, table_base_year int, sheet_row int,"
        " col_a string, col_b string, col_c string, col_d string"
    ),
    "deflator_workbooks": "file_path string, content binary",
    "deflator_links": "hyperlink string, list_position int",
    "budget_functions": "subfunction_code string, function_code string, function_title string",
    "department_codes": "department_code string, name_of_agency string",
    "title_crosswalk": (
        "crx_account string, source string, bureau_name string,"
        " public_law_title string, notes string"
    ),
    "lookup_files": "file_name string, content string",
}


def reported_years(latest_vintage: int) -> range:
    """Return all fiscal years covered by the releases up to this vintage."""
    return range(FIRST_OUTLAY_YEAR, latest_vintage + PLAN_HORIZON + 1)


def build_ledger_schema(latest_vintage: int = LATEST_VINTAGE) -> str:
    """Build the ``ledger_lines`` DDL schema with every year column ``latest_vintage`` can fill."""
    years = reported_years(latest_vintage)
    string_columns = [
        *IDENTIFIER_COLUMNS,
        TRANSITION_QUARTER,
        *(f"x{year}" for year in years),
    ]
    metadata_ddl = (
        "line_id bigint, base_year int, budget_type string, received_at timestamp"
    )
    return ", ".join([metadata_ddl, *(f"{name} string" for name in string_columns)])
