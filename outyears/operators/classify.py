"""Classify lines by budget function, defense flag and spending-cap category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.operators.columns import pad_code_columns
from outyears.operators.reshape import pad_subfunction
from outyears.schema import BUDGET_TYPES, DISCRETIONARY

FUNCTION_COLUMNS = ("subfunction_code", "function_code", "function_title")

DEFENSE_FUNCTION = "050"
SECURITY_LABEL = "BCA.security"

# The Budget Control Act's original security category: the departments of defense, homeland
# security and veterans affairs, one bureau, one account, and international affairs.
SECURITY_AGENCIES = ("007", "024", "029")
SECURITY_BUREAU = "National Nuclear Security Administration"
SECURITY_ACCOUNT = "Intelligence Community Management Account"
SECURITY_FUNCTION = "150"


def build_function_lookup(functions: DataFrame) -> DataFrame:
    """Build the subfunction-to-function lookup table, with both codes zero-padded."""
    return pad_code_columns(functions.select(*FUNCTION_COLUMNS))


def with_budget_function(lines: DataFrame, functions: DataFrame) -> DataFrame:
    """Zero-pad ``subfunction_code`` and add the function code and title (null if unmatched)."""
    return pad_subfunction(lines).join(
        build_function_lookup(functions), "subfunction_code", "left"
    )


def is_defense() -> Column:
    return F.col("function_code") == DEFENSE_FUNCTION


def is_discretionary() -> Column:
    return F.col("bea_category") == DISCRETIONARY


def with_defense_labels(lines: DataFrame) -> DataFrame:
    """Add the defense flag and the revised cap category, defined as discretionary defense."""
    is_capped = is_defense() & is_discretionary()
    return lines.withColumns(
        {
            "national_defense_yes_or_no": _label_when(is_defense(), "yes", "no"),
            "bca_revised_defense_category": _label_when(
                is_capped, "BCA.defense", "BCA.non.defense"
            ),
        }
    )


def security_category(in_scope: Column) -> Column:
    """Return the original cap category. Requires the ``function_code`` column.

    ``in_scope`` has two definitions: ``is_discretionary`` evaluates each line individually, while
    ``any_discretionary`` evaluates its whole budget type and so includes mandatory lines too.
    """
    is_security = (
        F.col("agency_code").isin(*SECURITY_AGENCIES)
        | (F.col("bureau_name") == SECURITY_BUREAU)
        | (F.col("account_name") == SECURITY_ACCOUNT)
        | (F.col("function_code") == SECURITY_FUNCTION)
    )
    return _label_when(in_scope & is_security, SECURITY_LABEL, "BCA.non.security")


def any_discretionary(
    lines: DataFrame, budget_types: Sequence[str] = BUDGET_TYPES
) -> Column:
    """Return whether ``lines`` has any discretionary line of the current row's budget type.

    Each EXISTS subquery stops at its first match, which avoids a second full scan of the ledger.
    """
    discretionary = lines.filter(is_discretionary())
    type_filters = [F.col("budget_type") == budget_type for budget_type in budget_types]
    return F.coalesce(
        *(F.when(cond, discretionary.filter(cond).exists()) for cond in type_filters)
    )


def classify(lines: DataFrame, functions: DataFrame) -> DataFrame:
    """Add the budget function, the defense labels and both variants of the security category."""
    return with_defense_labels(with_budget_function(lines, functions)).withColumns(
        {
            "bca_original_security_category": security_category(
                any_discretionary(lines)
            ),
            "security_category_rowwise": security_category(is_discretionary()),
        }
    )


def _label_when(condition: Column, true_label: str, false_label: str) -> Column:
    """Map a condition to a label. Null, e.g. from an unmatched subfunction, counts as false."""
    return F.when(condition, true_label).otherwise(false_label)
