"""Weighted naive Bayes classifier for a line's spending category, using names, codes and amounts.

The model is a table of per-feature scores. It grows with the number of accounts, so it is stored
and joined like any other table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.functions.numbers import dollars, sum_if
from outyears.functions.text import pad_code
from outyears.operators.joins import null_safe_join
from outyears.operators.reshape import with_amounts_at_offsets, year_cells
from outyears.operators.series import array_sum, sum_arrays
from outyears.schema import (
    ACCOUNT_KEY,
    ACTUALS_LAG_YEARS,
    BEA_CATEGORIES,
    FIRST_VINTAGE,
)

# Weight per feature type. Features that identify a specific line outweigh the generic ones,
# which determine the prediction only for unseen accounts.
FEATURE_WEIGHTS = {
    "prior": 1.0,
    "line": 2.0,
    "account_subfunction": 1.0,
    "account": 0.5,
    "name": 0.7,
    "subfunction": 0.4,
    "sign": 0.3,
    "word": 0.4,
}
# Pseudo-counts added to each feature, distributed according to the class priors.
SMOOTHING = {"word": 30.0, "subfunction": 30.0}
DEFAULT_SMOOTHING = 0.2
# Exponential decay per vintage, so a reclassified account is predicted in its new category.
DECAY = 0.5


def fit_category_model(lines: DataFrame, last_vintage: int) -> DataFrame:
    """Train on the lines up to ``last_vintage`` that have a valid category.

    Returns:
        ``kind``, ``feature`` and ``evidence``, an array with one score per ``BEA_CATEGORIES`` entry.
    """
    category = F.col("bea_category")
    kind = F.col("kind")
    train_df = lines.filter(
        (F.col("base_year") <= last_vintage) & category.isin(*BEA_CATEGORIES)
    )
    weighted = train_df.withColumn(
        "weight", F.pow(F.lit(DECAY), last_vintage - F.col("base_year"))
    )
    counts = F.array(*(sum_if(category == label, "weight") for label in BEA_CATEGORIES))
    class_counts = [(count or 0) + 1 for count in weighted.agg(counts).first()[0]]
    priors = [count / sum(class_counts) for count in class_counts]

    features = (
        _explode_features(weighted)
        .groupBy("kind", "feature")
        .agg(counts.alias("counts"))
    )
    smoothing = F.coalesce(_lookup_by_kind(SMOOTHING), F.lit(DEFAULT_SMOOTHING))

    def log_score(class_index: int, prior: float) -> Column:
        prob = (F.col("counts")[class_index] + smoothing * prior) / (
            F.col("lines") + smoothing
        )
        lift = F.when(kind == "prior", prob).otherwise(prob / prior)
        return _lookup_by_kind(FEATURE_WEIGHTS) * F.log(lift)

    return features.withColumn("lines", array_sum(F.col("counts"))).select(
        kind,
        "feature",
        F.array(*(log_score(*item) for item in enumerate(priors))).alias("evidence"),
    )


def predict_categories(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``line_id``, ``bea_category`` (not used for prediction) and ``predicted_category``."""
    features = _explode_features(lines).select(
        "line_id", "bea_category", "kind", "feature"
    )
    # The prior and the three signs are hot keys shared by all lines. To avoid skew, broadcast those
    # four rows, then give the matched features a per-line join key that matches nothing.
    hot_keys = model.filter(F.col("kind").isin("prior", "sign")).toDF(
        "kind", "feature", "known"
    )
    features = features.join(
        F.broadcast(hot_keys), ["kind", "feature"], "left"
    ).withColumn(
        "feature",
        F.when(F.col("known").isNull(), F.col("feature")).otherwise(F.col("line_id")),
    )
    scores = (
        null_safe_join(features, model, ["kind", "feature"], "left")
        .withColumn("evidence", F.coalesce("known", "evidence"))
        .groupBy("line_id", "bea_category")
        .agg(sum_arrays("evidence", len(BEA_CATEGORIES)).alias("scores"))
    )
    argmax = F.coalesce(
        F.array_position("scores", F.array_max("scores")).cast("int"), F.lit(1)
    )
    predicted = F.element_at(F.lit(list(BEA_CATEGORIES)), argmax)
    return scores.select(
        "line_id", "bea_category", predicted.alias("predicted_category")
    )


def _explode_features(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per feature, with a ``kind`` and a hashed ``feature``."""
    name = F.lower("account_name")
    subfunction = pad_code(F.col("subfunction_code"))
    # Amounts for years that are closed in every release identify a line across releases.
    closed_years = range(
        FIRST_VINTAGE - ACTUALS_LAG_YEARS - 2, FIRST_VINTAGE - ACTUALS_LAG_YEARS + 1
    )
    history = F.transform(year_cells(lines, closed_years), dollars)
    feature_inputs = {
        "prior": [F.lit(0)],
        "line": [*ACCOUNT_KEY, "budget_type", subfunction, "grant_split", history],
        "account_subfunction": [*ACCOUNT_KEY, subfunction],
        "account": ACCOUNT_KEY,
        "name": ["agency_code", name],
        "subfunction": [subfunction],
        "sign": [F.signum("request")],
    }

    def hash_feature(kind: str, *values: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(*values).alias("feature"))

    words = F.array_distinct(
        F.regexp_extract_all(F.coalesce(name, F.lit("")), F.lit(r"\p{L}+"), 0)
    )
    features = F.concat(
        F.array(
            *(hash_feature(kind, *values) for kind, values in feature_inputs.items())
        ),
        F.transform(words, lambda word: hash_feature("word", word)),
    )
    return with_amounts_at_offsets(lines, request=0).select("*", F.inline(features))


def _lookup_by_kind(values: dict[str, float]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in values.items())
    )
