"""Document quality rules and host-level filtering.

If most of a host's documents fail the rules, all of its documents are dropped. Its failure rate is
first shrunk towards a beta prior fitted to all hosts, so that a few bad pages do not get a small
host rejected. Verdicts for the few *large* hosts are broadcast to avoid shuffling on skewed keys.

Null text is treated as empty and fails as too short. A document without a host gets no host
verdict. All rows are counted, including duplicates and null ids. A rate exactly at a threshold
passes. Other columns are ignored, and empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.llm.ragged import Ragged
from outyears.llm.tasks import make_text_udf, make_struct_array
from outyears.llm.words import in_repeated_window, split_words
from outyears.sources.scratch import materialize

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Lower and upper bounds on the prior's strength, as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)

# A large host has more than 1 / MAX_LARGE_HOSTS of the documents, so their count stays below this.
MAX_LARGE_HOSTS = 4096
MAX_BROADCAST_BYTES = 2**23

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. Percentages are relative to a document's word count.

    Too few words or too many repeated words are *base* failures, which drop the document itself.
    Too many symbols or duplicate lines only count towards its host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 5
    max_host_rate: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        is_repetitive = _exceeds_percent(
            metrics, "n_repeat_words", self.max_repeat_percent
        )
        return (metrics["n_words"] < self.min_words) | is_repetitive

    def any_failed(self, metrics: Column) -> Column:
        return (
            self.base_failed(metrics)
            | _exceeds_percent(metrics, "n_symbols", self.max_symbol_percent)
            | _exceeds_percent(metrics, "n_dup_lines", self.max_dup_line_percent)
        )


def apply_host_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules on each row of ``doc_id``, ``text`` and ``source`` (a host name or URL).

    Returns:
        ``doc_id``, the ``METRIC_NAMES`` columns, ``base_failed``, ``kept``, ``host`` and its
        smoothed ``host_rate``.
    """
    doc_metrics = materialize(_compute_document_metrics(docs), "measures")
    base_failed = rules.base_failed(F.col("measures"))
    return _join_host_verdicts(
        doc_metrics, _compute_host_verdicts(doc_metrics, rules)
    ).select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("rejected")).alias("kept"),
        "host",
        "host_rate",
    )


def filter_by_host_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``apply_host_rules`` marks as ``kept``, with all their columns.

    No text is shuffled unless the rejected host names exceed ``MAX_BROADCAST_BYTES`` in total.
    """
    verdicts = evaluate_hosts(docs, rules)
    host = extract_host(F.col("source"))
    rejected_hosts = verdicts.filter("rejected").select("host")
    broadcast_bytes = rejected_hosts.agg(F.sum(F.octet_length("host"))).first()[0] or 0
    if broadcast_bytes <= MAX_BROADCAST_BYTES:
        accepted_docs = docs.join(
            F.broadcast(rejected_hosts), host == rejected_hosts["host"], "left_anti"
        )
    else:
        keyed_docs = docs.select(host.alias("host"), F.struct("*").alias("row"))
        accepted_docs = (
            _join_host_verdicts(keyed_docs, verdicts)
            .filter(~F.col("rejected"))
            .select("row.*")
        )
    return accepted_docs.filter(~rules.base_failed(text_metrics()))


def evaluate_hosts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality statistics and a verdict for each host.

    Returns:
        ``host``, ``documents``, ``failures``, smoothed ``host_rate``, ``rejected`` and ``large``.
    """
    return _compute_host_verdicts(_compute_document_metrics(docs), rules)


def extract_host(source: Column) -> Column:
    """Extract the lower-case host, without ``www.``, from a URL or host name. Null if absent."""
    return F.nullif(F.regexp_extract(F.lower(source), _HOST_PATTERN, 1), F.lit(""))


def text_metrics() -> Column:
    """Return a struct of the ``METRIC_NAMES`` metrics for the ``text`` column.

    The metrics count words, characters in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words in a ``REPEAT_WINDOW``-word sequence that occurs more than once.
    """
    return make_text_udf(
        lambda: _compute_batch_metrics,
        ", ".join(f"{name} long" for name in METRIC_NAMES),
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior over the hosts' true failure rates.

    Uses Kleinman's (1973) method-of-moments estimator: variance in the rates beyond sampling noise
    is attributed to real differences between hosts.
    """
    n = F.col("documents").cast("double")
    k = F.col("failures").cast("double")
    totals = host_stats.agg(
        F.count("*"), F.sum(n), F.sum(k), F.sum(n * n), F.sum(k * k / n)
    ).first()
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = totals
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not n_failures or n_failures == n_docs:
        return float(bool(n_failures)), max_strength
    mean = n_failures / n_docs
    overdispersion = (weighted_sum_sq_rates - n_failures * mean) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    dispersion_scale = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    if overdispersion <= 0 or dispersion_scale <= 0:
        return mean, max_strength
    return mean, min(
        max(dispersion_scale / overdispersion - 1, min_strength), max_strength
    )


def _compute_document_metrics(docs: DataFrame) -> DataFrame:
    host = extract_host(F.col("source"))
    return docs.select("doc_id", host.alias("host"), text_metrics().alias("measures"))


def _compute_host_verdicts(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    by_host = doc_metrics.filter(F.col("host").isNotNull()).groupBy("host")
    failure_count = F.count_if(rules.any_failed(F.col("measures")))
    host_stats = by_host.agg(
        F.count("*").alias("documents"), failure_count.alias("failures")
    )
    host_stats = materialize(host_stats, "hosts")
    mean, strength = estimate_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    # Check the raw rate too, so the prior alone cannot reject a good host in a low-quality corpus.
    is_rejected = (
        F.least(smoothed_rate, F.col("failures") / F.col("documents"))
        > rules.max_host_rate
    )
    total_docs = host_stats.agg(F.sum("documents")).first()[0] or 0
    is_large = F.col("documents") > total_docs // MAX_LARGE_HOSTS
    return host_stats.withColumns(
        {"host_rate": smoothed_rate, "rejected": is_rejected, "large": is_large}
    )


def _join_host_verdicts(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join each row to the verdict for its ``host``. Only rows from small hosts are shuffled."""
    joined = df.join(F.broadcast(verdicts.filter("large")), "host", "left")
    is_resolved = F.col("large").isNotNull() | F.col("host").isNull()
    small_host_rows = (
        joined.filter(~is_resolved).select(df.columns).join(verdicts, "host")
    )
    return (
        joined.filter(is_resolved)
        .unionByName(small_host_rows)
        .fillna({"rejected": False})
    )


def _exceeds_percent(metrics: Column, name: str, percent: int) -> Column:
    return 100 * metrics[name] > percent * metrics["n_words"]


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    text_bytes = words.text.values
    word_bytes = Ragged.of_lengths(text_bytes, words.ends - words.starts).joined(
        words.hashes.offsets
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return make_struct_array(
        n_words=words.hashes.lengths(),
        word_chars=word_bytes.lengths() - words.text.count((text_bytes & 0xC0) == 0x80),
        n_symbols=words.text.count(is_symbol[text_bytes]),
        n_dup_lines=[
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        n_repeat_words=words.hashes.count(
            in_repeated_window(words.hashes, REPEAT_WINDOW)
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
