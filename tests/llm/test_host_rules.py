import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from outyears.llm import host_rules
from outyears.llm.host_rules import (
    METRIC_NAMES,
    apply_host_rules,
    estimate_beta_prior,
    evaluate_hosts,
    filter_by_host_rules,
)
from outyears.llm.queries import host_quality_rules
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_words,
    read_table_rows,
    words_of,
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return doc_id, *metrics, failed


def make_crawl_rows(hosts: dict[str | None, tuple[int, int]]) -> list[tuple]:
    """Build document rows from a mapping of host to ``(num_good, num_spam)`` counts."""
    texts = [
        (" ".join(make_random_words(i, 30)) if i < num_good else "buy now", host)
        for host, (num_good, num_spam) in hosts.items()
        for i in range(num_good + num_spam)
    ]
    return [(doc_id, text, "en", host) for doc_id, (text, host) in enumerate(texts)]


def test_metrics_match_reference_on_sample_documents(spark, small_dir):
    result = host_quality_rules(spark, small_dir).toArrow()
    expected = [
        reference_metrics(*row)
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        collect_rows(result, "doc_id", *METRIC_NAMES, "base_failed"), expected
    )
    assert all(
        kept != failed for kept, failed in collect_rows(result, "kept", "base_failed")
    )


def test_metrics_match_reference_on_edge_cases(spark):
    docs = documents(spark, make_edge_case_rows())
    result = apply_host_rules(docs).toArrow()
    expected = [reference_metrics(*row[:2]) for row in make_edge_case_rows()]
    assert_same_rows(
        collect_rows(result, "doc_id", *METRIC_NAMES, "base_failed"), expected
    )
    filtered_df = filter_by_host_rules(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        collect_rows(filtered_df, "doc_id"),
        collect_rows(result.filter(result["kept"]), "doc_id"),
    )


def test_text_exactly_at_threshold_passes(spark):
    repeated = make_random_words(1, 5)
    texts = [
        make_random_words(2, 10),
        make_random_words(2, 9),
        repeated + make_random_words(3, 40) + repeated,
        repeated + make_random_words(3, 39) + repeated,
    ]
    result = apply_host_rules(documents(spark, list(enumerate(map(" ".join, texts)))))
    assert dict(collect_rows(result, "doc_id", "kept")) == {
        0: True,
        1: False,
        2: True,
        3: False,
    }


def test_rejects_spam_host_but_keeps_small_sample_host(spark):
    hosts = {f"site{i}.example": (18, 2) for i in range(60)}
    hosts |= {"https://WWW.Spam.example:8080/a?b": (2, 20), "spam.example": (2, 20)}
    hosts |= {"unlucky.example": (1, 2), None: (1, 30)}
    docs = documents(spark, make_crawl_rows(hosts))
    host_results = {row.host: row for row in evaluate_hosts(docs).collect()}
    assert [host for host, row in host_results.items() if row.rejected] == [
        "spam.example"
    ]
    assert 0.1 < host_results["unlucky.example"].host_rate < 0.5

    retained_counts = Counter(
        source for (source,) in collect_rows(filter_by_host_rules(docs), "source")
    )
    assert retained_counts == {
        host: num_good
        for host, (num_good, _) in hosts.items()
        if "pam." not in str(host)
    }
    assert apply_host_rules(docs).filter("kept").count() == retained_counts.total()


@pytest.mark.usefixtures("many_partitions")
def test_large_hosts_are_split_across_partitions_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(host_rules, "MAX_LARGE_HOSTS", 10)
    monkeypatch.setattr(host_rules, "MAX_BROADCAST_BYTES", 0)
    hosts = {f"site{i}.example": (9, 1) for i in range(20)}
    hosts |= {"hot.example": (300, 30), None: (200, 10)}
    docs = documents(
        spark,
        make_crawl_rows(hosts | {"farm.example": (20, 200), "spam.example": (2, 40)}),
    )

    filtered_df = filter_by_host_rules(docs)
    report = apply_host_rules(docs)
    assert filtered_df.dtypes == docs.dtypes and report.count() == docs.count()
    for df in (filtered_df.select("source"), report.filter("kept").select("host")):
        host_partitions = collect_rows(df.withColumn("task", F.spark_partition_id()))
        assert Counter(host for host, _ in host_partitions) == {
            h: num_good for h, (num_good, _) in hosts.items()
        }
        assert max(Counter(host_partitions).values()) < 200


def test_prior_alone_does_not_reject_host(spark):
    hosts = {f"junk{i}.example": (1, 9) for i in range(20)} | {"good.example": (1, 0)}
    filtered_df = filter_by_host_rules(documents(spark, make_crawl_rows(hosts)))
    assert collect_rows(filtered_df, "source") == [("good.example",)]


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = random.Random(0)
    sizes = [rng.randint(5, 200) for _ in range(3000)]
    rates = [rng.betavariate(2, 8) for _ in sizes]
    hosts = [
        (n, sum(rng.random() < rate for _ in range(n))) for n, rate in zip(sizes, rates)
    ]
    prior = estimate_beta_prior(
        spark.createDataFrame(hosts, "documents long, failures long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_handles_empty_input(spark):
    assert apply_host_rules(documents(spark, [])).isEmpty()
