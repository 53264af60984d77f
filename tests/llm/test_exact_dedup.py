import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from outyears.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from outyears.llm.queries import exact_duplicate_groups
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    get_executed_plan,
)


def test_sample_documents_match_reference_sql_without_python_udfs(spark, small_dir):
    result = exact_duplicate_groups(spark, small_dir)
    input_table = pq.read_table(f"{small_dir}/documents.parquet")
    assert_matches_sql(result, "exact_duplicate_groups", documents=input_table)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


@pytest.mark.parametrize("counters", [1, 6, 4096])
def test_deduplicates_edge_cases_regardless_of_sketch_size(spark, counters):
    docs = documents(spark, make_edge_case_rows())
    report = find_exact_duplicates(docs, counters)
    assert_matches_sql(report, "exact_duplicate_groups", documents=docs.toArrow())
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id"),
        collect_rows(report.where("kept"), "doc_id"),
    )


def test_heavy_hitters_are_exactly_the_frequent_digests(spark):
    digest = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id > 4900 THEN 'late' ELSE hex(id) END"
    )
    digests = (
        spark.range(6000, numPartitions=7)
        .select("id", digest)
        .toDF("doc_id", "text_sha256")
    )
    heavy_hitters = collect_rows(
        find_heavy_hitters(digests.withColumn("number", -F.col("doc_id")), counters=10)
    )
    assert sorted(heavy_hitters) == [
        ("late", 5999, 733, -5999),
        ("third", 5997, 2000, -5997),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_duplicates_of_retained_row_do_not_cause_partition_skew(spark):
    docs = documents(
        spark, [(7, "again"), (None, "no id")] * 600 + [(3, "again"), (4, "once")]
    )
    report = find_exact_duplicates(docs)
    assert_matches_sql(report, "exact_duplicate_groups", documents=docs.toArrow())
    digest_partitions = collect_rows(
        report.select("text_sha256", F.spark_partition_id())
    )
    assert max(Counter(digest_partitions).values()) < 300

    deduplicated_df = drop_exact_duplicates(docs)
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        [(7, "again"), (None, "no id"), (4, "once")],
    )
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(deduplicated_df))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
