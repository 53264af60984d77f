import pytest

from corpus_pipeline import STAGES, run
from outyears.sources.scratch import materialize
from outyears.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows
from tests.llm.test_host_rules import reference_metrics
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_packing import PIECE_COLUMNS, get_contiguous_fills, pieces_of


def run_pipeline_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for name, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_drops_exactly_the_expected_documents(spark, small_dir):
    *stage_dfs, packed = run_pipeline_stages(
        spark, read_table(spark, small_dir, "documents"), small_dir
    )
    raw, passed_rules, passed_quality, deduped, near_deduped = (
        dict(collect_rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert (
        len(raw)
        > len(passed_rules)
        > len(passed_quality)
        > len(deduped)
        > len(near_deduped)
    )

    assert passed_rules == {
        doc_id: text
        for doc_id, text in raw.items()
        if not reference_metrics(doc_id, text)[-1]
    }
    labels = read_table_rows(small_dir, "labels", "doc_id", "quality")
    assert all(
        (doc_id in passed_quality) == bool(quality)
        for doc_id, quality in labels
        if doc_id in passed_rules
    )
    assert set(deduped) == set(
        {text: doc_id for doc_id, text in sorted(passed_quality.items())}.values()
    )
    assert set(near_deduped) == {
        cluster_id
        for *_, cluster_id in brute_force_clusters(list(deduped.items()), 5, "0.8")
    }
    assert_same_rows(
        collect_rows(packed, *PIECE_COLUMNS, "ids"),
        pieces_of(list(near_deduped.items()), 4096),
    )


def test_pipeline_outputs_packed_sequences(spark, tiny_dir):
    assert max(get_contiguous_fills(run(spark, tiny_dir)).values()) == 4096


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases(spark, tiny_dir, name, stage):
    docs = documents(spark, make_edge_case_rows())
    result = stage(spark, docs, tiny_dir)
    if name == "packing":
        assert set(collect_rows(result, "doc_id")) == set(collect_rows(docs, "doc_id"))
    else:
        output_rows = collect_rows(result)
        assert set(output_rows) <= set(collect_rows(docs)) and 2**62 in {
            row[0] for row in output_rows
        }


def test_handles_empty_table(spark, tiny_dir):
    assert run_pipeline_stages(spark, documents(spark, []), tiny_dir)[-1].isEmpty()
