import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from outyears.llm.neighbour_quality import (
    fit_neighbour_model,
    filter_by_quality,
    score_quality,
)
from outyears.llm.queries import neighbour_quality_scores, fit_quality_model
from outyears.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    make_random_words,
    read_table_rows,
    words_of,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_quality_model(read_table(spark, small_dir, "documents"), small_dir)


def reference_weighted_vote(model, text: str | None) -> float:
    if not words_of(text):
        return model.labels.mean()
    [embedding] = model.embed(pa.array([text]))
    similarities = [float(np.dot(embedding, example)) for example in model.examples]
    kth_similarity = sorted(similarities)[-model.neighbours]
    weights = [
        sim**model.sharpness * (sim > max(kth_similarity - 1e-9, 0))
        for sim in similarities
    ]
    return float(np.average(model.labels, weights=weights))


def test_held_out_recall_is_high_for_both_classes(spark, small_dir):
    true_labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(neighbour_quality_scores(spark, small_dir))
    for doc_id, held_out, score, pred in rows:
        assert held_out == (assign_fold(doc_id, 5) == 0) and pred == (score >= 0.3)
    for label in (0, 1):
        correct = [
            pred == label
            for doc_id, held_out, _, pred in rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    labels = pq.read_table(f"{tiny_dir}/labels.parquet").to_pylist()
    flipped = [
        row | {"quality": row["quality"] ^ (assign_fold(row["doc_id"], 5) == 0)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    baseline_scores, flipped_scores = (
        neighbour_quality_scores(spark, str(path)) for path in (tiny_dir, tmp_path)
    )
    assert_same_rows(collect_rows(flipped_scores), collect_rows(baseline_scores))


def test_edge_cases_match_exact_knn_vote(spark, model):
    docs = documents(spark, make_edge_case_rows())
    expected = [
        (doc_id, reference_weighted_vote(model, text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        collect_rows(score_quality(docs, model), "doc_id", "score"), expected
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        collect_rows(filtered_df, "doc_id"),
        [(doc_id,) for doc_id, score in expected if score >= 0.3],
    )


def test_vote_includes_all_tied_neighbours(spark):
    docs = documents(
        spark, [(doc_id, " ".join(make_random_words(0, 20))) for doc_id in range(8)]
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 2)) for doc_id in range(8)], LABEL_SCHEMA
    )
    scores = score_quality(docs, fit_neighbour_model(docs, labels, neighbours=3))
    assert_same_rows(collect_rows(scores, "score", "predicted"), [(0.25, 0)] * 8)


def test_fit_handles_edge_case_labels_and_respects_max_examples(spark):
    docs = documents(spark, make_edge_case_rows())
    rows = [
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (102, 1),
        (102, 0),
        (100, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    assert sorted(fit_neighbour_model(docs, labels).labels) == [0, 1, 1]
    assert len(fit_neighbour_model(docs, labels, max_examples=2).labels) == 2


def test_handles_empty_tables(spark):
    empty_model = fit_neighbour_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, []), empty_model).isEmpty()
    assert collect_rows(
        score_quality(documents(spark, [(1, "a text")]), empty_model)
    ) == [(1, 0.5, 1)]
