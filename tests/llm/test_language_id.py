from collections import Counter

import numpy as np
import pytest

from outyears.llm.language_id import (
    NUM_BUCKETS,
    fit_language_model,
    hash_ngrams,
    identify_languages,
)
from outyears.llm.queries import document_languages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    read_table_rows,
)


def count_hash_buckets(text: str) -> Counter:
    padded, buckets = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        hash_value = 1
        for char in padded[start : start + 3]:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
            buckets[hash_value >> 16] += 1
    return buckets


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def test_identifies_languages_of_held_out_documents(spark, small_dir):
    true_langs = dict(read_table_rows(small_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(document_languages(spark, small_dir))
    assert len(rows) == len(true_langs)
    assert all(
        held_out == (assign_fold(doc_id, 5) == 0) and 0 <= score <= 1
        for doc_id, held_out, _, score in rows
    )
    assert (
        np.mean(
            [
                predicted == true_langs[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )


def test_ngrams_cover_each_text_without_crossing_document_boundaries():
    texts = [text for _, text, *_ in make_edge_case_rows() if text]
    actual = Counter(
        pair for batch in hash_ngrams(texts) for pair in zip(*map(list, batch))
    )
    assert actual == {
        (row, b): n
        for row, t in enumerate(texts)
        for b, n in count_hash_buckets(t).items()
    }


def test_edge_cases_match_naive_bayes_reference(spark):
    docs = documents(spark, make_edge_case_rows())
    model = fit_language_model(docs, smoothing=0.5)
    assert model.languages == ("de", "en", "fr")
    bucket_counts = np.full((3, NUM_BUCKETS), 0.5)
    doc_counts = np.zeros(3)
    for _, text, lang, _ in make_edge_case_rows():
        if lang and has_letter(text):
            doc_counts[model.languages.index(lang)] += 1
            np.add.at(
                bucket_counts[model.languages.index(lang)],
                list(count_hash_buckets(text).elements()),
                1,
            )
    assert np.allclose(
        model.log_probabilities,
        np.log(bucket_counts / bucket_counts.sum(axis=1)[:, None]),
    )

    def predict_language(text: str | None) -> tuple[str, float]:
        if not has_letter(text):
            return "und", 0.0
        log_likelihoods = model.log_probabilities[
            :, list(count_hash_buckets(text).elements())
        ].sum(1, np.float64)
        scores = np.exp(log_likelihoods - log_likelihoods.max()) * doc_counts
        return model.languages[scores.argmax()], scores.max() / scores.sum()

    expected = [
        (doc_id, *predict_language(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(collect_rows(identify_languages(docs, model)), expected)


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "abc", "zz"), (2, "abc", "aa"), (3, "123", "digits")])
    rows = collect_rows(identify_languages(docs, fit_language_model(docs)))
    assert sorted(rows) == [(1, "aa", 0.5), (2, "aa", 0.5), (3, "und", 0.0)]
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(docs, max_languages=2)


def test_handles_empty_tables(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert collect_rows(
        identify_languages(documents(spark, [(1, "abc")]), empty_model)
    ) == [(1, "und", 0.0)]
