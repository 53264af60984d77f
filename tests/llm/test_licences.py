import re

import pytest

from outyears.llm.licence_templates import TEMPLATES, LicenceTemplate
from outyears.llm.licences import scan_licences, compute_word_idf
from outyears.llm.queries import licence_notices
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    make_random_words,
    read_table_rows,
)

BASE_LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MATCH_COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
)


def match_by_sliding_window(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_LICENCE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, small_dir):
    result = licence_notices(spark, small_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result))
    result = result.toArrow()
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        collect_rows(result, *MATCH_COLUMNS),
        [match_by_sliding_window(*row) for row in texts.items()],
    )
    for doc_id, base_labels, labels, score in collect_rows(
        result, "doc_id", "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert ("gpl-3" in labels) == (
            "General Public License, version 3" in texts[doc_id]
        )
        assert 0 < score <= 1 if labels else score == 0


def test_edge_cases_and_near_misses_match_reference(spark):
    texts = [
        "CC BY-NC",
        "cc by nc cc by cc by nc; UNDER_THE\nMIT...license",
        "the mit license",
        "under the mit",
        "under the mit licensed, apache license version 20, acc by nc, cc by ncé",
        "under the MİT license, under\xa0the mit license",
        " ".join(make_random_words(1, 50_000)) + " Apache License, Version 2.0",
        "cc by nc " * 3000,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 200))
    result = scan_licences(documents(spark, rows))
    assert_same_rows(
        collect_rows(result, *MATCH_COLUMNS),
        [match_by_sliding_window(*row[:2]) for row in rows],
    )


def test_every_template_matches_its_own_notice(spark):
    docs = documents(
        spark, [(doc_id, f"/* {t.notice} */") for doc_id, t in enumerate(TEMPLATES)]
    )
    for doc_id, labels, score in collect_rows(
        scan_licences(docs), "doc_id", "labels", "score"
    ):
        assert TEMPLATES[doc_id].label in labels.split(",") and score == 1


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    # Synthetic licence notice for this test.
    notice = "given under the [toy licence] of the guild in its [second edition]"
    templates = [LicenceTemplate("toy", notice)]
    texts = [
        "given under the toy licence of the guild in its second edition",
        "toy licence, second edition",
        "given under the toy licence of the guild in its third edition",
        "given under the toy shop licence of the guild in its second edition",
        "toy licence " + "and so on " * 9 + "second edition",
    ]
    result = scan_licences(documents(spark, list(enumerate(texts))), templates).orderBy(
        "doc_id"
    )
    labels, scores = zip(*collect_rows(result, "labels", "score"))
    assert labels == ("toy", "toy", "", "", "")
    assert scores[0] == 1 > scores[1] > 0 == max(scores[2:])
    with pytest.raises(ValueError, match="key phrases"):
        LicenceTemplate("toy", "no brackets").parse()


def test_idf_decreases_with_document_frequency(spark):
    docs = documents(spark, [(1, "The MIT mit mit"), (2, "the"), (3, None)])
    idf = compute_word_idf(docs, {"the", "mit", "gnu"})
    assert idf["gnu"] > idf["mit"] > idf["the"] > 1


def test_handles_empty_table(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
