"""Licence notice detection using a positional index of each template's rarest words.

Template words are weighted by their IDF in the corpus. The rarest words of a template's first key
phrase are its *anchors*, and the index maps each anchor to its templates and its offset in each.
An anchor found in a text gives a candidate start position for each of those templates. Where all
anchors of a template agree, its key phrases are verified. Anchors are required words, so no notice
is missed. Each text is scanned within its row, using only built-in functions and no shuffle.

A-Z are lower-cased, and words are split on non-alphanumeric ASCII characters. Null text is treated
as empty: it has no words, empty labels and score 0. IDF ties between anchors go to the earlier
word. Each input row produces one output row, including duplicates and null ids. Other columns are
ignored, and empty input produces an empty result.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.llm.licence_templates import TEMPLATES, WORD_PATTERN, LicenceTemplate
from outyears.llm.tasks import sanitized_text

NUM_ANCHORS = 2
MAX_PHRASE_SHIFT = 10

_POSITIONED_WORDS_TYPE = "array<struct<place: int, word: string, weight: double>>"


def scan_licences(
    docs: DataFrame, templates: Sequence[LicenceTemplate] = TEMPLATES
) -> DataFrame:
    """Scan the full text of each document for licence notices.

    Returns:
        ``doc_id``, ``n_words``, ``n_base`` (the number of base template matches), ``first_word``
        and ``last_word`` (their first and last start positions), their ``base_labels``, the
        ``labels`` of all matched templates, and ``score``: the highest IDF-weighted fraction of a
        matched notice that appears verbatim. Labels are distinct, sorted and comma-separated.
    """
    idf = compute_word_idf(
        docs, {word for template in templates for _, word in template.parse()[0]}
    )
    # Exploding a one-element array stops the optimiser from inlining the expression at every use.
    tokenized_docs = docs.select(
        "doc_id", F.explode(F.array(_extract_words())).alias("words")
    )
    matches = _verify_alignments(
        _find_alignments(templates, idf),
        _build_template_catalogue(templates, idf),
        len(templates),
    )
    doc_matches = tokenized_docs.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.explode(F.array(matches)).alias("matches"),
    ).withColumn("base", F.filter("matches", lambda match: match["base"]))
    return doc_matches.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_distinct_labels("base.label").alias("base_labels"),
        _concat_distinct_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def compute_word_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each vocabulary word over ``docs``."""
    vocab_array = _nested_literal(sorted(vocabulary), "array<string>")
    # Append an empty-string sentinel to every document, so its count is the total document count.
    doc_terms = F.array_append(F.array_intersect(_extract_words(), vocab_array), "")
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _extract_words() -> Column:
    lowered = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _find_alignments(
    templates: Sequence[LicenceTemplate], idf: Mapping[str, float]
) -> Column:
    """Find the start positions at which all anchors of a template match.

    Each alignment is encoded as ``start * len(templates) + template_idx``.
    """
    anchor_indexes = [defaultdict(list) for _ in range(NUM_ANCHORS)]
    for template_idx, template in enumerate(templates):
        words_by_idf = sorted(template.parse()[1][0], key=lambda entry: -idf[entry[1]])
        for rank, index in enumerate(anchor_indexes):
            offset, word = words_by_idf[rank % len(words_by_idf)]
            index[word].append(template_idx - offset * len(templates))

    def find_candidates(index: Mapping[str, list[int]]) -> Column:
        postings = _nested_literal(index, "map<string, array<long>>")

        def lookup_word(word: Column, position: Column) -> Column:
            shift = position.cast("long") * len(templates)
            return F.when(
                word.isin(*index),
                F.transform(postings[word], lambda code: code + shift),
            )

        return F.flatten(F.array_compact(F.transform("words", lookup_word)))

    return reduce(F.array_intersect, map(find_candidates, anchor_indexes))


def _build_template_catalogue(
    templates: Sequence[LicenceTemplate], idf: Mapping[str, float]
) -> Column:
    """Build an array literal of the templates. Each notice's word weights sum to 1."""

    def add_weights(words: list[tuple[int, str]]) -> list[dict]:
        total_idf = sum(idf[word] for _, word in words)
        return [
            {"place": offset, "word": word, "weight": idf[word] / total_idf}
            for offset, word in words
        ]

    def build_entry(template: LicenceTemplate) -> dict:
        words, phrases = template.parse()
        required_phrases = [
            {
                "slack": MAX_PHRASE_SHIFT if phrase_idx else 0,
                "words": add_weights(phrase),
            }
            for phrase_idx, phrase in enumerate(phrases)
        ]
        return vars(template) | {
            "words": add_weights(words),
            "phrases": required_phrases,
        }

    phrases_type = f"array<struct<slack: int, words: {_POSITIONED_WORDS_TYPE}>>"
    schema = f"array<struct<label: string, base: boolean, words: {_POSITIONED_WORDS_TYPE}, phrases: {phrases_type}>>"
    return _nested_literal(list(map(build_entry, templates)), schema)


def _verify_alignments(
    alignments: Column, catalogue: Column, n_templates: int
) -> Column:
    """Keep the alignments whose key phrases all match.

    Returns:
        An array of structs with ``label``, ``base``, ``start`` and ``score``.
    """

    def has_word(entry: Column, start: Column) -> Column:
        return F.get("words", (start + entry["place"]).cast("int")).eqNullSafe(
            entry["word"]
        )

    def has_phrase(phrase: Column, start: Column) -> Column:
        starts = F.sequence(start - phrase["slack"], start + phrase["slack"])
        return F.exists(
            starts,
            lambda pos: F.forall(phrase["words"], lambda entry: has_word(entry, pos)),
        )

    def build_match(alignment: Column) -> Column:
        template = F.get(catalogue, F.pmod(alignment, F.lit(n_templates)).cast("int"))
        start = F.floor(alignment / n_templates)
        matched_words = F.filter(
            template["words"], lambda entry: has_word(entry, start)
        )
        score = F.aggregate(
            matched_words, F.lit(0.0), lambda acc, entry: acc + entry["weight"]
        )
        fields = [template["label"].alias("label"), template["base"].alias("base")]
        return F.when(
            F.forall(template["phrases"], lambda phrase: has_phrase(phrase, start)),
            F.struct(*fields, start.alias("start"), F.round(score, 9).alias("score")),
        )

    return F.array_compact(F.transform(alignments, build_match))


def _nested_literal(value, data_type: str) -> Column:
    """Build a nested literal from JSON. Spark parses it once, during constant folding."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _concat_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")
