import random
from collections import Counter, defaultdict
from functools import cache
from math import log, log10

import pytest
from pyspark.sql import functions as F

from outyears.llm import corpus_counts
from outyears.llm.lm_scoring import score_texts
from outyears.llm.queries import suffix_tree_scores
from outyears.llm.suffix_tree import DISCOUNT, RARE_WEIGHT, GrowthParams
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_edge_case_rows,
    make_random_words,
    read_table_rows,
    words_of,
)

END_TOKEN = " "


class ReferenceNgramModel:
    """Reference implementation of the suffix tree model, using dictionaries of all n-gram counts."""

    def __init__(self, texts: list[str | None], growth: GrowthParams):
        self.growth = growth
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.histories(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        self.root = self.following[()]
        self.least = growth.min_count
        divergent_contexts = [
            context for context in self.following if context and self.diverges(context)
        ]
        self.states = {
            (),
            *(
                context[i:]
                for context in divergent_contexts
                for i in range(len(context))
            ),
        }
        self.total = cache(lambda context: self.following[context].total())
        self.backoff = cache(self.backoff)

    def histories(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (END_TOKEN, *words_of(text, lower=True), END_TOKEN)
        depth = self.growth.max_depth
        return [
            (tokens[max(i - depth, 0) : i], tokens[i]) for i in range(1, len(tokens))
        ]

    def frequent(self, context: tuple) -> list[str]:
        return [
            token
            for token, count in self.following[context].items()
            if count >= self.least
        ]

    def shares(self, context: tuple, tokens: list[str]) -> list[float]:
        total = self.following[context].total()
        probabilities = [self.following[context][token] / total for token in tokens]
        return [*probabilities, max(1 - sum(probabilities), 1e-12)]

    def diverges(self, context: tuple) -> bool:
        if not (tokens := self.frequent(context)):
            return False
        pairs = zip(self.shares(context, tokens), self.shares(context[1:], tokens))
        kl_divergence = sum(p * log(p / q) for p, q in pairs)
        total = self.following[context].total()
        exceeds_bic_penalty = kl_divergence * total > len(tokens) / 2 * log(total)
        return exceeds_bic_penalty and kl_divergence >= self.growth.min_divergence

    def backoff(self, state: tuple) -> float:
        counts = self.following[state].values()
        discounted_total = sum(
            n - DISCOUNT if n >= self.least else RARE_WEIGHT * n for n in counts
        )
        excluded_mass = sum(
            self.probability(state[1:], token) for token in self.frequent(state)
        )
        return (1 - discounted_total / self.total(state)) / (1 - excluded_mass)

    def probability(self, history: tuple, token: str) -> float:
        if history not in self.states:
            return self.probability(history[1:], token)
        count = self.following[history][token]
        total = self.total(history)
        if not history:
            return (count + 1) / (total + len(self.root) + 1)
        if count >= self.least:
            return (count - DISCOUNT) / total
        parent_probability = self.probability(history[1:], token)
        return RARE_WEIGHT * count / total + self.backoff(history) * parent_probability

    def scores(self, text: str | None) -> tuple:
        ngrams = self.histories(text)
        in_vocab_count = sum(self.root[token] > 0 for _, token in ngrams)
        unigram_score = sum(log10(self.probability((), token)) for _, token in ngrams)
        score = sum(log10(self.probability(*ngram)) for ngram in ngrams)
        return len(ngrams), in_vocab_count, self.total(()), unigram_score, score


def phrases() -> list[tuple]:
    """Generate rows of random words and fixed phrases, some needing multi-word context to predict."""
    rng = random.Random(0)
    fixed_phrases = ["a b c d", "x b c e", "P Q r s t u v", "a b f"]
    texts = [
        [
            rng.choice(fixed_phrases) if rng.random() < 0.3 else word
            for word in make_random_words(seed, 40, 30)
        ]
        for seed in range(150)
    ]
    return list(enumerate(map(" ".join, texts), 1000))


def test_sample_document_scores_match_reference(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if assign_fold(doc_id, 7) != 2], GrowthParams()
    )
    expected = [
        (doc_id, assign_fold(doc_id, 7) == 2, *reference.scores(text))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(suffix_tree_scores(spark, tiny_dir)), expected)


def test_suffix_tree_outperforms_unigram_on_held_out_documents(spark, small_dir):
    held_out_df = suffix_tree_scores(spark, small_dir).filter("held_out")
    tree_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert unigram_score < tree_score < 0


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_direct_blocks", [corpus_counts.MAX_DIRECT_BLOCKS, 1])
def test_edge_cases_match_reference_across_multiple_blocks(
    spark, monkeypatch, max_direct_blocks
):
    monkeypatch.setattr(corpus_counts, "MAX_DIRECT_BLOCKS", max_direct_blocks)
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
    rows = make_edge_case_rows() + phrases()
    growth = GrowthParams(min_count=3)
    held_out_ids = {doc_id for doc_id, *_ in rows if doc_id is None or doc_id % 7 == 3}
    reference = ReferenceNgramModel(
        [text for doc_id, text, *_ in rows if doc_id not in held_out_ids], growth
    )
    result = score_texts(
        documents(spark, rows), F.pmod("doc_id", F.lit(7)) == 3, growth
    )
    assert_same_rows(
        collect_rows(result),
        [(n, n in held_out_ids, *reference.scores(t)) for n, t, *_ in rows],
    )


def test_learns_repeated_passage_regardless_of_corpus_size(spark):
    passage = " ".join(make_random_words(1, 30))
    texts = [passage] * GrowthParams().min_count + ["filler " * 10_000] * 100
    result = score_texts(
        documents(spark, list(enumerate([passage, *texts]))), F.col("doc_id") == 0
    )
    expected = ReferenceNgramModel(texts, GrowthParams()).scores(passage)
    assert_same_rows(collect_rows(result.filter("held_out")), [(0, True, *expected)])
    *_, unigram_score, tree_score = expected
    assert tree_score > unigram_score / 10


@pytest.mark.parametrize("max_depth", [0, 1, 6])
def test_scores_match_reference_with_custom_max_depth(spark, max_depth):
    rows = phrases()
    growth = GrowthParams(max_depth=max_depth)
    reference = ReferenceNgramModel([text for _, text in rows], growth)
    result = score_texts(documents(spark, rows), F.lit(False), growth)
    assert_same_rows(
        collect_rows(result),
        [(doc_id, False, *reference.scores(text)) for doc_id, text in rows],
    )


def test_states_are_informative_contexts_with_normalised_distributions():
    reference = ReferenceNgramModel([text for _, text in phrases()], GrowthParams())
    assert {("a", "b", "c"), ("x", "b", "c"), ("r",)} <= reference.states
    assert ("q", "r") not in reference.states
    for state in reference.states:
        assert sum(
            reference.probability(state, t) for t in [*reference.root, "unseen"]
        ) == pytest.approx(1)


def test_handles_empty_tables(spark):
    assert score_texts(documents(spark, []), F.lit(False)).isEmpty()
    untrained_scores = score_texts(documents(spark, [(1, "two words")]), F.lit(True))
    assert collect_rows(untrained_scores) == [(1, True, 3, 0, 0, 0.0, 0.0)]
