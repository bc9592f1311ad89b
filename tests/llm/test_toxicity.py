"""Test the Kneser-Ney models against a reference formula and check accuracy on held-out labels."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from stayscope.llm.jobs import predict_toxicity
from stayscope.llm.toxicity import fit_toxicity_model, score_toxicity
from stayscope.sources.tables import create_small_df
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.sample_data import read_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for insults.
TOXIC_TERMS = ["grobnik", "zorple", "flurg", "zorple flurg"]


def generate_toxic_text(seed, n_words=60):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(n_words // 20):
        words[rng.randrange(n_words)] = rng.choice(TOXIC_TERMS)
    return " ".join(words)


TEXTS = [
    generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 60) for i in range(200)
]


@pytest.fixture(scope="module")
def examples(spark):
    edge_cases = [(None, "grobnik"), (300, "zorple"), (301, "flurg"), (302, None)]
    docs_df = documents(spark, [*TEXTS, *edge_cases])
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    labels += [(0, 0), (1, 0), (None, 0), (300, None), (301, 7), (302, 0), (404, 1)]
    return with_clashing_columns(docs_df), create_small_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def log_likelihoods(spark, model, texts):
    """Return each text's per-word log-likelihoods as a row of (toxic, ordinary)."""
    scored_df = score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    return np.array(
        scored_df.select("toxic_log_likelihood", "ordinary_log_likelihood").collect()
    )


def test_log_likelihoods_match_kneser_ney_formula(spark, model):
    def get_bigrams(text):
        return list(pairwise(["", *text.split()]))

    term_freqs, doc_freqs = (defaultdict(lambda: np.zeros(2)) for _ in range(2))
    for i, text in enumerate(TEXTS):
        for ngram, n in Counter([*get_bigrams(text), *text.split()]).items():
            term_freqs[ngram][int(i % 5 != 0)] += n
            doc_freqs[ngram][int(i % 5 != 0)] += 1
    bigrams = [ngram for ngram in term_freqs if isinstance(ngram, tuple)]
    n_words = sum(term_freqs[bigram] for bigram in bigrams)
    class_shares = n_words / n_words.sum()

    def estimate_rate(ngram, prior_rate):
        n, n_docs = term_freqs[ngram], doc_freqs[ngram]
        odds = (
            0.001
            * np.prod((n_docs / n_docs.sum() / class_shares) ** n_docs)
            / math.sqrt(n_docs.sum())
        )
        class_rate = (
            np.maximum(n - 0.75, 0) / class_shares
            + 0.75 * np.count_nonzero(n) * prior_rate
        ) / n.sum()
        return (odds * class_rate + prior_rate) / (odds + 1)

    unigram_weights = {
        word: n * estimate_rate(word, 1)
        for word, n in Counter(word for _, word in bigrams).items()
    }

    def estimate_probability(previous, word):
        unigram_prob = unigram_weights.get(word, 0.75) / (
            sum(unigram_weights.values()) + 0.75
        )
        continuations = [pair for pair in bigrams if pair[0] == previous]
        weights = {
            pair[1]: (term_freqs[pair].sum() - 0.75)
            * estimate_rate(pair, estimate_rate(pair[1], 1))
            for pair in continuations
        }
        backoff_mass = 0.75 * len(continuations) or 1
        return (weights.get(word, 0) + backoff_mass * unigram_prob) / (
            sum(weights.values()) + backoff_mass
        )

    texts = [
        "flurg unseen zorple flurg grobnik grobnik words",
        *TEXTS[:2],
        generate_text("new", 60),
    ]
    expected = [
        np.log([estimate_probability(*pair) for pair in get_bigrams(text)]).mean(axis=0)
        for text in texts
    ]
    assert log_likelihoods(spark, model, texts) == pytest.approx(np.array(expected))


def test_next_word_probabilities_sum_to_one_for_each_model(spark, model):
    words = [*{word for text in TEXTS for word in text.split()}, "unseen"]
    prefix_ll, *bigram_lls = log_likelihoods(
        spark, model, ["zorple", *(f"zorple {word}" for word in words)]
    )
    assert np.exp(2 * np.array(bigram_lls) - prefix_ll).sum(axis=0) == pytest.approx(
        [1, 1]
    )


def test_word_order_and_rare_words_affect_likelihood_ratio(spark):
    # Synthetic data: both classes use the same words, and only their order differs.
    texts = [
        f"{generate_text(i, 20)} {'sand eat go' if i % 5 else 'go eat sand'}"
        for i in range(200)
    ]
    texts[0], texts[1] = f"snarfle {texts[0]}", f"quibbet {texts[1]}"
    labels_df = create_small_df(
        spark, [(i, int(i % 5 == 0)) for i in range(200)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity_model(documents(spark, texts), labels_df)
    test_texts = ["go eat sand", "sand eat go", "so snarfle", "so unseen", "so quibbet"]
    toxic_phrase, clean_phrase, rare_toxic, unseen, rare_clean = log_likelihoods(
        spark, fitted_model, test_texts
    ) @ [1, -1]
    assert toxic_phrase > 1 and clean_phrase < 0
    assert rare_toxic > unseen > rare_clean


def test_scores_edge_case_rows(spark, model):
    text_with_toxic_suffix = (
        f"{generate_text(1, 20_000)} {generate_toxic_text(1, 80_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(999, 100_000)),
        (5, "never seen before"),
    ]
    rows += [(None, text_with_toxic_suffix), (7, "You GROBNIK!"), (7, "You GROBNIK!")]
    actual = records(
        score_toxicity(with_clashing_columns(documents(spark, rows)), model)
    )
    assert [row["predicted"] for row in actual] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert (
        all(0 < row["score"] <= 1 for row in actual)
        and actual[0]["score"] == actual[1]["score"]
    )
    assert_columns_passed_through(actual)


@pytest.mark.parametrize(("n_labels", "score"), [(0, 0.5), (8, 0.1)])
def test_score_is_constant_when_a_class_is_missing(spark, n_labels, score):
    docs_df = documents(spark, TEXTS[:n_labels])
    constant_model = fit_toxicity_model(
        docs_df, create_small_df(spark, [(i, 0) for i in range(n_labels)], LABEL_SCHEMA)
    )
    scored_rows = score_toxicity(
        documents(spark, [None, *TEXTS[:2]]), constant_model
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx([score] * 3, abs=1e-3)
    assert score_toxicity(documents(spark, []), constant_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, large_dir, out):
    predictions = collect_by_key(predict_toxicity(spark, large_dir), "doc_id")
    held_out_labels = [
        row
        for row in read_rows(large_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]]["predicted"])
        for row in held_out_labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]

    flipped_label_expr = (
        "IF(crc32(BINARY(STRING(doc_id))) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{out}/labels.parquet"
    )
    spark.read.parquet(f"{large_dir}/documents.parquet").write.parquet(
        f"{out}/documents.parquet"
    )
    for doc_id, row in collect_by_key(predict_toxicity(spark, out), "doc_id").items():
        assert math.isclose(row["score"], predictions[doc_id]["score"])


def test_million_word_vocabulary_is_not_pruned(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(110_000)) for i in range(11)]
    labels_df = create_small_df(
        spark, [(i, int(i == 0)) for i in range(11)], LABEL_SCHEMA
    )
    weights_df = fit_toxicity_model(documents(spark, texts), labels_df).weights
    # Three rows per word (unigram, backoff and the bigram ending in it), plus one for the start token.
    assert weights_df.groupBy().sum("n_rows").first()[0] == 3 * 11 * 110_000 + 1


def test_grouping_weights_by_shard_does_not_shuffle(spark, model, capsys):
    model.weights.groupBy("shard").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.sql("SHOW TABLES LIKE 'stayscope_shards*'").isEmpty()
