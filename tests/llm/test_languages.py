"""Test language identification on synthetic language mixtures and held-out documents."""

import numpy as np
import pytest

from stayscope.errors import TooLargeError
from stayscope.llm.jobs import predict_languages
from stayscope.llm.languages import (
    LanguagePenalty,
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
    fit_mixture_weights,
)
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    SYLLABLES,
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.sample_data import read_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 300, lang), lang) for i in range(5) for lang in SYLLABLES
    ]
    rows += [(None, None, "north"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_profiles(with_clashing_columns(documents(spark, rows)))


def get_language_shares(row):
    return {entry["lang"]: entry["share"] for entry in row["languages"]}


def test_em_converges_to_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(0).random((2, 500)) ** [[3], [5]]
    weights, log_likelihood = fit_mixture_weights(likelihoods, np.array([0.5, 0.5]))
    grid = {
        share: np.log([share, 1 - share] @ likelihoods).sum()
        for share in np.arange(100) / 100
    }
    assert weights[0] == pytest.approx(max(grid, key=grid.get), abs=0.01)
    assert log_likelihood == pytest.approx(max(grid.values()), abs=0.05)


def test_estimates_language_shares_in_multilingual_documents(spark, profiles):
    mixes = [
        {"south": 200},
        {"north": 140, "east": 60},
        {"east": 100, "south": 60, "north": 40},
    ]
    texts = [
        ". ".join(generate_text(99, n, lang) for lang, n in mix.items()).title()
        for mix in mixes
    ]
    actual = records(identify_languages(documents(spark, texts), profiles))
    for row, mix in zip(actual, mixes, strict=True):
        assert get_language_shares(row) == pytest.approx(
            {lang: n / 200 for lang, n in mix.items()}, abs=0.02
        )
        assert (row["lang_pred"], row["score"]) == max(
            get_language_shares(row).items(), key=lambda x: x[1]
        )


def test_penalty_controls_secondary_language_detection(spark, profiles):
    docs_df = documents(
        spark, [f"{generate_text(7, 2000)} {generate_text(7, 3, 'south')}"]
    )
    (default_row,) = records(identify_languages(docs_df, profiles))
    (low_penalty_row,) = records(
        identify_languages(docs_df, profiles, LanguagePenalty(0.1, 0))
    )
    assert (
        list(get_language_shares(default_row)),
        list(get_language_shares(low_penalty_row)),
    ) == (["north"], ["north", "south"])


def test_handles_edge_case_rows(spark, profiles):
    long_text = f"{generate_text(1, 20_000)} {generate_text(1, 80_000, 'east')} {'!' * 70_000} {'th' * 40_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, "这是 没有 学过 的 文字"),
        (None, long_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (6, "ñosción"), (6, "ñosción")])
    )
    actual = records(identify_languages(docs_df, profiles))
    assert profiles.names == ("east", "north", "south")
    assert [(row["lang_pred"], row["score"]) for row in actual[:3]] == [("und", 0)] * 3
    assert actual[3]["lang_pred"] in profiles.names and actual[3]["score"] < 0.05
    assert [row["lang_pred"] for row in actual[4:]] == ["east", "south", "south"]
    assert_columns_passed_through(actual)
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, profiles).collect()
    ] == [None, 6, 6]


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["word"]), empty_profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_profiles).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(TooLargeError):
        fit_language_profiles(
            documents(spark, [(i, "word", str(i)) for i in range(3)]), max_languages=2
        )


def test_classifies_held_out_documents_without_label_leakage(spark, medium_dir, out):
    predictions = collect_by_key(predict_languages(spark, medium_dir), "doc_id")
    input_rows = read_rows(medium_dir, "documents")
    held_out = [row for row in input_rows if predictions[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.95
    )

    masked_lang_expr = (
        "IF(crc32(BINARY(STRING(doc_id))) % 4 = 2, 'wrong', lang) AS lang"
    )
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs_df.selectExpr("* EXCEPT (lang)", masked_lang_expr).write.parquet(
        f"{out}/documents.parquet"
    )
    assert collect_by_key(predict_languages(spark, out), "doc_id") == predictions
