"""Incremental token totals match a full recount of the remaining documents after any changes."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from stayscope.errors import MissingInputError
from stayscope.llm.jobs import update_token_totals
from stayscope.llm.token_ledger import TokenLedger, count_tokens
from stayscope.sources import files
from tests.helpers import collect_by_key, records, stop
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def n_tokens():
    """Return a reference token counter that uses the same vocabulary with a different library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def assert_totals(totals_df, rows, n_tokens):
    expected = {}
    for _, text, lang, source in rows:
        counts = {
            "n_docs": 1,
            "n_tokens": n_tokens(text),
            "n_bytes": len((text or "").encode()),
        }
        expected.setdefault((source, lang), Counter()).update(counts)
    actual = collect_by_key(totals_df, "source", "lang")
    assert actual.keys() == expected.keys()
    assert all(
        actual[key].items() >= counts.items() for key, counts in expected.items()
    )


def test_edge_case_texts_are_counted_without_truncation(spark, n_tokens):
    texts = [
        None,
        "",
        "it's  \n 12 é \U0001f600 <|endoftext|>",
        generate_text(0, 30_000, "south"),
    ]
    actual = records(
        count_tokens(with_clashing_columns(documents(spark, [*texts, " " * 2**20])))
    )
    assert [row["n_tokens"] for row in actual] == [*map(n_tokens, texts), 2**20]
    assert_columns_passed_through(actual)


def test_totals_reflect_inserts_updates_and_deletes(spark, out, n_tokens):
    ledger = TokenLedger(spark, out)
    assert ledger.totals().collect() == []
    first_batch = [(i, generate_text(i, i), "north", f"site {i % 3}") for i in range(9)]
    first_batch += [(None, "no id", None, None), (20, None, "east", None)]
    first_batch += [(21, "twice", None, "x")] * 2
    assert ledger.apply(
        "first", count_tokens(with_clashing_columns(documents(spark, first_batch)))
    )
    assert_totals(ledger.totals(), first_batch, n_tokens)

    second_batch = [
        (1, "revised", "north", "site 1"),
        (2, first_batch[2][1], "south", "moved"),
        first_batch[3],
    ]
    second_batch += [(None, "still no id", None, None), (30, "new", None, None)]
    deleted_df = documents(spark, [(i, None) for i in (0, 0, 1, 21, 404)])
    assert ledger.apply(
        "second", count_tokens(documents(spark, second_batch)), deleted_df
    )
    remaining = [*second_batch, *first_batch[4:9], first_batch[10]]
    assert_totals(ledger.totals(), remaining, n_tokens)

    ledger.compact()
    assert not ledger.apply("first", count_tokens(documents(spark, first_batch)))
    assert ledger.apply(
        "third", count_tokens(documents(spark, [])), documents(spark, [(20, None)])
    )
    assert_totals(ledger.totals(), remaining[:-1], n_tokens)
    assert ledger.holdings().count() == len(remaining) - 1


def test_totals_are_per_tokenizer_and_deletes_apply_to_all_tokenizers(spark, out):
    ledger = TokenLedger(spark, out)
    docs_df = documents(spark, [generate_text(0, 50, "east")])
    other_tokenizer_path = os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    ledger.apply("old", count_tokens(docs_df))
    ledger.apply("new", count_tokens(docs_df, other_tokenizer_path))
    assert (
        len(
            {
                row["n_tokens"]
                for row in collect_by_key(ledger.totals(), "tokenizer").values()
            }
        )
        == 2
    )
    ledger.apply("gone", deleted=docs_df)
    assert ledger.totals().collect() == []


def test_interrupted_or_replayed_batch_is_counted_exactly_once(
    spark, tmp_path, out, monkeypatch, n_tokens
):
    rows = [(i, generate_text(i, 20), "north", "site") for i in range(5)]
    documents(spark, rows[:4]).write.parquet(f"{tmp_path}/monday/documents.parquet")
    documents(spark, rows[3:]).write.parquet(f"{tmp_path}/tuesday/documents.parquet")
    documents(spark, rows[:1]).write.parquet(
        f"{tmp_path}/tuesday/deleted_documents.parquet"
    )
    update_token_totals(spark, f"{tmp_path}/monday", out)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "touch", stop)
        update_token_totals(spark, f"{tmp_path}/tuesday", out)
    assert_totals(TokenLedger(spark, out).totals(), rows[:4], n_tokens)
    for day in ("tuesday", "monday", "tuesday"):
        assert_totals(
            update_token_totals(spark, f"{tmp_path}/{day}", out), rows[1:], n_tokens
        )


def test_missing_tokenizer_raises_missing_input_error(spark, out):
    with pytest.raises(MissingInputError, match="Tokenizer not found"):
        count_tokens(documents(spark, []), out)
