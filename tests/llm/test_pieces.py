"""Test that subword sampling is lossless, reproducible and correctly distributed."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col

from stayscope.llm import pieces
from stayscope.llm.jobs import encode_documents
from stayscope.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from stayscope.sources.tables import create_small_df
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.sample_data import read_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(processor, word):
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if piece_id := processor.piece_to_id(word[:end]):
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(processor, word[end:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.3, 50.0])
def test_sampled_segmentations_match_expected_distribution(
    spark, model, library, alpha
):
    weights = {
        ids: alpha * sum(model.log_probs[list(ids)])
        for ids in enumerate_segmentations(library, "▁théo▁in")
    }
    weights = {
        ids: math.exp(weight - max(weights.values())) for ids, weight in weights.items()
    }
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'théo in' AS text")
    sample_counts = Counter(
        tuple(row["piece_ids"]) for row in records(encode_pieces(docs_df, model, alpha))
    )
    assert set(sample_counts) <= set(weights)
    for ids, weight in weights.items():
        expected = 20_000 * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def test_edge_case_texts_round_trip(spark, model):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "\n\t\0",
        "▁ <s> <0x41>",
        "\U0001f9ea" * 300,
        " " * 1000,
    ]
    texts += ["中文é" * 30_000, generate_text(0, 300_000)]
    texts += [
        "".join(rng.choices("ab é中\U0001d400\n▁", k=rng.randrange(30)))
        for _ in range(200)
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, (None, "a tie"), (None, "a tie")])
    )
    encoded_df = encode_pieces(docs_df, model)
    actual = records(
        encoded_df.withColumn("decoded", decode_pieces(col("piece_ids"), model))
    )
    assert all(row["decoded"] == row["text"] and row["lossless"] for row in actual)
    assert [row["piece_ids"] for row in actual[:2]] == [None, []]
    assert actual[-1] == actual[-2]
    assert_columns_passed_through(actual)


def test_encoding_is_deterministic_per_key_and_seed(spark, model, monkeypatch):
    docs_df = documents(spark, [generate_text(i % 5, 200) for i in range(30)])
    baseline = collect_by_key(encode_pieces(docs_df.coalesce(1), model), "doc_id")
    assert len({tuple(row["piece_ids"]) for row in baseline.values()}) == 30
    monkeypatch.setattr(pieces, "_BLOCK_BYTES", 500)
    assert (
        collect_by_key(encode_pieces(docs_df.repartition(4), model), "doc_id")
        == baseline
    )
    assert (
        collect_by_key(encode_pieces(docs_df, model, seed=1), "doc_id")[0]
        != baseline[0]
    )


def test_sentencepiece_decodes_encoded_dataset(spark, small_dir, library):
    encoded_docs = collect_by_key(encode_documents(spark, small_dir), "doc_id")
    for row in read_rows(small_dir, "documents"):
        assert library.decode(encoded_docs[row["doc_id"]]["piece_ids"]) == row["text"]


def test_decodes_sentencepiece_output_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello  world")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = create_small_df(
        spark,
        zip([[1, *hello_ids, 2], [None, -5, 10**6], [lead_byte_id]]),
        "ids array<int>",
    )
    decoded_rows = ids_df.select(decode_pieces(col("ids"), model)).collect()
    assert decoded_rows == [("Hello  world",), ("",), ("\ufffd",)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_missing_text(spark, model, texts):
    assert encode_pieces(documents(spark, texts), model).filter(
        "lossless"
    ).count() == len(texts)
