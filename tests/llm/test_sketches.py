"""Test bottom-k sketch estimates against exact shingle sets."""

import re

import pytest
from pyspark.sql.functions import col

from stayscope.llm import sketches
from stayscope.sources.tables import create_small_df
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)


def get_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def estimate_overlap_metrics(spark, pairs, k):
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    a, b = col("a"), col("b")
    sketches_df = pairs_df.withColumns(
        {"a": sketches.compute_sketch(a, k), "b": sketches.compute_sketch(b, k)}
    )
    return sketches_df.select(
        sketches.estimate_jaccard(a, b, k),
        sketches.estimate_containment(a, b, k),
        sketches.estimate_distinct_shingles(sketches.merged(a, b, k), k),
    ).collect()


def compute_exact_overlap_metrics(a, b):
    a, b = get_shingles(a), get_shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a | b),
    )


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE  two",
        "one two",
        generate_text(1, 20),
        generate_text(1, 30),
        "la " * 99,
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_overlap_metrics(spark, pairs, 64) == [
        compute_exact_overlap_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    words = generate_text(0, 60_000).split()
    spans = [
        (0, 20_000),
        (0, 60_000),
        (10_000, 30_000),
        (19_000, 25_000),
        (30_000, 50_000),
    ]
    pairs = [
        (" ".join(words[:20_000]), " ".join(words[start:end])) for start, end in spans
    ]
    for pair, estimates in zip(
        pairs, estimate_overlap_metrics(spark, pairs, 1024), strict=True
    ):
        assert estimates[:2] == pytest.approx(
            compute_exact_overlap_metrics(*pair)[:2], abs=0.05
        )
        assert estimates[2] == pytest.approx(
            compute_exact_overlap_metrics(*pair)[2], rel=0.1
        )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(0, 1000).split()
    chunks = [
        (i, " ".join(words[i : i + 104]), None, None) for i in range(0, 1000, 100)
    ]
    rows = [
        *chunks,
        *chunks,
        (1, " ".join(words), None, "whole"),
        (2, None, None, "empty"),
    ]
    sketches_df = sketches.with_sketches(with_clashing_columns(documents(spark, rows)))
    merged = collect_by_key(sketches.merge_sketches(sketches_df, ["source"]), "source")
    assert merged[None]["sketch"] == merged["whole"]["sketch"]
    assert [len(merged[source]["sketch"]) for source in ("whole", "empty")] == [64, 0]


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark, capsys):
    rows = [(None, "a b"), (1, None), (2, "a b"), (2, "a b")]
    sketches_df = sketches.with_sketches(with_clashing_columns(documents(spark, rows)))
    actual = records(
        sketches_df.withColumn("hex", sketches.sketch_to_hex(col("sketch")))
    )
    assert [row["n_shingles"] for row in actual] == [1, 0, 1, 1]
    assert {row["hex"] for row in actual} == {
        "",
        f"{actual[0]['sketch'][0] % 2**64:016x}",
    }
    assert_columns_passed_through(actual)
    sketches.with_sketches(spark.range(1).selectExpr("STRING(id) AS text")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert sketches.with_sketches(documents(spark, [])).collect() == []
