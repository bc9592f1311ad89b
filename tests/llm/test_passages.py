"""Test line, paragraph and passage deduplication against a naive search."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stayscope.errors import ConfigurationError
from stayscope.llm.passages import UnitConfig, remove_repeated_passages
from stayscope.sources.workspace import get_checkpoint_dir, stage
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)

LINE_UNITS = UnitConfig("line", min_words=1, passage_words=None)


def test_line_deduplication_matches_naive_search(spark):
    rng = random.Random(0)
    transforms = [str, str.upper, lambda line: " " + line.replace(" ", " \t ")]
    lines = [generate_text(i, 4, "south") + " \U0001d400" for i in range(60)]
    texts = [
        "\n".join(rng.choice(transforms)(rng.choice(lines)) for _ in range(4))
        for _ in range(40)
    ]
    actual = collect_by_key(
        remove_repeated_passages(documents(spark, texts), LINE_UNITS), "doc_id"
    )
    seen = set()
    for doc_id, text in enumerate(texts):
        expected_words = []
        for line in text.split("\n"):
            expected_words += (
                [] if tuple(line.lower().split()) in seen else line.split()
            )
            seen.add(tuple(line.lower().split()))
        row = actual[doc_id]
        assert row["text"].split() == expected_words
        assert row["removed_chars"] == len(text) - len(row["text"])
        for span in row["removed"]:
            original_words = (
                texts[span["kept_doc_id"]][span["kept_start"] :].lower().split()
            )
            assert (
                text[span["start"] : span["end"]].lower().split()[:4]
                == original_words[:4]
            )


def test_removes_long_inline_passages_and_keeps_short_ones(spark):
    passages = [generate_text(f"passage {i}", 50 + i) for i in range(30)]
    phrase = generate_text("phrase", 35)
    snippets = [*passages, *passages, phrase, phrase]
    texts = [
        f"{generate_text(i, i)} {snippet} {generate_text(-i - 1, 20)}"
        for i, snippet in enumerate(snippets)
    ]
    actual = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        if not 30 <= doc_id < 60:
            assert actual[doc_id]["text"] == text and actual[doc_id]["removed"] == []
            continue
        (span,) = actual[doc_id]["removed"]
        removed_text = text[span["start"] : span["end"]]
        assert span["kept_doc_id"] == doc_id - 30 and removed_text == snippets[doc_id]
        assert actual[doc_id]["text"] == text.replace(removed_text, "")


def test_removes_overlapping_excerpts_at_exact_boundaries(spark):
    rng = random.Random(1)
    source_words = [f"w{i}" for i in range(1500)]
    excerpts = [
        source_words[start:][: rng.randint(40, 120)]
        for start in rng.sample(range(1400), 60)
    ]
    texts = [f"head{i} {' '.join(words)} tail{i}" for i, words in enumerate(excerpts)]
    actual = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    for doc_id, words in enumerate(excerpts):
        overlaps = [set(words) & set(earlier) for earlier in excerpts[:doc_id]]
        must_remove, may_remove = (
            {word for overlap in overlaps if len(overlap) >= n for word in overlap}
            for n in (50, 36)
        )
        assert (
            must_remove
            <= set(texts[doc_id].split()) - set(actual[doc_id]["text"].split())
            <= may_remove
        )


def test_deduplicates_short_lines_and_documents_but_keeps_common_phrases(spark):
    line = generate_text("line", 15)
    phrase = generate_text("phrase", 14)
    short_doc = f"{generate_text(1, 3)}\n{generate_text(2, 4)}"
    texts = [
        f"{generate_text(i, 40)}\n{line}\n{generate_text(-i, 5)}\n{phrase}"
        for i in (3, 4)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, [*texts, short_doc, short_doc.upper(), "ok", "ok"])
    )
    expected = [texts[0], texts[1].replace(line, ""), short_doc, "", "ok", ""]
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == expected


def test_keeps_paragraphs_in_highest_priority_document(spark):
    texts = ["one\ntwo\n\nthree", "One two\n \nfour", "one\n\ntwo"]
    units = UnitConfig("paragraph", min_words=1, passage_words=None)
    deduped_df = remove_repeated_passages(
        documents(spark, texts), units, priority=-col("doc_id")
    )
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == [
        "\n\nthree",
        *texts[1:],
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    shared_text = generate_text("shared", 60)
    short_lines = "\n".join(generate_text(i, 7) for i in range(12))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, shared_text),
        (5, shared_text),
        (None, shared_text),
    ]
    rows += [(6, short_lines), (7, short_lines), (8, "la " * 500)]
    actual = records(
        remove_repeated_passages(with_clashing_columns(documents(spark, rows)))
    )
    assert len(actual) == len(rows)
    # A fully repetitive text is reduced to its first deduplication unit.
    assert {(row["doc_id"], row["text"] and row["text"].strip()) for row in actual} == {
        *((1, None), (2, ""), (3, long_text), (4, ""), (5, shared_text), (None, "")),
        *((6, short_lines), (7, ""), (8, " ".join(["la"] * 36))),
    }
    assert_columns_passed_through(actual)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "units", [UnitConfig("page"), UnitConfig(min_words=0), UnitConfig(min_words=51)]
)
def test_rejects_invalid_unit_config(spark, units):
    with pytest.raises(ConfigurationError):
        remove_repeated_passages(documents(spark, []), units)


def test_deduplicates_boilerplate_line_and_deletes_unit_scratch_files_early(
    spark, monkeypatch
):
    scratch_columns = []

    def stage_spy(df, name):
        files = Path(get_checkpoint_dir(spark)).glob("stayscope/scratch-*/*/*.parquet")
        scratch_columns.extend(
            column for file in files for column in pq.read_schema(file).names
        )
        return stage(df, name)

    monkeypatch.setattr("stayscope.llm.passages.stage", stage_spy)
    line = generate_text("common", 60)
    texts = [f"own{i}\n{line}" for i in range(1500)]
    actual = (
        remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        *(f"own{i}\n" for i in range(1, 1500)),
    ]
    assert "kept" in scratch_columns and "units" not in scratch_columns
