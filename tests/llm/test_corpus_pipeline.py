"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from stayscope.llm.pieces import decode_pieces, load_piece_model
from tests.helpers import collect_by_key, records
from tests.llm.samples import documents, generate_text


def run(spark, rows, tmp_path):
    documents(spark, rows).write.parquet(f"{tmp_path}/data/documents.parquet")
    return corpus_pipeline.run(spark, f"{tmp_path}/data", f"{tmp_path}/out")


def test_removes_invalid_and_duplicate_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = {
        i: generate_text(i, 3000 if i == 40 else 100, ("north", "south")[i % 2])
        for i in range(41)
    }
    rows = [
        (i, text, "south" if i % 2 else "north", "ab"[i % 4 == 1])
        for i, text in clean_texts.items()
    ]
    rows += [
        (50, None, None, None),
        (51, "12345 !!!", "north", "a"),
        (52, clean_texts[0], "north", "a"),
        (53, f"{generate_text(53, 100)}\n{clean_texts[2]}s", None, "a"),
        (54, f"{clean_texts[40]} wheaing", "north", "a"),
        rows[4],
    ]
    encoded_df = run(spark, rows, tmp_path)
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs[:-1])
    lang_filter_ids, line_dedup_ids, doc_dedup_ids = (
        {row.doc_id for row in df.collect()} for df in stage_dfs[:3]
    )
    assert lang_filter_ids == {
        *clean_texts,
        52,
        53,
        54,
    } and line_dedup_ids == lang_filter_ids - {52}
    assert doc_dedup_ids == line_dedup_ids - {54}

    deduped_docs = collect_by_key(stage_dfs[2], "doc_id")
    assert {
        doc_id: row["text"] for doc_id, row in deduped_docs.items()
    } == clean_texts | {53: generate_text(53, 100)}
    assert (deduped_docs[53]["lang"], deduped_docs[53]["n_chars"]) == (
        "north",
        len(generate_text(53, 100)),
    )
    decoded_rows = records(
        encoded_df.withColumn(
            "text", decode_pieces(col("piece_ids"), load_piece_model())
        )
    )
    assert all(
        row["text"] == deduped_docs[row["doc_id"]]["text"] and row["lossless"]
        for row in decoded_rows
    )
    copy_counts = Counter(row["doc_id"] for row in decoded_rows)
    assert copy_counts == Counter(row.doc_id for row in stage_dfs[3].collect())
    source_copy_counts = {
        (row["source"], copy_counts[doc_id]) for doc_id, row in deduped_docs.items()
    }
    assert source_copy_counts == {("a", 0), ("a", 1), ("b", 3)}


def test_handles_empty_input(spark, tmp_path):
    assert run(spark, [], tmp_path).collect() == []
