"""Build a deduplicated, weighted and tokenized training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
All but the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length

from stayscope.cli import main
from stayscope.llm.corpus import CORPUS_TYPES, read_corpus
from stayscope.llm.jobs import SOURCE_WEIGHTS
from stayscope.llm.languages import filter_by_language_score, fit_language_profiles
from stayscope.llm.lines import remove_duplicate_lines
from stayscope.llm.mixing import mix_sources
from stayscope.llm.pieces import encode_pieces, load_piece_model
from stayscope.llm.simhash import drop_near_duplicates
from stayscope.sources.artifacts import write_table
from stayscope.sources.tables import spread
from stayscope.sources.workspace import resolve_output_dir

_COLUMNS = list(CORPUS_TYPES["documents"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a corpus language and set ``lang`` to the predicted language."""
    docs = spread(docs, "doc_id")
    identified = filter_by_language_score(docs, fit_language_profiles(docs))
    return identified.withColumn("lang", col("lang_pred")).select(_COLUMNS)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines and drop documents that become blank as a result."""
    deduplicated = remove_duplicate_lines(docs)
    filtered = deduplicated.filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered.withColumn("n_chars", length("text").cast("bigint")).select(
        _COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs).select(_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, SOURCE_WEIGHTS).select(_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece ids and run a round-trip check."""
    encoded = encode_pieces(spread(docs.select(_COLUMNS), "doc_id"), load_piece_model())
    return encoded.drop("text").withColumn("n_pieces", array_size("piece_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, writing one table per stage."""
    output_path = resolve_output_dir(spark, sf_dir, output_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
