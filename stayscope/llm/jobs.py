"""Jobs that run the corpus operators on full input tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr

from stayscope.llm.corpus import read_corpus
from stayscope.llm.languages import identify_languages, fit_language_profiles
from stayscope.llm.lines import remove_duplicate_lines
from stayscope.llm.mixing import Weights, build_mix_report
from stayscope.llm.passages import remove_repeated_passages
from stayscope.llm.permutation_index import build_index, find_nearest_neighbors
from stayscope.llm.pieces import encode_pieces, load_piece_model
from stayscope.llm.simhash import find_near_duplicate_groups
from stayscope.llm.token_ledger import TokenLedger, count_tokens
from stayscope.llm.toxicity import fit_toxicity_model, score_toxicity
from stayscope.sources import files
from stayscope.sources.tables import read_unchecked, require_columns, spread, table_path
from stayscope.sources.workspace import resolve_output_dir

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spread(
        read_corpus(spark, data_dir).select("doc_id", "text", *columns), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return expr(f"crc32(BINARY(STRING(doc_id))) % {n_folds} <=> {fold}").alias(
        "held_out"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang").select("*", _in_fold(2, 4))
    identified = identify_languages(
        docs.drop("lang"), fit_language_profiles(docs.filter("NOT held_out"))
    )
    return identified.drop("text")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line."""
    return remove_duplicate_lines(_read_documents(spark, data_dir))


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Apply a batch of documents to the ledger at ``output_dir`` and return its token totals.

    Documents are upserted by id, and ids in the optional ``deleted_documents`` table are deleted.
    ``batch_id`` defaults to ``data_dir``, so by default each directory is applied only once.
    """
    ledger = TokenLedger(
        spark, resolve_output_dir(spark, data_dir, output_dir, "update_token_totals")
    )
    token_counts = count_tokens(
        _read_documents(spark, data_dir, "source", "lang"), ranks_path
    )
    has_deletions = files.exists(spark, table_path(data_dir, "deleted_documents"))
    deleted_ids = (
        read_corpus(spark, data_dir, "deleted_documents") if has_deletions else None
    )
    ledger.apply(batch_id or str(data_dir), token_counts, deleted_ids)
    return ledger.totals()


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and report whether they round-trip."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir), load_piece_model(model_path)
    )
    return encoded.drop("text").withColumn("n_pieces", array_size("piece_ids"))


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbors of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_unchecked(spark, data_dir, "embeddings")
    require_columns(vectors, ["vec_id", "embedding"], "Table 'embeddings'")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return find_nearest_neighbors(build_index(vectors), queries, k)


def plan_source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = SOURCE_WEIGHTS,
    budget: float = 1.0,
) -> DataFrame:
    """Report how many words each document contributes to the weighted source mix."""
    return build_mix_report(read_corpus(spark, data_dir), weights, budget)


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir).select("*", _in_fold(1, 3))
    labels = read_corpus(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    scored = score_toxicity(
        docs, fit_toxicity_model(docs.filter("NOT held_out"), labels)
    )
    likelihood_cols = "toxic_log_likelihood", "ordinary_log_likelihood"
    return scored.select("doc_id", "held_out", "score", "predicted", *likelihood_cols)
