"""Split blocks of CSV text into records in parallel, without reading a whole file in one task.

A line break ends a record only outside quotes, and the quote state depends on all preceding text.
Blocks are grouped into chunks (the ``stretch`` column), and each chunk first computes its exit
state for every possible entry state. Chaining these small transition tables resolves the actual
entry states. Each chunk is then split independently, and only records that span chunk boundaries
are reassembled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sort_array,
    struct,
    substr,
    when,
)

from stayscope.errors import ConfigurationError
from stayscope.operators.ordering import running_totals
from stayscope.sources import files
from stayscope.sources.workspace import Materializer

# Number of blocks (a few thousand characters each) or lines in a chunk of a few hundred KiB.
BLOCKS_PER_CHUNK = 64
LINES_PER_CHUNK = 4_096

# Parser states: opening quote allowed, in unquoted text, inside quotes, and at the start of the file.
_MAY_OPEN, _PLAIN, _QUOTED, _FILE_START = _STATES = range(4)

_MAX_NAME_LENGTH = 100
_QUOTED_PARTS = r'(?:"[^"]*+")*+'
_FIELD = rf'{_QUOTED_PARTS}(?!")[^,\r\n]*+'


def read_file_blocks(spark: SparkSession, path: str, export_id: int) -> DataFrame:
    """Read a CSV file as single-line blocks, using one task per input split."""
    files.require_path(spark, path, "CSV data")
    if not files.is_file(spark, path):
        raise ConfigurationError(f"{path} is a folder; name one CSV file")
    # A split of n bytes has at most n + 1 lines, so block_no preserves file order.
    line_in_split = f"monotonically_increasing_id() % {2**33}"
    return spark.read.text(path, lineSep="\n").selectExpr(
        f"{export_id}L AS export_id",
        f"2 * _metadata.file_block_start + {line_in_split} AS block_no",
        "concat(value, chr(10)) AS block_text",
    )


def split_records(
    blocks_df: DataFrame,
    materialize: Materializer,
    blocks_per_chunk: int = BLOCKS_PER_CHUNK,
) -> DataFrame:
    """Return one row per non-empty ``record`` of each ``export_id``, with ``place`` as its sort key.

    LF, CRLF and CR all terminate a record, and a leading byte-order mark is dropped. If a file
    ``ends_in_quotes``, the unterminated quote is closed so that its header can still be parsed.
    """
    block_texts = sort_array(collect_list(struct("block_no", "block_text")))[
        "block_text"
    ]
    chunks_df = (
        blocks_df.filter("block_text <> ''")
        .groupBy("export_id", expr(f"block_no div {blocks_per_chunk} AS stretch"))
        .agg(array_join(block_texts, "").alias("text"))
    )
    exit_states = array(
        *(_state_after(_with_state_prefix(lit(state))) for state in _STATES)
    )
    chunks_df = materialize(chunks_df.withColumn("exits", exit_states))
    resolved_df = chunks_df.join(
        _resolve_entry_states(chunks_df.drop("text")), ["export_id", "stretch"]
    )
    pieces_df = materialize(_split_chunks(resolved_df))

    boundary_df = running_totals(
        pieces_df.filter("crosses"), ["export_id"], [col("place")], ["starts"]
    )
    reassembled_df = boundary_df.groupBy(
        "export_id", "ends_in_quotes", "running_starts", "total_starts"
    ).agg(
        F.min("place").alias("place"),
        expr(
            "array_join(sort_array(collect_list(struct(place, piece))).piece, '') AS piece"
        ),
    )
    closed_piece = expr(
        """piece || IF(ends_in_quotes AND running_starts = total_starts, '"', '')"""
    )
    columns = ["export_id", "ends_in_quotes", "place", "piece"]
    complete_df = pieces_df.filter("NOT crosses").select(columns)
    records_df = complete_df.union(
        reassembled_df.withColumn("piece", closed_piece).select(columns)
    )
    record = rtrim("piece", lit("\r\n"))
    return records_df.withColumn("record", record).drop("piece").filter("record <> ''")


def _with_state_prefix(state: Column) -> Column:
    """Prefix a chunk's text with one character that puts a new parser into ``state``."""
    text = col("text")
    has_bom = (state == _FILE_START) & text.startswith("\ufeff")
    prefix = when(state == _PLAIN, "x").when(state == _QUOTED, '"').otherwise(",")
    return concat(prefix, when(has_bom, substr(text, lit(2))).otherwise(text))


def _state_after(text: Column) -> Column:
    # The remainder is empty, the last field's first unquoted character, or its unclosed quote.
    remainder = regexp_extract(
        text, rf"(?s)\A(?:{_FIELD}[,\r\n])*+{_QUOTED_PARTS}(.?)", 1
    )
    states = create_map(lit(""), lit(_MAY_OPEN), lit('"'), lit(_QUOTED))
    return coalesce(states[remainder], lit(_PLAIN))


def _resolve_entry_states(transitions_df: DataFrame) -> DataFrame:
    """Resolve each chunk's entry state by chaining the ``exits`` transitions in file order.

    This processes only a few bytes per chunk of a few hundred KiB.
    """

    def resolve_file_states(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("stretch")
        states = [_FILE_START]
        for exit_states in chunks["exits"].to_pylist():
            states.append(exit_states[states[-1]])
        ends_in_quotes = pa.repeat(states.pop() == _QUOTED, len(chunks))
        resolved = chunks.drop_columns("exits").append_column("state", pa.array(states))
        return resolved.append_column("ends_in_quotes", ends_in_quotes)

    schema = "export_id bigint, stretch bigint, state bigint, ends_in_quotes boolean"
    return transitions_df.groupBy("export_id").applyInArrow(resolve_file_states, schema)


def _split_chunks(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk at record boundaries, flagging its first and last pieces as ``crosses``."""
    # An unterminated quote would collect the rest of the file into one record. Such a file is
    # rejected regardless of the quoted content, so replace fully quoted chunks with a placeholder.
    is_discardable = expr(
        f"ends_in_quotes AND state = {_QUOTED} AND length(text) > {_MAX_NAME_LENGTH}"
    ) & ~replace("text", lit('""')).contains('"')
    truncated_df = chunks_df.withColumn(
        "text", when(is_discardable, "...").otherwise(col("text"))
    )
    # Append a sentinel character so that the last piece is never a complete record.
    padded = concat(_with_state_prefix(col("state")), lit("x"))
    pieces = regexp_extract_all(
        padded, lit(rf"(?s){_FIELD}(?:,{_FIELD})*+[\r\n]|.+"), 0
    )
    return (
        truncated_df.select(
            "export_id", "ends_in_quotes", "stretch", pieces.alias("pieces")
        )
        .selectExpr("* EXCEPT (pieces)", "size(pieces) - 1 AS last", "pieces")
        .selectExpr(
            "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (piece_no, padded)"
        )
        .selectExpr("*", "INT(piece_no = 0) AS lead", "INT(piece_no = last) AS trail")
        .selectExpr(
            "export_id",
            "ends_in_quotes",
            "struct(stretch, piece_no) AS place",
            "substring(padded, 1 + lead, length(padded) - lead - trail) AS piece",
            "lead + trail > 0 AS crosses",
            "INT(trail > lead) AS starts",
        )
    )
