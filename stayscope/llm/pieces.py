"""SentencePiece encoding with subword sampling (Kudo 2018), and lossless decoding.

The possible segmentations of a word form a lattice. Forward filtering sums the probabilities of
the paths into each position; backward sampling then starts at the end of the word and samples each
piece in proportion to the probability of the paths through it. Pieces never cross word boundaries,
so the forward pass runs once per distinct word in a block, and sampling is vectorised over all
occurrences.

Each random draw is a hash of the row's key and the position in its text, so the encoding is
deterministic across partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from stayscope.errors import ConfigurationError
from stayscope.llm.corpus import resolve_tokenizer_path, with_struct_fields
from stayscope.schema import SEED

DEFAULT_MODEL = "piece_bpe_32k.model"
ALPHA = 0.5
# Longer words are split into chunks of at most this many bytes before sampling.
LONGEST_WORD = 256

_BLOCK_BYTES = 1 << 20
_SPACE = ord(" ")
# Large enough that byte fallback is sampled only when no other piece covers the character.
_BYTE_PENALTY = 40.0


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of piece bytes and log-probabilities indexed by id, with a byte-level trie."""

    spellings: list[bytes]
    log_probs: np.ndarray
    # Ids of the 256 byte fallback pieces.
    byte_ids: np.ndarray
    # ``edges[i]`` is the (parent node, byte) pair leading to node ``i + 1``. Node 0 is the root.
    edges: np.ndarray
    # Id of the piece ending at each trie node, or -1 if there is none.
    piece_at: np.ndarray

    @cached_property
    def children(self) -> np.ndarray:
        """Trie transition table from (node, byte) to the child node, or 0 if there is none."""
        table = np.zeros((len(self.piece_at), 256), np.min_scalar_type(len(self.edges)))
        table[self.edges[:, 0], self.edges[:, 1]] = np.arange(1, len(self.piece_at))
        return table

    @cached_property
    def spelled(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.large_binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spelled).to_numpy()


def load_piece_model(model_path: str | None = None) -> PieceModel:
    """Load a SentencePiece model, which must have byte fallback and no pieces that span words.

    Unigram models provide log-probabilities. BPE models provide only a merge order, so their piece
    probabilities are derived from that order using Zipf's law.
    """
    path = resolve_tokenizer_path(model_path, DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = np.array(model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]))
    piece_bytes = []
    transitions = {}
    node_to_piece = {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(piece.replace("▁", " ").encode())
            node = 0
            for byte in piece_bytes[-1]:
                node = transitions.setdefault((node, byte), len(transitions) + 1)
            node_to_piece[node] = piece_id
    if model.unk_id() in byte_ids or any(
        b" " in piece.lstrip(b" ") for piece in piece_bytes
    ):
        raise ConfigurationError(
            f"{path} lacks byte fallback, or has pieces that span words"
        )
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    if (scores == scores.round()).all():
        frequency = 1 / np.maximum(
            np.arange(len(model)) - min(node_to_piece.values()) + 1, 1
        )
        scores = np.log(frequency / frequency[list(node_to_piece.values())].sum())
    node_piece_ids = np.array(
        [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)], np.int32
    )
    return PieceModel(
        piece_bytes,
        scores,
        byte_ids,
        np.array(list(transitions), np.int32),
        node_piece_ids,
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = ALPHA,
    seed: int = SEED,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of ``text``, and ``lossless``, a round-trip check.

    Segmentations are weighted by their probability raised to ``alpha``: 0 samples uniformly, and a
    large value selects the most likely. Use a new ``seed`` per epoch. The text is not normalised.

    Null text produces null ids and empty text an empty array; texts are never truncated. Rows with
    the same ``key`` and text get the same ids, even if the key is null. Other columns are
    preserved; empty input produces empty output. No shuffle is required.
    """

    @arrow_udf("piece_ids array<int>, lossless boolean")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            texts = texts.cast(pa.large_binary())
            for start, end in _iter_block_ranges(_flatten_binary_array(texts)[1]):
                block = texts[start:end]
                ids = _encode(
                    model, alpha, block, seeds[start:end].to_numpy().view(np.uint64)
                )
                lossless = pc.equal(_decode(model, ids), block).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, lossless], ["piece_ids", "lossless"]
                )

    return with_struct_fields(
        docs, encode.asNondeterministic()("text", xxhash64(lit(seed), key))
    )


def decode_pieces(piece_ids: Column, model: PieceModel) -> Column:
    """Decode ``piece_ids`` to text, returning null for null input.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes, such as those at the
    end of a truncated sequence, are replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(model, ids).cast(pa.binary())

    return make_valid_utf8(decode(piece_ids).cast("string"))


def _flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a large binary array and the offsets of its values."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _iter_block_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return index ranges that group consecutive values into blocks of about ``_BLOCK_BYTES``."""
    split_points = np.searchsorted(offsets, np.arange(0, offsets[-1], _BLOCK_BYTES))
    return pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))


def _decode(model: PieceModel, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.spellings)),
        flat_ids,
        len(model.spellings),
    )
    data, piece_offsets = _flatten_binary_array(model.spelled.take(lookup_ids))
    n_pieces = ids.value_lengths().fill_null(0).to_numpy()
    texts = _to_binary_array(
        data, piece_offsets[np.concatenate([[0], np.cumsum(n_pieces)])]
    )
    has_space_prefix = pc.starts_with(texts, " ")
    stripped_texts = pc.if_else(
        has_space_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(ids.is_null(), None, stripped_texts)


def _encode(
    model: PieceModel, alpha: float, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    # Prepend a space (SentencePiece's dummy prefix) so the first word is encoded like the rest.
    prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
    has_text = pc.greater(pc.binary_length(texts), 0)
    data, text_offsets = _flatten_binary_array(
        pc.if_else(has_text, prefixed_texts, texts).fill_null(b"")
    )
    word_offsets = _word_bounds(data, text_offsets)
    n_words = np.diff(np.searchsorted(word_offsets, text_offsets))
    # Each word's RNG counter is the row's seed plus the word's end offset within its text.
    counter_bases = seeds - text_offsets[:-1].view(np.uint64)
    counters = np.repeat(counter_bases, n_words) + word_offsets[1:].view(np.uint64)
    piece_ids_by_end = np.empty(len(data), np.int32)
    for start, end in _iter_block_ranges(word_offsets):
        block = slice(word_offsets[start], word_offsets[end])
        words = _to_binary_array(
            data[block], word_offsets[start : end + 1] - word_offsets[start]
        )
        piece_ids_by_end[block] = _sample_backward(
            model, alpha, words, counters[start:end]
        )
    ends = np.flatnonzero(piece_ids_by_end >= 0)
    list_offsets = np.searchsorted(ends, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, piece_ids_by_end[ends], mask=texts.is_null()
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each word's start offset, including leading spaces, followed by the final end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    for word_idx in np.flatnonzero(np.diff(word_offsets) > LONGEST_WORD):
        split_points = np.arange(
            word_offsets[word_idx], word_offsets[word_idx + 1], LONGEST_WORD - 3
        )[1:]
        for _ in range(3):
            split_points -= data[split_points] >> 6 == 0b10
        is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def _build_lattice(
    model: PieceModel, data: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Build one column per byte of the piece ids ending there, shortest first and padded with -1."""
    has_next_byte = np.ones(len(data), bool)
    has_next_byte[word_offsets[1:] - 1] = False
    positions = np.arange(len(data))
    nodes = model.children[0].take(data)
    single_byte_ids = model.piece_at.take(nodes)
    arcs = [
        (
            0,
            positions,
            np.where(single_byte_ids >= 0, single_byte_ids, model.byte_ids.take(data)),
        )
    ]
    n_arcs = np.ones(len(data), np.int16)
    while len(active := np.flatnonzero((nodes != 0) & has_next_byte.take(positions))):
        positions = positions.take(active) + 1
        nodes = model.children.take(
            nodes.take(active).astype(np.intp) * 256 + data.take(positions)
        )
        piece_ids = model.piece_at.take(nodes)
        matched = np.flatnonzero(piece_ids >= 0)
        ends = positions.take(matched)
        arcs.append((n_arcs.take(ends), ends, piece_ids.take(matched)))
        n_arcs[ends] += 1
    lattice = np.full((n_arcs.max(), len(data)), -1, np.int32)
    for row, ends, piece_ids in arcs:
        lattice[row, ends] = piece_ids
    return lattice


def _filter_forward(
    model: PieceModel, alpha: float, lattice: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Compute the CDF over each byte's candidate pieces, given that a piece ends at that byte."""
    scores = np.append(alpha * model.log_probs, -np.inf).astype(np.float32)
    scores[model.byte_ids] = scores[:-1].min() - _BYTE_PENALTY
    # Log of the total probability of all paths ending at each byte.
    forward_scores = np.zeros(lattice.shape[1], np.float32)
    cdf = np.empty(lattice.shape, np.float32)
    positions = word_offsets[:-1]
    word_ends = word_offsets[1:]
    while len(positions):
        piece_ids = lattice.take(positions, axis=1).astype(np.intp)
        path_scores = forward_scores.take(
            positions - model.lengths.take(piece_ids)
        ) + scores.take(piece_ids)
        max_scores = path_scores.max(axis=0)
        cum_weights = np.exp(path_scores - max_scores)
        for row in range(1, len(cum_weights)):
            cum_weights[row] += cum_weights[row - 1]
        cdf[:, positions] = cum_weights / cum_weights[-1]
        # Leave each word's last byte at 0, as it is the initial score for the next word.
        active = np.flatnonzero(positions + 1 < word_ends)
        positions = positions.take(active)
        word_ends = word_ends.take(active)
        forward_scores[positions] = (max_scores + np.log(cum_weights[-1])).take(active)
        positions = positions + 1
    return cdf


def _sample_backward(
    model: PieceModel, alpha: float, words: pa.Array, counters: np.ndarray
) -> np.ndarray:
    """Return the id of the sampled piece ending at each byte of ``words``, or -1 if none does."""
    encoded = words.dictionary_encode()
    distinct_data, distinct_offsets = _flatten_binary_array(encoded.dictionary)
    lattice = _build_lattice(model, distinct_data, distinct_offsets)
    cdf = _filter_forward(model, alpha, lattice, distinct_offsets)
    data, word_offsets = _flatten_binary_array(words)
    piece_ids_by_end = np.full(len(data), -1, np.int32)
    positions, remaining_bytes = word_offsets[1:] - 1, np.diff(word_offsets)
    columns = distinct_offsets[1:].take(encoded.indices.to_numpy()) - 1
    while len(positions):
        draws = _draw_uniform(counters)
        rows = np.zeros(len(positions), np.uint8)
        for cum_probs in cdf[:-1]:
            rows += cum_probs.take(columns) < draws
        piece_ids = lattice.take(rows.astype(np.intp) * len(distinct_data) + columns)
        piece_ids_by_end[positions] = piece_ids
        lengths = model.lengths.take(piece_ids)
        active = np.flatnonzero(remaining_bytes > lengths)
        positions, remaining_bytes, columns = (
            (values - lengths).take(active)
            for values in (positions, remaining_bytes, columns)
        )
        counters = (counters - lengths.view(np.uint64)).take(active)
    return piece_ids_by_end


def _draw_uniform(counters: np.ndarray) -> np.ndarray:
    """Generate a uniform value in (0, 1] for each counter using SplitMix64."""
    state = counters * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((state >> 40).view(np.int64) + 1).astype(np.float32) / np.float32(1 << 24)
