"""SentencePiece encoding and decoding using suffix-array matching and edge relaxation.

Each task concatenates the uncached words of a batch and looks up every vocabulary piece in their suffix array. Each
match is a lattice edge from its start position to its exclusive end position. The edges are sorted by position and
relaxed in that order, which leaves one path through every word:

* A unigram model selects the edge whose path has the highest total score.
* In a BPE model, scores rank merges and must not be summed. A sequence of pieces is the BPE output if and only if
  every adjacent pair, re-encoded in isolation, yields the same two pieces. An edge is therefore selected if this
  holds for its piece and the piece selected at its start position.

The ids match those of the ``sentencepiece`` library, which is used only to load the model and normalize text.
User-defined symbols get no special handling.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farebox.llm import batches
from farebox.llm.suffix_array import SEPARATOR, PatternSet, to_code_points
from farebox.llm.word_cache import Encoded, WordCache
from farebox.llm.words import TextBytes, Words

Edge = tuple[int, int, str]

# SentencePiece's whitespace symbol, and the penalty subtracted from the lowest piece score for unknown characters.
_SPACE_SYMBOL = "▁"
_UNKNOWN_PENALTY = 10.0

_MAX_LATTICE_CHARS = 1 << 18
_EDGE_BATCH_SIZE = 1 << 16
_PAIR_CACHE_SIZE = 1 << 18


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``ids``, the piece ids of the full ``text``, and ``round_trip``, whether they decode back to it.

    Null text is treated as empty and produces no ids. The round trip fails if the model's normalization changes the
    text or if it contains U+2581, which decodes as a space. Rows are encoded independently, so duplicate rows and
    other columns are preserved. The model file is read on the driver only.
    """
    get_model = batches.broadcast_per_worker(
        docs.sparkSession, Path(model_path).read_bytes(), PieceModel
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(get_model().decode(ids), texts)], ["ids", "round_trip"]
        )

    encoded = docs.withColumn(
        "ids",
        batches.map_text_batches(
            encode, "struct<ids: array<int>, round_trip: boolean>"
        ),
    )
    return encoded.withColumns(
        {"round_trip": F.col("ids.round_trip"), "ids": F.col("ids.ids")}
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``. Duplicate rows and other columns are preserved.

    A null or empty list decodes to an empty string. Control pieces produce no output, null and out-of-vocabulary ids
    decode to the model's unknown-piece text, and invalid UTF-8 bytes decode to U+FFFD.
    """
    get_model = batches.broadcast_per_worker(
        df.sparkSession, Path(model_path).read_bytes(), PieceModel
    )

    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in id_batches:
            for span in batches.slice_by_size(
                ids.value_lengths().to_numpy(), batches.CHUNK_BYTES // 4
            ):
                yield get_model().decode(ids[span])

    ids = F.coalesce(F.col("ids"), F.array()).cast("array<long>")
    return df.withColumn("text", F.arrow_udf(decode, "string")(ids))


class PieceModel:
    """Task-local encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        self._ids = {model.id_to_piece(id_): id_ for id_ in normal_ids}
        self._scores = {piece: model.get_score(id_) for piece, id_ in self._ids.items()}
        self._pieces = np.array(list(self._ids), object)
        self._patterns = PatternSet(list(self._ids))
        self._surfaces = pa.array(
            map(self._surface, range(len(model))), pa.large_binary()
        )
        self._byte_ids = {
            self._surface(id_)[0]: id_
            for id_ in range(len(model))
            if model.is_byte(id_)
        }
        self._words_stand_alone = not any(
            _SPACE_SYMBOL in piece.lstrip(_SPACE_SYMBOL) for piece in self._ids
        )
        self._adds_space = model.normalize("a").startswith(_SPACE_SYMBOL)
        self._relax = (
            self._relax_by_scores if _is_unigram(model) else self._relax_by_merges
        )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of ids."""
        return self._cache.encode(
            self._split([self._model.normalize(text) for text in texts.to_pylist()])
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode non-null lists of ids to texts."""
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = TextBytes.of(self._surfaces.take(valid_ids))
        bounds = offsets[
            batches.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ].tolist()
        prefix = " " if self._adds_space else ""
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(prefix)
            for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(_SPACE_SYMBOL, " ").encode()

    def _split(self, normalized_texts: list[str]) -> Words:
        """Split texts before each run of spaces, unless a vocabulary piece could span such a boundary."""
        data, starts = TextBytes.of(pa.array(normalized_texts, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone:
            first, second, third = _SPACE_SYMBOL.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[spaces[np.diff(spaces, prepend=0) != 3]] = True
        is_boundary[starts] = True
        bounds = np.flatnonzero(is_boundary)
        return Words(data, bounds[:-1], bounds[1:], np.searchsorted(bounds, starts))

    def _encode_words(self, words: list[str]) -> Iterator[Encoded]:
        for span in batches.slice_by_size(
            np.array([len(word) for word in words]), _MAX_LATTICE_CHARS
        ):
            text, starts = to_code_points(words[span])
            best_pieces = self._relax(self._edges(text), len(text))
            paths = [
                self._walk_back(best_pieces, start, end - 1)
                for start, end in pairwise(starts.tolist())
            ]
            yield list(chain.from_iterable(paths)), list(map(len, paths))

    def _edges(self, text: np.ndarray) -> Iterator[Edge]:
        """Yield ``(start, end, piece)`` for every matched piece and unknown character, ordered by start position."""
        starts, pattern_indices = self._patterns.find(text)
        lengths = self._patterns.lengths[pattern_indices]
        is_unknown = text != SEPARATOR
        is_unknown[starts[lengths == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        pieces = np.concatenate(
            [
                self._pieces[pattern_indices],
                np.array(list(map(chr, text[unknown])), object),
            ]
        )
        starts, ends = np.concatenate([starts, unknown]), np.concatenate(
            [starts + lengths, unknown + 1]
        )
        order = np.argsort(starts)
        for offset in range(0, len(order), _EDGE_BATCH_SIZE):
            indices = order[offset : offset + _EDGE_BATCH_SIZE]
            yield from zip(
                starts[indices].tolist(),
                ends[indices].tolist(),
                pieces[indices].tolist(),
            )

    def _relax_by_merges(self, edges: Iterable[Edge], num_positions: int) -> list[str]:
        """Return the last piece on the BPE path to each position. Word starts have no incoming edge."""
        best_pieces = [""] * num_positions
        is_valid_pair = self._stay_apart
        for start, end, piece in edges:
            if not best_pieces[end] and is_valid_pair(best_pieces[start], piece):
                best_pieces[end] = piece
        return best_pieces

    def _relax_by_scores(self, edges: Iterable[Edge], num_positions: int) -> list[str]:
        best_pieces = [""] * num_positions
        best_scores = [0.0] * num_positions
        unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        for start, end, piece in edges:
            path_score = best_scores[start] + self._scores.get(piece, unknown_score)
            if not best_pieces[end] or path_score > best_scores[end]:
                best_pieces[end], best_scores[end] = piece, path_score
        return best_pieces

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` yields the same pieces, merging by best score and then leftmost."""
        symbols = list(left + right)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
        return symbols == ([left, right] if left else [right])

    def _walk_back(self, best_pieces: list[str], start: int, end: int) -> list[int]:
        """Backtrack through the lattice to collect a word's ids.

        Unknown characters use byte fallback if the model has it. Otherwise each run of them maps to one unknown id.
        """
        ids: list[int] = []
        while end > start:
            piece = best_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids[::-1]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by probing for n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
