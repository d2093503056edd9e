"""SentencePiece BPE encoding and decoding, with merges vectorised across all words in a batch."""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from tablewright.llm import arrays

# The vectorised loop needs one iteration per merge, so longer words use a heap-based merge with identical output.
LONG_WORD_THRESHOLD = 256

_SPACE_MARK = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, without BOS or EOS tokens. Requires no shuffle.

    ``with_decoded`` also decodes the ids into ``decoded`` in the same pass. Null and empty texts produce no ids.
    Rows are encoded independently, so duplicates are preserved. Existing columns with these names are overwritten.
    """
    if not with_decoded:
        return docs.withColumn(
            "ids", arrays.map_text_batches(vocabulary.encode, text_col, "array<int>")
        )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    round_trip_df = docs.withColumn(
        "ids",
        arrays.map_text_batches(
            encode_and_decode, text_col, "ids array<int>, decoded string"
        ),
    )
    return round_trip_df.withColumns(
        {"decoded": col("ids.decoded"), "ids": col("ids.ids")}
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode each array of token ids, adding or replacing the ``decoded`` column.

    A null array decodes to an empty string, null and control ids produce no output, and each byte piece that is not
    part of a valid character decodes to U+FFFD. Out-of-vocabulary ids are treated as the unknown piece.
    """
    return df.withColumn(
        "decoded",
        arrays.map_list_batches(vocabulary.decode, array_compact(ids_col), "string"),
    )


class Vocabulary:
    """Lookup tables built from a model file. They are serialised with the tasks, so executors do not need the file.

    The model must be BPE with byte fallback and no normalisation beyond escaping spaces; others raise ``ValueError``.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self._no_piece = len(ids)
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_control = np.array([model.is_control(i) for i in ids])
        special_ids = {
            self._unknown,
            *self._byte_ids.tolist(),
            *np.flatnonzero(self._is_control).tolist(),
        }
        piece_to_id = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in ids
            if i not in special_ids
        }

        code_point_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        merges = {
            self._pair_key(piece_to_id[piece[:split]], piece_to_id[piece[split:]]): i
            for piece, i in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._character_ids = _LookupTable(code_point_to_id, self._no_piece)
        self._merged_ids = _LookupTable(merges, self._no_piece)
        # Pieces with equal scores share a rank, and the _no_piece sentinel ranks last.
        self._ranks = np.unique(
            [*(-model.get_score(i) for i in ids), np.inf], return_inverse=True
        )[1]

        surfaces = {i: piece.encode() for piece, i in piece_to_id.items()}
        start_surfaces = {
            i: surface.removeprefix(b" ") for i, surface in surfaces.items()
        }
        special_surfaces = {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        special_surfaces[self._unknown] = model.decode([self._unknown]).encode()
        # The first half holds each id's mid-text surface form; the second half holds its start-of-text form.
        self._surfaces = pa.array(
            [
                table.get(i, b"")
                for table in (
                    surfaces | special_surfaces,
                    start_surfaces | special_surfaces,
                )
                for i in ids
            ]
        )

        probe_text = "  Unbelievable ﬁndings,\tÅngström  \U0010fffd "
        has_multiword_piece = any(" " in piece.lstrip(" ") for piece in piece_to_id)
        if has_multiword_piece or self.encode(pa.array([probe_text])).to_pylist() != [
            model.encode(probe_text)
        ]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback that leaves its input as it is"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids, running BPE once per distinct word."""
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        pieces, piece_counts = self._merge(*self._symbols(words.dictionary))
        word_indices = words.indices.to_numpy()
        counts = piece_counts[word_indices]
        ids = pieces[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(piece_counts)[word_indices], counts
            )
        ]
        return arrays.to_list_array(
            ids, np.diff(arrays.lengths_to_offsets(counts)[text_offsets])
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Neither the lists nor the ids may be null."""
        ids = id_lists.flatten().to_numpy()
        ids = np.where((ids >= 0) & (ids < self._no_piece), ids, self._unknown)
        row_offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_control = self._is_control[ids]
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, row_offsets[:-1])
        ]
        ids[first_positions[first_positions < row_offsets[1:]]] += self._no_piece
        data, offsets = arrays.to_flat_bytes(self._surfaces.take(ids))
        # Byte pieces do not combine into a character across a control id.
        split_points = np.union1d(row_offsets, np.flatnonzero(is_control))
        data, offsets = arrays.to_flat_bytes(
            _decode_utf8(arrays.from_flat_bytes(data, offsets[split_points]))
        )
        return arrays.from_flat_bytes(
            data, offsets[np.searchsorted(split_points, row_offsets)]
        ).view(pa.string())

    def _pair_key(self, left, right):
        return left * self._no_piece + right

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids and the symbol count per word.

        Each character maps to one id, or falls back to one id per byte if it is out of vocabulary.
        """
        data, offsets = arrays.to_flat_bytes(words)
        is_char_start = (data & 0xC0) != 0x80
        char_ids = self._character_ids.of_all(arrays.to_code_points(data))[
            np.cumsum(is_char_start) - 1
        ]
        is_unknown = char_ids == self._no_piece
        keep_mask = is_char_start | is_unknown
        return np.where(is_unknown, self._byte_ids[data], char_ids)[keep_mask], np.diff(
            arrays.lengths_to_offsets(keep_mask)[offsets]
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the resulting piece ids and the piece count per word."""
        offsets = arrays.lengths_to_offsets(lengths)
        # Each final piece is stored at the position of its first symbol.
        pieces = np.full(len(symbols), self._no_piece, np.int32)
        is_short = lengths <= LONG_WORD_THRESHOLD
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            pieces[span] = self._merge_long_word(symbols[span].tolist())

        positions = np.flatnonzero(np.repeat(is_short, lengths))
        symbols = symbols[positions]
        lengths = lengths[is_short]
        while len(symbols):
            word_offsets = arrays.lengths_to_offsets(lengths)
            merged_ids = self._merged_ids.of_all(
                self._pair_key(symbols, np.roll(symbols, -1))
            )
            merged_ids[word_offsets[1:] - 1] = self._no_piece
            sort_keys = self._ranks[merged_ids] << 32 | np.arange(len(symbols))
            merge_indices = (
                np.minimum.reduceat(sort_keys, word_offsets[:-1]) & 0xFFFFFFFF
            )
            has_merge = merged_ids[merge_indices] != self._no_piece
            is_active = np.repeat(has_merge, lengths)
            pieces[positions[~is_active]] = symbols[~is_active]
            merge_indices = merge_indices[has_merge]
            symbols[merge_indices] = merged_ids[merge_indices]
            is_active[merge_indices + 1] = False
            symbols = symbols[is_active]
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1

        has_piece = pieces != self._no_piece
        return pieces[has_piece], np.diff(arrays.lengths_to_offsets(has_piece)[offsets])

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word in place using a heap; the right symbol of each merged pair is set to ``_no_piece``."""
        size = len(symbols)
        next_index = list(range(1, size + 1))
        prev_index = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def get_merged_id(left: int) -> int:
            if left < 0 or next_index[left] == size or symbols[left] == self._no_piece:
                return self._no_piece
            return self._merged_ids.of(
                self._pair_key(symbols[left], symbols[next_index[left]])
            )

        def push_candidate(left: int) -> None:
            if (piece := get_merged_id(left)) != self._no_piece:
                heapq.heappush(heap, (int(self._ranks[piece]), left, piece))

        for position in range(size):
            push_candidate(position)
        while heap:
            _, position, piece = heapq.heappop(heap)
            if get_merged_id(position) == piece:
                right = next_index[position]
                symbols[position], symbols[right] = piece, self._no_piece
                next_index[position] = next_index[right]
                prev_index[next_index[position]] = position
                push_candidate(prev_index[position])
                push_candidate(position)
        return symbols


class _LookupTable:
    """An integer-to-integer mapping that supports vectorised lookups."""

    def __init__(self, entries: dict[int, int], default: int):
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), default])

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys.astype(np.int64, copy=False))]

    def of(self, key: int) -> int:
        return int(self._values[self._keys.get_loc(key) if key in self._keys else -1])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, each with its leading spaces, and the offset of each text in that array.

    A space is prepended to every non-empty text to match SentencePiece's dummy prefix.
    """
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    prefixed_texts = pc.binary_join_element_wise(
        prefix, pc.replace_substring(texts, _SPACE_MARK, " ").cast(pa.string()), ""
    )
    data, offsets = arrays.to_flat_bytes(prefixed_texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.from_flat_bytes(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array([_INVALID_BYTE_PATTERN.sub("�", text) for text in escaped])
