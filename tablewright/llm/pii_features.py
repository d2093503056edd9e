"""Candidate segment generation and span-level feature extraction for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd

from tablewright.llm import arrays
from tablewright.llm.pii_patterns import KINDS, Span, find_validated_spans
from tablewright.llm.semi_crf import Segments

MAX_TOKENS = 16

# Titles and phrases that typically precede a person's name.
NAME_CUES = (
    *"Mr Mrs Ms Miss Dr Prof Herr Frau Mme Madame Monsieur Sr Sra Señor Señora Dear".split(),
    *(
        "name is",
        "Name:",
        "Name ist",
        "me llamo",
        "m'appelle",
        "Regards,",
        "Sincerely,",
    ),
)
# Every entity contains an *anchor*: the token where a match of this regex ends. Valid in both Python and Arrow.
ANCHOR_PATTERN = rf"[0-9]+|@|[\[(]at[\])]|\b(?:{'|'.join(NAME_CUES)})\.? +[^ ]"

_COMPILED_ANCHOR_PATTERN = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_PUNCTUATION = "@.-+(:/_[,"
_MONTHS = frozenset(
    "january february march april may june july august september october november december".split()
)
# Empty padding tokens around each line, so that a segment's context can be looked up without bounds checks.
_PADDING = 3
_START_BATCH_SIZE = 4_096


class TokenizedLines:
    """Lines of text flattened into one token sequence. A token is an alphanumeric run or a single symbol."""

    def __init__(self, lines: Sequence[str]):
        self.validated = [find_validated_spans(line) for line in lines]
        # Character offsets are global across all lines, with room for the padding tokens in between.
        self._line_offsets = (
            arrays.lengths_to_offsets(np.array([len(line) + 2 for line in lines], int))
            + 2
        )
        texts, starts, anchors = [""] * _PADDING, [0] * _PADDING, []
        for line, offset in zip(lines, self._line_offsets.tolist(), strict=False):
            tokens = list(_TOKEN_PATTERN.finditer(line))
            texts += [token[0] for token in tokens] + [""] * _PADDING
            starts += [offset + token.start() for token in tokens] + [
                offset + len(line) + 1
            ] * _PADDING
            anchors += [
                offset + anchor.end() - 1
                for anchor in _COMPILED_ANCHOR_PATTERN.finditer(line)
            ]

        vocab = {text: token_id for token_id, text in enumerate(dict.fromkeys(texts))}
        features = np.array(
            [_extract_token_features(text) for text in vocab], np.uint64
        )[[vocab[text] for text in texts]]
        (
            self._length,
            self._word,
            self._shape,
            self._outline,
            self._digits,
            self._contents,
        ) = features.T
        self._start = np.array(starts)
        self._end = self._start + self._length.astype(int)
        self._is_word = np.array([text.isalnum() for text in texts])
        self._can_start = self._is_word | pd.Index(texts, dtype=object).isin(["+", "("])
        self._is_glued = (self._start == np.roll(self._end, 1)).astype(np.uint64)
        self._anchors = arrays.lengths_to_offsets(
            np.bincount(self._token_at(anchors), minlength=len(texts))
        )
        self._line = np.searchsorted(self._line_offsets, self._start, "right") - 1
        self._first_token = np.searchsorted(self._start, self._line_offsets)
        is_word_or_pad = self._is_word | (self._length == 0)
        self._word_before = np.roll(
            np.maximum.accumulate(np.where(is_word_or_pad, np.arange(len(texts)), 0)), 1
        )

        self._validated_last, self._validated_kind = np.zeros((2, len(texts)), int)
        for line, spans in enumerate(self.validated):
            for span in spans:
                first, last = (
                    self._first_token[line]
                    + np.array(self.token_range(line, span))
                    - (0, 1)
                )
                self._validated_last[first], self._validated_kind[first] = (
                    last,
                    KINDS.index(span.kind) + 1,
                )

    def token_range(self, line: int, span: Span) -> tuple[int, int]:
        """Convert a character span to a half-open token range within its line."""
        first, last = (
            self._token_at(self._line_offsets[line] + [span.start, span.end - 1])
            - self._first_token[line]
        )
        return int(first), int(last) + 1

    def span(self, kind: str, line: int, start: int, end: int) -> Span:
        """Convert a token range to a character span; the inverse of ``token_range``."""
        first_token = self._first_token[line]
        offset = self._line_offsets[line]
        return Span(
            kind,
            int(self._start[first_token + start] - offset),
            int(self._end[first_token + end - 1] - offset),
        )

    def candidates(self) -> Iterator[Segments]:
        """Yield bounded batches of all spans of up to ``MAX_TOKENS`` tokens that have an anchor and end in a word."""
        window_ends = np.minimum(
            np.arange(len(self._start)) + MAX_TOKENS, len(self._start)
        )
        starts = np.flatnonzero(
            self._can_start & (self._anchors[window_ends] > self._anchors[:-1])
        )
        for offset in range(0, len(starts) + 1, _START_BATCH_SIZE):
            yield Segments.joined(
                list(self._growing_from(starts[offset : offset + _START_BATCH_SIZE]))
            )

    def _token_at(self, char_offsets: Sequence[int] | np.ndarray) -> np.ndarray:
        return np.searchsorted(self._start, char_offsets, "right") - 1

    def _growing_from(self, first: np.ndarray) -> Iterator[Segments]:
        """Yield the candidates starting at ``first`` by increasing length, updating span features incrementally."""
        span_state = np.zeros((5, len(first)), np.uint64)
        for offset in range(MAX_TOKENS):
            within_line = self._length[first + offset] > 0
            first, (shape, coarse_shape, num_digits, type_mask, num_gaps) = (
                first[within_line],
                span_state[:, within_line],
            )
            last = first + offset
            gap = (1 - self._is_glued[last]) * np.uint64(offset > 0)
            shape = _combine_hashes(shape, gap, self._shape[last])
            coarse_shape = _combine_hashes(coarse_shape, gap, self._outline[last])
            span_state = np.array(
                [
                    shape,
                    coarse_shape,
                    num_digits + self._digits[last],
                    type_mask | self._contents[last],
                    num_gaps + gap,
                ]
            )
            valid = self._is_word[last] & (
                self._anchors[last + 1] > self._anchors[first]
            )
            line = self._line[first[valid]]
            start = first[valid] - self._first_token[line]
            yield Segments(
                line,
                start,
                start + offset + 1,
                self._features(first[valid], last[valid], *span_state[:, valid]),
            )

    def _features(
        self, first: np.ndarray, last: np.ndarray, *span_state: np.ndarray
    ) -> np.ndarray:
        shape, coarse_shape, num_digits, type_mask, num_gaps = span_state
        word = self._word
        adjacent = self._is_glued
        token_types = self._outline
        cue = self._word_before[first]
        validated_kind = np.where(
            self._validated_last[first] == last, self._validated_kind[first], 0
        )
        # A span with no whitespace between it and its neighbours is probably a fragment of a longer value.
        left_context = _combine_hashes(
            adjacent[first],
            token_types[first - 1] * adjacent[first],
            adjacent[first] * adjacent[first - 1] * token_types[first - 2],
        )
        next_adjacent = adjacent[last + 1]
        right_context = _combine_hashes(
            next_adjacent,
            token_types[last + 1] * next_adjacent,
            next_adjacent * adjacent[last + 2] * self._is_word[last + 2],
        )
        templates = [
            (last - first,),
            (shape,),
            (coarse_shape,),
            (validated_kind,),
            (num_digits,),
            (num_digits, type_mask),
            (num_gaps, type_mask),
            (word[first],),
            (word[last],),
            (self._shape[first], type_mask),
            (self._shape[last], type_mask),
            (left_context,),
            (right_context,),
            (token_types[first - 1], token_types[first]),
            (token_types[last], token_types[last + 1]),
            (word[cue],),
            (word[self._word_before[cue]],),
            (word[cue], type_mask),
            (word[cue], token_types[first - 1]),
            (word[last + 1],),
        ]
        return np.column_stack(
            [
                _combine_hashes(np.full(len(first), n), *parts)
                for n, parts in enumerate(templates)
            ]
        )


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.ones(len(parts[0]), np.uint64)
    for part in parts:
        combined = arrays.splitmix64(combined + part.astype(np.uint64))
    return combined


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's length, hashes of its text, shape and coarse shape, its digit count and its token-type bit."""
    num_digits = sum(map(str.isdigit, token))
    if not token.isalnum():
        coarse_shape = shape = token if token in _PUNCTUATION + ")]=\"'" else "?"
    elif num_digits == len(token):
        coarse_shape, shape = (
            "9",
            f"9x{min(num_digits, 20)}{'!' if num_digits == 3 and token > '255' else ''}",
        )
    elif num_digits:
        coarse_shape, shape = (
            "a9",
            f"a9x{min(len(token) // 4, 6)}{'A' if token.isupper() else 'a'}",
        )
    else:
        coarse_shape = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        shape = "month" if token.lower() in _MONTHS else coarse_shape
    token_types = [*_PUNCTUATION, "9", "a9", "A", "Aa", "a", coarse_shape]
    hashes = (crc32(text.encode()) for text in (token.lower(), shape, coarse_shape))
    return len(token), *hashes, num_digits, 1 << token_types.index(coarse_shape)
