"""PII detection and redaction with a semi-Markov conditional random field.

The model jointly predicts entity boundaries and types. Whether a span is a valid e-mail address, IP address, card or
phone number is one of its features, and such spans are reported even if the model does not predict them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tablewright.llm import arrays
from tablewright.llm.pii_examples import Example, generate_synthetic_examples
from tablewright.llm.pii_features import ANCHOR_PATTERN, TokenizedLines
from tablewright.llm.pii_patterns import KINDS, Span
from tablewright.llm.semi_crf import NO_LABEL, Segments, SemiCrf, train_semi_crf

DEFAULT_EXAMPLE_COUNT = 6_000

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "validated": pa.bool_(),
    }
)
_SPANS_DDL = "array<struct<kind: string, start: long, end: long, validated: boolean>>"


def train_pii_model(examples: Sequence[Example]) -> SemiCrf:
    """Train the model on lines annotated with PII spans. Each span's kind must be in ``KINDS``."""
    lines = TokenizedLines([line for line, _ in examples])
    segments = Segments.joined(list(lines.candidates()))
    label_by_segment = {
        (line_index, *lines.token_range(line_index, span)): KINDS.index(span.kind)
        for line_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    segment_keys = zip(
        segments.line.tolist(),
        segments.start.tolist(),
        segments.end.tolist(),
        strict=True,
    )
    return train_semi_crf(
        segments,
        np.array([label_by_segment.get(key, NO_LABEL) for key in segment_keys]),
        len(KINDS),
    )


@cache
def standard_pii_model() -> SemiCrf:
    """Return a model trained on ``DEFAULT_EXAMPLE_COUNT`` synthetic lines, so no real PII is needed or memorised."""
    return train_pii_model(generate_synthetic_examples(DEFAULT_EXAMPLE_COUNT))


def detect_pii(
    docs: DataFrame, model: SemiCrf | None = None, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``spans``: the ``kind, start, end, validated`` of every PII span detected in each full text.

    Offsets are in code points, end exclusive. Spans are sorted by ``KINDS`` order and then by position, never cross a
    line feed, and may overlap if they differ in kind. Null and empty texts have no spans. Rows are processed
    independently, without a shuffle, so duplicates are preserved.
    """
    return docs.withColumn(
        "spans",
        arrays.map_text_batches(
            partial(_detect_spans_batch, model or standard_pii_model()),
            text_col,
            _SPANS_DDL,
        ),
    )


def redact_pii_spans(
    docs: DataFrame, model: SemiCrf | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null texts, texts without PII and all other columns are unchanged, and
    duplicate rows are preserved.
    """
    redacted = arrays.map_text_batches(
        partial(_redact_batch_or_null, model or standard_pii_model()),
        text_col,
        "string",
    )
    return docs.withColumn(text_col, coalesce(redacted, text_col))


def find_spans_in_lines(
    model: SemiCrf, texts: Sequence[str]
) -> list[list[tuple[Span, bool]]]:
    """Return ``(span, validated)`` pairs per line: all validated spans, plus predicted spans they do not fully cover."""
    lines = TokenizedLines(texts)
    segments = Segments.joined(
        [model.viable(candidates) for candidates in lines.candidates()]
    )
    spans_by_line = [[(span, True) for span in spans] for spans in lines.validated]
    validated_offsets = [
        {offset for span in spans for offset in range(span.start, span.end)}
        for spans in lines.validated
    ]
    for segment_index, label in model.decode(segments):
        line_index = segments.line[segment_index]
        span = lines.span(
            KINDS[label],
            line_index,
            segments.start[segment_index],
            segments.end[segment_index],
        )
        if not validated_offsets[line_index].issuperset(range(span.start, span.end)):
            spans_by_line[line_index].append((span, False))
    return spans_by_line


def _find_spans_by_row(model: SemiCrf, texts: pa.Array) -> list[list[tuple]]:
    """Return the PII spans of each text.

    Lines that do not match ``ANCHOR_PATTERN`` have no candidate segments, so they are filtered out in Arrow before
    conversion to Python.
    """
    lines_by_row = pc.split_pattern(texts, "\n")
    lines = lines_by_row.flatten()
    line_counts = lines_by_row.value_lengths().to_numpy()
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(lines, ANCHOR_PATTERN).to_numpy(False)
    )
    rows = arrays.lengths_to_row_indices(line_counts)[candidate_indices]
    line_starts = arrays.lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = (
        line_starts[candidate_indices]
        - line_starts[arrays.lengths_to_offsets(line_counts)[rows]]
    )

    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    spans_by_line = find_spans_in_lines(
        model, lines.take(candidate_indices).to_pylist()
    )
    for row, offset, spans in zip(
        rows.tolist(), offsets.tolist(), spans_by_line, strict=True
    ):
        spans_by_row[row] += [
            (span.kind, offset + span.start, offset + span.end, validated)
            for span, validated in spans
        ]
    return spans_by_row


def _detect_spans_batch(model: SemiCrf, texts: pa.Array) -> pa.Array:
    spans_by_row = _find_spans_by_row(model, texts)
    return pa.array(
        [
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span))
            for spans in spans_by_row
        ],
        pa.list_(_SPAN_ARROW_TYPE),
    )


def _redact_batch_or_null(model: SemiCrf, texts: pa.Array) -> pa.Array:
    spans_by_row = _find_spans_by_row(model, texts)
    return pa.array(
        [
            _redact_text(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(spans_by_row)
        ],
        pa.string(),
    )


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        spans, key=lambda span: (span[1], -span[2], span)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
