"""Executor-side CSV parsing: assemble consecutive lines into records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bit flags for a line's role. A line without MARK (a whole record or the middle of a quoted field) preserves the
# quote state. A line that could both open and close a field toggles the state. Any other marked line resets it to
# open or closed, regardless of the previous state.
MARK, OPENS, CLOSES = 1, 2, 4
_TOGGLE_FLAGS = MARK | OPENS | CLOSES

# A split's line positions start at its byte offset times this factor, which avoids overlap even in compressed files.
_MAX_LINES_PER_BYTE = 4096

_SPLIT_SUMMARY_TYPE = pa.struct(
    {
        "last_mark": pa.int64(),
        "last_edge": pa.int64(),
        "first_closes": pa.bool_(),
        "leaves_open": pa.list_(pa.bool_()),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "file_no": pa.int32(),
        "position": pa.int64(),
        "text": pa.string(),
        "edge": pa.int64(),
    }
)
PARSED_SPLIT_SCHEMA = RECORD_SCHEMA.append(pa.field("summary", _SPLIT_SUMMARY_TYPE))


def cut_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the lines of each split into records, assuming that no record crosses a split boundary.

    All of a task's lines are held in memory, bounded by ``spark.sql.files.maxPartitionBytes``.
    """
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    lines = pa.Table.from_batches(non_empty_batches)
    split_changes = np.diff(lines["file_no"].to_numpy()) | np.diff(
        lines["start"].to_numpy()
    )
    for start, end in pairwise([0, *(1 + np.flatnonzero(split_changes)), len(lines)]):
        yield _parse_split(lines.slice(start, end - start))


def recut_edge(lines: pa.Table) -> pa.Table:
    """Reparse the lines of an edge using the boundary state in ``open_record`` and ``closed_later``.

    A fragment that continues an earlier record is assigned that record's position.
    """
    lines = lines.sort_by("position")
    (state,) = lines.drop_columns("line").slice(0, 1).to_pylist()
    starts = _find_record_starts(
        lines["role"].to_numpy(),
        state["open_record"] is not None,
        state["closed_later"],
    )
    positions = state["edge"] + starts
    if state["open_record"] is not None:
        positions[0] = state["open_record"]
    columns = [
        lines["file_no"][: len(starts)],
        positions,
        _join_record_lines(lines, starts),
        lines["edge"][: len(starts)],
    ]
    return pa.table(columns, schema=RECORD_SCHEMA)


def _parse_split(lines: pa.Table) -> pa.RecordBatch:
    """Parse one split into records, attaching the split summary to the first record.

    Records that an adjacent split could affect are tagged with their edge. The head edge covers the lines up to the
    first one that resets the quote state, and the tail edge starts at a field that is left open. An edge is
    identified by the position of its first line.
    """
    roles = lines["role"].to_numpy()
    base_position = _MAX_LINES_PER_BYTE * lines["start"][0].as_py()
    marked_indices = np.flatnonzero(roles)
    reset_indices = marked_indices[roles[marked_indices] != _TOGGLE_FLAGS]
    leaves_open = [
        bool(_compute_quote_state(roles, entered_open)[-1])
        for entered_open in (False, True)
    ]
    head_end = (
        reset_indices[0] + bool(roles[reset_indices[0]] & CLOSES)
        if len(reset_indices)
        else len(roles)
    )
    tail_start = (
        marked_indices[-1] if len(reset_indices) and leaves_open[0] else len(roles)
    )
    summary = {
        "last_mark": (
            base_position + marked_indices[-1] if len(marked_indices) else None
        ),
        "last_edge": (
            base_position + tail_start if len(reset_indices) else base_position
        ),
        "first_closes": bool(len(marked_indices) and roles[marked_indices[0]] & CLOSES),
        "leaves_open": leaves_open,
    }

    starts = _find_record_starts(roles, entered_open=False, closed_later=False)
    in_head = starts < head_end
    in_tail = starts >= tail_start
    edges = pa.array(
        np.where(in_head, base_position, base_position + tail_start),
        mask=~(in_head | in_tail),
    )
    summaries = pa.concat_arrays(
        [
            pa.array([summary], _SPLIT_SUMMARY_TYPE),
            pa.nulls(len(starts) - 1, _SPLIT_SUMMARY_TYPE),
        ]
    )
    file_nos = pa.repeat(lines["file_no"][0], len(starts))
    return pa.record_batch(
        [
            file_nos,
            base_position + starts,
            _join_record_lines(lines, starts),
            edges,
            summaries,
        ],
        schema=PARSED_SPLIT_SCHEMA,
    )


def _compute_quote_state(roles: np.ndarray, entered_open: bool) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last line."""
    roles = np.append(MARK | OPENS * entered_open, roles)
    toggle_counts = np.cumsum(roles == _TOGGLE_FLAGS)
    last_reset = np.maximum.accumulate(
        np.where((roles > 0) & (roles != _TOGGLE_FLAGS), np.arange(len(roles)), 0)
    )
    return (roles[last_reset] & OPENS > 0) ^ (
        (toggle_counts - toggle_counts[last_reset]) % 2 == 1
    )


def _find_record_starts(
    roles: np.ndarray, entered_open: bool, closed_later: bool
) -> np.ndarray:
    """Return the indices of the lines that start a record, always including the first line.

    A line starts a record unless it is inside a quoted field that the next marked line closes.
    """
    marked_indices = np.flatnonzero(roles)
    closes = np.append(roles[marked_indices] & CLOSES > 0, closed_later)
    is_continuation = (
        _compute_quote_state(roles, entered_open)[:-1]
        & closes[np.searchsorted(marked_indices, np.arange(len(roles)))]
    )
    return np.append(0, 1 + np.flatnonzero(~is_continuation[1:]))


def _join_record_lines(lines: pa.Table, starts: np.ndarray) -> pa.Array:
    texts = lines["line"].combine_chunks()
    lines_by_record = pa.LargeListArray.from_arrays(
        np.append(starts, len(texts)), texts
    )
    return pc.binary_join(lines_by_record, pa.scalar("\n", texts.type))
