"""Reassemble multiline CSV records within a file split.

Quoting can begin only at the start of a field, and only a line feed outside quotes ends a record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_CONTENT = r'(?:[^"]|"")*'
_FIELD_END = r'(?:[^",][^,]*)?,'
_UP_TO_OPEN_FIELD = rf'(?:(?:"{_QUOTED_CONTENT}")?{_FIELD_END})*"{_QUOTED_CONTENT}'
# Match lines that end inside quotes when starting outside and inside quotes, respectively.
_OPENS_QUOTE = f"^{_UP_TO_OPEN_FIELD}$"
_STAYS_IN_QUOTE = f'^{_QUOTED_CONTENT}(?:"{_FIELD_END}{_UP_TO_OPEN_FIELD})?$'

# (file path hash, split offset). The offset is null for a file that is not split.
Split = tuple[int, int | None]


def iter_complete_records(
    batches: Iterable[pa.RecordBatch], starts_open: Mapping[Split, bool], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``text`` and ``is_header`` for records contained in a single split."""
    for (file_hash, offset), chunks in _group_by_split(batches):
        if offset is not None and (file_hash, offset) not in starts_open:
            raise RuntimeError(
                "The split size changed while a CSV file was being read."
            )
        buffer = _RecordBuffer(starts_open.get((file_hash, offset), False), max_bytes)
        header_pending = not offset
        for lines in chunks:
            records = buffer.add(lines)
            is_header = (np.arange(len(records)) == 0) & header_pending
            header_pending &= not len(records)
            yield pa.record_batch({"text": records, "is_header": is_header})
        if offset is None and buffer.is_open:
            unterminated_record = pa.array([buffer.tail], pa.binary())
            yield pa.record_batch(
                {"text": unterminated_record, "is_header": [header_pending]}
            )


def split_edges(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's boundary metadata for both start states: outside and inside quotes.

    ``head`` completes a record from an earlier split, and ``tail`` is the trailing partial record.
    """
    for (file_hash, offset), chunks in _group_by_split(batches):
        buffers = [_RecordBuffer(False, max_bytes), _RecordBuffer(True, max_bytes)]
        for lines in chunks:
            for buffer in buffers:
                buffer.add(lines)
        yield pa.record_batch(
            {
                "file": [file_hash] * 2,
                "offset": [offset] * 2,
                "starts_open": [False, True],
                "has_head": [False, not buffers[1].awaits_head],
                "ends_open": [buffer.is_open for buffer in buffers],
                "head": pa.array([buffer.head for buffer in buffers], pa.binary()),
                "tail": pa.array([buffer.tail for buffer in buffers], pa.binary()),
            }
        )


class _RecordBuffer:
    """Buffer for an incomplete record. Its text becomes null if it exceeds ``max_bytes``."""

    def __init__(self, starts_open: bool, max_bytes: int):
        self.is_open = self.awaits_head = starts_open
        self.head: bytes | None = None
        self._open_record = pa.array([], pa.binary())
        self._max_bytes = max_bytes

    @property
    def tail(self) -> bytes | None:
        return self._open_record[0].as_py() if len(self._open_record) else None

    def add(self, lines: pa.Array) -> pa.Array:
        """Append lines and return the non-empty records they complete."""
        in_quotes = _quote_state_after_lines(lines, self.is_open)
        self.is_open = bool(in_quotes[-1])
        end_offsets = (
            np.flatnonzero(np.r_[~in_quotes[:-1], True]) + 1 + len(self._open_record)
        )
        lines = pa.concat_arrays([self._open_record, lines])
        records = pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, end_offsets], lines), b"\n"
        )
        num_complete = len(records) - self.is_open
        records, self._open_record = records[:num_complete], records[num_complete:]
        if len(self.tail or b"") > self._max_bytes:
            self._open_record = pa.nulls(1, pa.binary())
        if self.awaits_head and num_complete:
            self.head, self.awaits_head, records = (
                records[0].as_py(),
                False,
                records[1:],
            )
        return records.filter(pc.invert(pc.is_in(records, pa.array([b"", b"\r"]))))


def _quote_state_after_lines(lines: pa.Array, starts_open: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    Each line preserves the quote state, toggles it, or resets it to a fixed value.
    """

    def ends_in_quotes(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(lines, pattern)
        return np.r_[starts_open, matches.to_numpy(zero_copy_only=False)]

    from_unquoted = ends_in_quotes(_OPENS_QUOTE)
    if not from_unquoted.any():
        return from_unquoted[1:]
    from_quoted = ends_in_quotes(_STAYS_IN_QUOTE)
    last_reset = np.maximum.accumulate(
        np.arange(len(lines) + 1) * (from_unquoted == from_quoted)
    )
    toggle_parity = np.logical_xor.accumulate(from_unquoted & ~from_quoted)
    return (from_unquoted[last_reset] ^ toggle_parity ^ toggle_parity[last_reset])[1:]


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            files = batch["file"].to_numpy()
            offsets = batch["offset"].fill_null(0).to_numpy()
            boundaries = np.flatnonzero(np.diff(files) | np.diff(offsets)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield (int(files[start]), batch["offset"][start].as_py()), batch[
                    "line"
                ][start:stop]

    for split, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), chunks)
