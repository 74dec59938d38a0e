"""Process texts as NumPy arrays within a task, in size-bounded blocks that never split a text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 16
OTHER, LETTER, NUMBER, SPACE = range(4)

# Matches characters with the Unicode White_Space property.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


class TextBlock(NamedTuple):
    """A block of consecutive rows. Text ``i`` is the UTF-8 slice ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return self.rows.num_rows

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(self.size), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, byte_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of same-class byte runs within each text, skipping class 0."""
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of words delimited by ASCII whitespace."""
        return self.runs((self.data != 32) & ((self.data < 9) | (self.data > 13)))


def map_blocks(
    rows: DataFrame,
    func: Callable[[TextBlock], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``func`` to each block of ``text``. It must return columns matching ``schema``.

    A block holds up to ``block_rows`` rows and ``block_bytes`` bytes, or a single oversized text,
    so memory usage is independent of partition size. Texts must not be null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_row_ranges(
                arrow_to_bytes(batch["text"])[1], block_bytes, block_rows
            ):
                chunk = batch.slice(start, end - start)
                columns = func(TextBlock(chunk, *arrow_to_bytes(chunk["text"])))
                yield pa.record_batch(list(columns), schema=arrow_schema)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def sort_for_determinism(rows: DataFrame) -> DataFrame:
    """Sort each partition so that a retried task produces the same blocks as the failed attempt.

    This is required when a row's shuffle partition depends on the other rows in its block.
    """
    return rows.sortWithinPartitions("doc_id", "text")


def iter_row_ranges(
    offsets: np.ndarray, max_elements: int, rows: int = BLOCK_ROWS
) -> Iterator[tuple[int, int]]:
    """Yield ranges of at most ``rows`` rows and ``max_elements`` elements, or one oversized row."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + rows)
        yield start, end
        start = end


def arrow_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of an Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def classify_utf8_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with its character's class: LETTER, NUMBER, SPACE or OTHER."""
    ascii_classes = _classify_characters(
        to_binary_array(np.arange(128, dtype=np.uint8), np.arange(129))
    )
    byte_classes = np.frombuffer(
        bytearray(data).translate(np.tile(ascii_classes, 2)), np.uint8
    )
    non_ascii_positions = np.flatnonzero(data >= 0x80)
    if len(non_ascii_positions):
        non_ascii_bytes = data[non_ascii_positions]
        offsets = np.append(
            np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes)
        )
        dict_encoded = to_binary_array(non_ascii_bytes, offsets).dictionary_encode()
        char_classes = _classify_characters(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        byte_classes[non_ascii_positions] = np.repeat(char_classes, np.diff(offsets))
    return byte_classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    characters = characters.cast(pa.large_string())
    conditions = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITESPACE_PATTERN),
    ]
    return np.select(
        list(map(np.asarray, conditions)), [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)
