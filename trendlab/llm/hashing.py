"""Vectorised hashing of words, word windows and byte windows inside Arrow batches.

Texts stay the UTF-8 bytes that Arrow holds; words are found and hashed with
NumPy for a whole slice of a batch at once. All hashes are 64 bits wide and
depend on content alone, so a task that runs again produces the same values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

SLICE_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# Words beyond this many bytes are hashed one by one instead of in rounds of eight bytes.
LONG_WORD = 256


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text; one longer text stands alone."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word (with a closing entry).

    ``between`` tells for each byte whether it separates words.
    """
    inside = np.append(~between[data], False)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~first
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each ``data[start:end]``, eight bytes of all spans at a time."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
    length = ends - starts
    out = mix(length.astype(np.uint64) + np.uint64(BASES[seed]))
    out = mix(out ^ (eight[starts] & masks[np.minimum(length, 8)]))
    rest = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    done = 8
    while len(rest):
        left = np.minimum(length[rest] - done, 8)
        out[rest] = mix(out[rest] ^ (eight[starts[rest] + done] & masks[left]))
        done += 8
        rest = rest[length[rest] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8, salt=bytes([seed]))
        out[i] = int.from_bytes(digest.digest(), "little")
    return out


def rolling(values: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Polynomial hash of every run of ``width`` consecutive values, by doubling run lengths."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, covered = np.zeros(count, dtype=np.uint64), 0
    power, size, factor = values.astype(np.uint64), 1, base | 1
    while True:
        if width & size:
            total = total * np.uint64(factor) + power[covered : covered + count]
            covered += size
        if covered == width:
            return mix(total)
        power = power[:-size] * np.uint64(factor) + power[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
