"""Word hashes of whole text columns, computed on the columns' bytes without a Python object per word.

Two kinds of words are known. `FOLDED` words are runs of digits, ASCII letters (A-Z count as
a-z) and any non-ASCII characters; `BLANK` words are whatever stands between ASCII white space,
unchanged. Equal words have equal 64-bit hashes everywhere, on every machine and in every run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16  # bytes hashed at once: scratch arrays stay in the processor cache, whatever the texts
SLICE_BYTES = 1 << 19  # text bytes that `slices` hands out at once, unless one text is longer


class Words(NamedTuple):
    """Words of several texts in a row: `bounds[i]:bounds[i + 1]` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finalizer); in place where `x` is a fresh array."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(is_word: np.ndarray) -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return np.where(is_word, values, np.uint64(0))


def _folded() -> np.ndarray:
    code = np.arange(256)
    lower = np.where((code >= 65) & (code <= 90), code + 32, code)
    word = ((lower >= 48) & (lower <= 57)) | ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    return _byte_values(word)[lower]


def _blank() -> np.ndarray:
    code = np.arange(256)
    return _byte_values(~((code == 32) | ((code >= 9) & (code <= 13))))


FOLDED, BLANK = _folded(), _blank()

_BASE = 0x2545F4914F6CDD1D
_POWERS: list[np.ndarray] = []


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for one block."""
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(BLOCK, base, dtype=np.uint64)
            p[0] = 1
            _POWERS.append(np.multiply.accumulate(p))
    return _POWERS[0], _POWERS[1]


def _block_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers()
    if len(values) > BLOCK:  # a single word, perhaps with the separator before it
        values = values[starts[0] : ends[0]]
        starts, ends = starts - starts[0], ends - starts[0]
    if len(values) > BLOCK:
        h = np.uint64(0)
        for at in range(0, len(values), BLOCK):
            part = values[at : at + BLOCK]
            h = mix(np.array([h + np.uint64(1)], dtype=np.uint64) + (part * up[: len(part)]).sum(dtype=np.uint64))[0]
        return np.full(len(starts), h, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, kind: np.ndarray) -> Words:
    """Hash, first and end byte of every word of every text of a string column."""
    data, offsets = text_bytes(column)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        values = kind[data[at:end]]
        if end < len(data):  # end the block where a word ends
            gaps = np.flatnonzero((values == 0) | begins[at:end])
            last = gaps[-1] if len(gaps) else 0
            if last > 0:
                end = at + int(last)
                values = values[:last]
            else:
                while end < len(data) and kind[data[end]] and not begins[end]:
                    end += 1
                values = kind[data[at:end]]
        inside = values != 0
        before = np.concatenate(([False], inside[:-1]))
        begin = begins[at:end]
        first = np.flatnonzero(inside & (~before | begin))
        after = np.concatenate((~inside[1:] | begin[1:], [True]))
        last = np.flatnonzero(inside & after) + 1
        hashes.append(_block_hashes(values, first, last))
        starts.append(first + at)
        ends.append(last + at)
        at = end
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(column) + 1, dtype=np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive values; run i starts at value i."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    out, size = hashes, 1
    while size * 2 <= length:
        out = mix(out[:-size] * np.uint64(0x9E3779B97F4A7C15) + out[size:])
        size *= 2
    if size < length:  # two overlapping runs cover the window
        rest = length - size
        out = mix(out[:-rest] * np.uint64(0xD6E8FEB86659FD93) + out[rest:])
    return out


def smallest_within(values: np.ndarray, length: int) -> np.ndarray:
    """Position of the smallest of each run of `length` values, the first of equal ones."""
    if len(values) < length:
        return np.zeros(0, dtype=np.int64)
    best, size = np.arange(len(values)), 1
    while size < length:
        step = min(size, length - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        size += step
    return best


def slices(batch: pa.RecordBatch, column: str):
    """Parts of a batch that hold about SLICE_BYTES of text each, and at least one row."""
    lengths = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed bigint."""
    return hashes.view(np.int64)
