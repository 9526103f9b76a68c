"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes have 64 bits and are made for all words at once, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of text that are handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves and the
    rest, in order, as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Longer byte ranges are hashed one by one.
LONG_RANGE = 1 << 12
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def hashes_of_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes data[start:end], taken in eight at a time and mixed after each step."""
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    found, lengths = mixed((ends - starts).astype(np.uint64)), ends - starts
    left, at = np.flatnonzero((lengths > 0) & (lengths <= LONG_RANGE)), 0
    while len(left):
        rest = np.minimum(lengths[left] - at, 8)
        found[left] = mixed(found[left] * _SPREAD ^ (eights[starts[left] + at] & masks[rest]))
        at += 8
        left = left[lengths[left] > at]
    for i in np.flatnonzero(lengths > LONG_RANGE).tolist():
        found[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return found


def hashes_of_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` values from each place on, by doubling. They are of no use
    where fewer values are left."""
    runs, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        longer = runs * _SPREAD
        longer[: max(len(runs) - step, 0)] ^= runs[step:]
        runs, have = mixed(longer), have + step
    return runs


class Words:
    """The words of a run of texts, in order.

    ``starts`` and ``ends`` are their places in ``data``; text ``i`` has the words
    ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        space = SPACES[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.ones(len(data), bool)
        before[1:] = space[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = space[1:]
        self.starts = np.flatnonzero(~space & (before | edge[:-1]))
        self.ends = np.flatnonzero(~space & (after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        return hashes_of_ranges(self.data, self.starts, self.ends)

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices (from row, to row, bytes, offsets) of a text column, of about
    BLOCK_BYTES each and one row at least. NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
