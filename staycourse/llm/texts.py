"""Vectorised tokenisation, hashing and winnowing for a chunk of texts stored as one byte array."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def chunk_ranges(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``target_bytes`` each. Texts are never split, so a long one gives a larger chunk."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(texts)])


def offsets_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - offsets_of(counts)[group_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the rows where any column changes value, including the first row."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


class Texts:
    """Non-null binary Arrow values, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: pa.Array):
        self.values = values.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = self.values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[self.values.offset :][
            : len(values) + 1
        ]
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.values)

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.values.to_pylist())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> "Words":
        """Tokenise on ASCII whitespace."""
        return self._runs(~((self.data == ord(" ")) | between(self.data, "\t", "\r")))

    def plain_words(self) -> "Words":
        """Tokenise on whitespace and on ASCII, Latin-1, general and CJK punctuation. Requires valid UTF-8."""
        data = self.data
        in_word = (
            (data >= 0x80) | between(data | 0x20, "a", "z") | between(data, "0", "9")
        )
        latin_punct = np.flatnonzero(data == 0xC2)
        wide_punct = np.flatnonzero(data | 1 == 0xE3)
        wide_punct = wide_punct[data[wide_punct + 1] == 0x80]
        in_word[
            np.concatenate(
                [
                    latin_punct,
                    latin_punct + 1,
                    wide_punct,
                    wide_punct + 1,
                    wide_punct + 2,
                ]
            )
        ] = False
        return self._runs(in_word)

    def _runs(self, in_word: np.ndarray) -> "Words":
        continues_word = np.zeros(len(in_word) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            self.data[in_word], starts, stops, np.searchsorted(starts, self.offsets)
        )


@dataclass
class Words:
    """A tokenised chunk. Text ``i`` has the word indices from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    letters: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        buffers = [
            None,
            pa.py_buffer(offsets_of(self.stops - self.starts)),
            pa.py_buffer(self.letters),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a fast hash of each word's length and its first and last eight bytes. Collisions are possible."""
        lengths = self.stops - self.starts
        starts = offsets_of(lengths)[:-1]
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.letters) + 1, "<u8", padded, strides=(1,))
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = uint64_view[starts] << excess_bits
        tail = uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
        return _mix_hashes(
            _mix_hashes(head >> excess_bits, lengths.astype(np.uint64)), tail
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        end_text_idx = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_idx)] == end_text_idx)


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``width`` symbols."""
    return (
        _sliding_reduce(symbols.astype(np.uint64) + np.uint64(1), width, _mix_hashes)
        * _ODD_MULTIPLIER
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes. Identical windows select the same hash."""
    packed = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_reduce(packed, width, np.minimum) & _LOW_32_BITS_MASK).view(
        np.int64
    )
