"""Word hashes of whole columns of text, computed on their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(is_word: np.ndarray) -> np.ndarray:
    """For each byte 0 outside words, else a number that is the same for both cases of A-Z."""
    lower = np.arange(256)
    lower[65:91] += 32
    return np.where(is_word[lower], lower + 1, 0).astype(np.uint64)


_byte = np.arange(256)
#: Words of digits, letters and everything beyond ASCII.
ALPHANUMERIC = _codes(((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80))
#: Words as runs of anything but blanks, tabs and line ends.
SPACED = _codes(~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D))))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def find_words(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where their words and texts begin in them, and how many words each text has.

    The first array holds bytes, the third has the end of the last text as well.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.zeros(1, np.int64)
    if len(texts):
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]] if size else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    inside = (codes > 0)[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    starts[first] = inside[first]
    begin = np.flatnonzero(starts)
    return data, begin, ends, np.diff(np.searchsorted(begin, ends))


def hash_words(data: np.ndarray, begin: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that begin at these places."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    code = codes[data[begin[0]:]]
    begin = begin - begin[0]
    starts = np.zeros(len(code), bool)
    starts[begin] = True
    offset = np.arange(len(code)) - begin[np.cumsum(starts) - 1]
    offset[code == 0] = 0
    power = np.cumprod(np.full(int(offset.max()) + 1, _BASE))
    return mix(np.add.reduceat(code * power[offset], begin))


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and how many each text has.

    A null text has no words. A-Z count as lower case. Two words of a corpus
    share a hash with a chance of about one in 2**64 for each pair.
    """
    data, begin, _, counts = find_words(texts, codes)
    return hash_words(data, begin, codes), counts
