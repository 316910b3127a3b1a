"""Hash the words of many texts at once, straight from their UTF-8 bytes.

Word hashing is the common first step of the classifiers, the similarity join and the decontamination search.
All texts of an Arrow column are hashed together: a prefix sum of byte codes times powers of an odd base gives
every word's hash as one difference, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 19


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(29))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of ``texts`` of about ``max_bytes`` each, with the row each run starts at.

    NULL texts read as empty ones. A text longer than the bound is a run of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a NULL-free ``large_string`` array, and each text's first byte with the total at the end."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def find_words(gap: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes outside ``gap``; no run crosses the border between two texts."""
    opens, closes = np.ones(len(gap), bool), np.ones(len(gap), bool)
    opens[1:] = gap[:-1]
    closes[:-1] = gap[1:]
    inner = bounds[(bounds > 0) & (bounds < len(gap))]
    opens[inner] = True
    closes[inner - 1] = True
    return np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap) + 1


class WordHasher:
    """64-bit hashes of the words of texts, A-Z lower-cased; words are runs of bytes outside ``separators``.

    With ``stem`` only the first so many bytes of a word count.
    """

    def __init__(self, separators: bytes = SPACES, stem: int | None = None):
        self.stem = stem
        self.codes = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
        self.codes[ord("A"): ord("Z") + 1] = self.codes[ord("a"): ord("z") + 1]
        self.separates = np.zeros(256, bool)
        self.separates[list(separators)] = True
        self._powers(_PIECE)

    def _powers(self, size: int) -> None:
        self.powers, self.inverses = (
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in order, and each text's first word with the total at the end."""
        data, bounds = text_bytes(texts)
        starts, ends = find_words(self.separates[data], bounds)
        return self.hashes(data, starts, ends), np.searchsorted(starts, bounds)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each word of ``data``, given in order by its first byte and its end."""
        hashes = np.empty(len(starts), np.uint64)
        word = 0
        while word < len(starts):
            low = starts[word]
            last = max(word + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
            high = ends[last - 1]
            if high - low >= len(self.powers):
                self._powers(int(high - low))
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.codes[data[low:high]] * self.powers[: high - low], out=sums[1:])
            begin, end = starts[word:last] - low, ends[word:last] - low
            if self.stem:
                end = np.minimum(end, begin + self.stem)
            hashes[word:last] = (sums[end] - sums[begin]) * self.inverses[begin]
            word = last
        return mixed(hashes)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    count = max(0, len(hashes) - width + 1)
    joined = np.full(count, width, np.uint64)
    for k in range(width):
        joined = mixed(joined * np.uint64(_BASE) + hashes[k: k + count])
    out = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - first >= width:
            out.append(np.unique(joined[first: end - width + 1]))
        elif end > first:
            short = np.full(1, end - first, np.uint64)
            for h in hashes[first:end]:
                short = mixed(short * np.uint64(_BASE) + h)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
