"""64-bit hashes of the words of many texts at once.

Words are maximal runs of given UTF-8 bytes after lower-casing A-Z.  A word's
hash is a polynomial over its bytes modulo 2**64, read off one running sum, so
the cost is a few array operations per byte and none per word in Python.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLOCK = 1 << 18

_bytes = np.arange(256)
_LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)

# Runs of anything but ASCII white space.
SPACED = ~np.isin(_bytes, [32, 9, 10, 11, 12, 13])
# Runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class WordHasher:
    """Hashes words made of ``word_bytes`` (a mask over the 256 byte values).

    With ``prefixes``, each word has several hashes in a row: of the whole word
    and of its first so many bytes (of the whole word again if it is shorter).
    """

    def __init__(self, word_bytes: np.ndarray, prefixes: tuple[int, ...] = ()):
        self.word_bytes = word_bytes
        self.prefixes = prefixes
        self._size(_BLOCK + 1)

    def _size(self, n: int) -> None:
        self.powers, self.inverses = _powers(_BASE, n), _powers(_INVERSE, n)

    def _block(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of the words of one block."""
        if len(raw) > len(self.powers):
            self._size(2 * len(raw))
        low = _LOWER[raw]
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = self.word_bytes[low]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[low] * self.powers[:len(raw)], out=sums[1:])
        cuts = np.stack([ends] + [np.minimum(starts + size, ends) for size in self.prefixes], axis=1)
        starts = np.repeat(starts, cuts.shape[1])
        cuts = cuts.ravel()
        h = (sums[cuts] - sums[starts]) * self.inverses[starts]
        return starts, mix(h + (cuts - starts).astype(np.uint64))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and the index at which each text's words start (one more than texts)."""
        encoded = [t.encode() if t else b"" for t in texts]
        bounds = np.cumsum([0] + [len(t) + 1 for t in encoded])
        raw = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
        starts, hashes, at = [], [], 0
        while at < len(raw):
            end = min(at + _BLOCK, len(raw))
            while end < len(raw):  # a block ends after a byte that is in no word
                gaps = np.flatnonzero(~self.word_bytes[_LOWER[raw[at:end]]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                    break
                end = min(at + 2 * (end - at), len(raw))
            s, h = self._block(raw[at:end])
            starts.append(s + at)
            hashes.append(h)
            at = end
        if not starts:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds[:len(texts) + 1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words, but some, are one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = mix(out * _BASE + words[k:len(words) - size + 1 + k])
    return out
