"""A sequence of token ids as a wavelet matrix: one bit-plane per binary digit.

Every plane holds one digit of each id, most significant first; after a plane,
ids with digit 0 move before those with digit 1, keeping their order.  With a
small table of running counts per plane this gives any id, the number of times
an id occurs before a place, and the place of its n-th occurrence, without
unpacking the sequence.

File format: magic ``WVM1``, then little-endian 64-bit length, 32-bit number of
planes, per plane the 64-bit number of zeros, then the planes' packed bits
(first id in the highest bit), all compressed with zlib.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"WVM1"
_BLOCK = 64  # bytes of a plane per running count


class WaveletMatrix:
    """Read access to one encoded sequence."""

    def __init__(self, length: int, zeros: list[int], planes: list[np.ndarray]):
        self.length, self.zeros, self.planes = length, zeros, planes
        self._counts: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, planes: int) -> WaveletMatrix:
        """Encodes ids below ``2**planes``."""
        if len(ids) and int(ids.max()) >> planes:
            raise ValueError(f"an id needs more than {planes} bits")
        left = ids.astype(np.uint16 if planes <= 16 else np.uint32)
        zeros, packed = [], []
        for digit in range(planes - 1, -1, -1):
            ones = (left & left.dtype.type(1 << digit)).astype(bool)
            packed.append(np.packbits(ones))
            low = np.compress(~ones, left)
            zeros.append(len(low))
            left = np.concatenate([low, np.compress(ones, left)])
        return cls(len(ids), zeros, packed)

    def to_bytes(self, level: int = 1) -> bytes:
        head = struct.pack(f"<QI{len(self.zeros)}Q", self.length, len(self.zeros), *self.zeros)
        return MAGIC + zlib.compress(head + b"".join(p.tobytes() for p in self.planes), level)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        raw = zlib.decompress(data[4:])
        length, planes = struct.unpack_from("<QI", raw)
        zeros = list(struct.unpack_from(f"<{planes}Q", raw, 12))
        size, at = -(-length // 8), 12 + 8 * planes
        return cls(length, zeros, [np.frombuffer(raw, np.uint8, size, at + k * size) for k in range(planes)])

    def decode(self) -> np.ndarray:
        """The whole sequence as 32-bit ids, rebuilt from the last plane up."""
        out = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            out[zeros:] |= out.dtype.type(1 << digit)
            above = np.empty_like(out)
            above[~ones], above[ones] = out[:zeros], out[zeros:]
            out = above
        return out.astype(np.uint32)

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        if self._counts is None:
            self._counts = []
            for p in self.planes:
                per_block = np.add.reduceat(np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), _BLOCK)) if len(p) else []
                self._counts.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.int64))
        byte, bits = divmod(place, 8)
        block = byte // _BLOCK
        n = int(self._counts[plane][block]) + int(np.bitwise_count(self.planes[plane][block * _BLOCK:byte]).sum())
        return n + (int(self.planes[plane][byte]) >> (8 - bits)).bit_count() if bits else n

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for k, zeros in enumerate(self.zeros):
            ones = self._rank(k, place)
            one = self._rank(k, place + 1) > ones
            value = value << 1 | one
            place = zeros + ones if one else place - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        low, high = 0, end
        for k, zeros in enumerate(self.zeros):
            a, b = self._rank(k, low), self._rank(k, high)
            low, high = (zeros + a, zeros + b) if token >> (len(self.zeros) - 1 - k) & 1 else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before ``end`` (in all by default)."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def find(self, token: int, n: int) -> int:
        """The place of the ``n``-th occurrence of ``token``, counted from 0."""
        if not 0 <= n < self.count(token):
            raise IndexError(n)
        place = self._range(token, self.length)[0] + n
        for k in range(len(self.zeros) - 1, -1, -1):
            one = token >> (len(self.zeros) - 1 - k) & 1
            wanted = place - self.zeros[k] if one else place
            low, high = 0, self.length  # the first place with more than ``wanted`` such digits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(k, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            place = low
        return place
