"""A wavelet matrix that stores one shard's token ids as bit planes, which can be queried without unpacking.

Plane 0 holds the most significant bit of every id. For each subsequent plane the ids are stably partitioned by the
previous bit, zeros first, so rank maps a position to the next plane and select maps it back (Claude, Navarro and
Ordóñez, "The Wavelet Matrix", 2015). All operations are vectorized.
"""

from collections.abc import Sequence

import numpy as np

# The rank directory stores the number of set bits before each block of this many 64-bit words, a 1/16 space overhead.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 4096


class BitPlane:
    """A bit vector supporting rank and select. ``data`` holds the blocks, then the rank directory, little-endian."""

    def __init__(self, data: bytes, length: int):
        n_blocks = length // _BLOCK_BITS + 1
        self.data, self.length = data, length
        self._words = np.frombuffer(data, "<u8", n_blocks * _BLOCK_WORDS).reshape(
            n_blocks, _BLOCK_WORDS
        )
        self._ones_before = np.frombuffer(
            data, "<u4", offset=self._words.nbytes
        ).astype(np.int64)
        self.zeros = length - int(self.rank(np.array([length]))[0])

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a bit plane."""
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(
            packed, (0, (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed))
        )
        popcounts = (
            np.bitwise_count(padded.view(np.uint64))
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1)
        )
        return cls(
            padded.tobytes()
            + (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            len(bits),
        )

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self._words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        prefix_words = np.where(
            prefix_bits > 0,
            self._words[blocks] << (-prefix_bits % 64).astype(np.uint64),
            0,
        )
        return self._ones_before[blocks] + np.bitwise_count(prefix_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``numbers``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._words)) - self._ones_before
        )
        positions = []
        for batch in np.array_split(numbers, len(numbers) // _SELECT_BATCH_SIZE + 1):
            blocks = np.searchsorted(block_ranks, batch, side="right") - 1
            bits = np.unpackbits(
                self._words[blocks].view(np.uint8), axis=1, bitorder="little"
            )
            local_ranks = np.cumsum(bits == bit, axis=1, dtype=np.int16)
            positions.append(
                blocks * _BLOCK_BITS
                + (local_ranks <= (batch - block_ranks[blocks])[:, None]).sum(axis=1)
            )
        return np.concatenate(positions)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next plane, given the id's bit in this plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of ids stored in about one bit per id per plane."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.length = planes[0].length
        self._levels = list(zip(reversed(range(len(planes))), planes))

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.pack(bits))
            if shift:
                ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Decode all ids in their original order by inverting the partitions from the last plane up."""
        ids = (
            self.planes[-1]
            .unpack()
            .astype(np.min_scalar_type((1 << len(self.planes)) - 1))
        )
        for shift, plane in reversed(self._levels[:-1]):
            bits = plane.unpack()
            partitioned = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            ids[np.flatnonzero(bits)] = partitioned[plane.zeros :] | 1 << shift
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each id."""
        starts, stops = self._runs(ids)
        return stops - starts

    def positions(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        starts, stops = self._runs(np.array([token_id]))
        positions = np.arange(starts[0], stops[0])
        for shift, plane in reversed(self._levels):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _runs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop of each id's run after the final partition, where equal ids are contiguous."""
        starts, stops = np.zeros(len(ids), np.int64), np.where(
            ids >> len(self.planes) == 0, self.length, 0
        )
        for shift, plane in self._levels:
            starts, stops = (
                plane.descend(bounds, ids >> shift & 1) for bounds in (starts, stops)
            )
        return starts, stops
