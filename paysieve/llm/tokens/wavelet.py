"""Token shard file format, based on the wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Bit plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after the ids have
been stably sorted by the previous bit. Rank and select on the planes support random access, counting and locating
ids without decoding the whole shard. The file layout is as follows, with all integers little-endian and 64-bit:

* ``MAGIC``, the token count, the plane count and the metadata length;
* opaque metadata supplied by the writer, exposed as ``WaveletMatrix.notes``;
* for each plane, the number of ones before each block of ``BLOCK_BITS`` bits, followed by the total;
* the offset of each block, followed by the end offset;
* the blocks, each independently compressed with Zstandard and checksummed.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from paysieve.llm.arrays import lengths_to_offsets

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16

_HEADER = struct.Struct("<8sqqq")
_INT64_DTYPE = np.dtype("<i8")


def pack_matrix(token_ids: np.ndarray, metadata: bytes = b"") -> bytes:
    """Serialize a sequence of non-negative token ids in the shard file format."""
    max_id = int(token_ids.max(initial=1))
    token_ids = token_ids.astype(np.min_scalar_type(max_id))
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    ranks, blocks = [], []
    for shift in reversed(range(max_id.bit_length())):
        bits = token_ids & (1 << shift) != 0
        chunks = [
            bits[start : start + BLOCK_BITS]
            for start in range(0, len(bits), BLOCK_BITS)
        ]
        ranks.append(lengths_to_offsets([np.count_nonzero(chunk) for chunk in chunks]))
        blocks += [
            compressor.compress(np.packbits(chunk).tobytes()) for chunk in chunks
        ]
        token_ids = np.concatenate(
            [token_ids.compress(~bits), token_ids.compress(bits)]
        )
    block_index = np.concatenate(
        [*ranks, lengths_to_offsets([len(block) for block in blocks])]
    ).astype(_INT64_DTYPE)
    return b"".join(
        [
            _HEADER.pack(MAGIC, len(token_ids), len(ranks), len(metadata)),
            metadata,
            block_index.tobytes(),
            *blocks,
        ]
    )


class WaveletMatrix:
    """Queries an open shard file, reading only the blocks that each query needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        magic, self.size, self._planes, metadata_length = _HEADER.unpack(
            file.read(_HEADER.size).ljust(_HEADER.size)
        )
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self.notes = file.read(metadata_length)
        self._file = file
        self._blocks = -(-self.size // BLOCK_BITS)
        ranks = self._read_numbers(self._planes * (self._blocks + 1)).reshape(
            self._planes, -1
        )
        self._offsets = (
            self._read_numbers(self._planes * self._blocks + 1) + file.tell()
        )
        block_starts = np.minimum(np.arange(self._blocks + 1) * BLOCK_BITS, self.size)
        self._before = np.stack([block_starts - ranks, ranks])
        self._zeros = self._before[0, :, -1]
        self._decompressor = zstandard.ZstdDecompressor()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        if np.any((positions < 0) | (positions >= self.size)):
            raise IndexError(f"positions must lie between 0 and {self.size - 1}")
        token_ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            token_ids = 2 * token_ids + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return token_ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, stop)``."""
        return len(self._descend(token_id, start, self.size if stop is None else stop))

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        match_range = self._descend(token_id, 0, self.size)
        positions = np.arange(match_range.start, match_range.stop)
        for plane in reversed(range(self._planes)):
            bit = self._bit_of(token_id, plane)
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting the stable sorts from the last plane to the first."""
        token_ids = np.zeros(self.size, np.min_scalar_type((1 << self._planes) - 1))
        for plane in reversed(range(self._planes)):
            token_ids[self._zeros[plane] :] |= 1 << (self._planes - 1 - plane)
            ids_by_bit = np.split(token_ids, [self._zeros[plane]])
            token_ids = np.empty_like(token_ids)
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                target = token_ids[block * BLOCK_BITS :]
                for bit, mask in enumerate((~bits, bits)):
                    start, stop = self._before[bit, plane, block : block + 2]
                    target[np.flatnonzero(mask)] = ids_by_bit[bit][start:stop]
        return token_ids

    def _descend(self, token_id: int, start: int, stop: int) -> range:
        """Map the occurrences of ``token_id`` in ``[start, stop)`` to their index range after the final sort."""
        if not 0 <= token_id < 1 << self._planes:
            return range(0)
        bounds = np.clip([start, stop], 0, self.size)
        for plane in range(self._planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks
                if self._bit_of(token_id, plane)
                else bounds - ranks
            )
        return range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        ranks = self._before[1, plane, blocks]
        for block, indices in _groups(blocks):
            if block < self._blocks:
                ranks[indices] += lengths_to_offsets(self._bits(plane, block))[
                    bit_offsets[indices]
                ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._before[bit, plane]
        positions = np.empty_like(ranks)
        for block, indices in _groups(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                block * BLOCK_BITS + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        flat_index = plane * self._blocks + block
        start, stop = self._offsets[flat_index : flat_index + 2]
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read_at(stop - start, start)),
            np.uint8,
        )
        return np.unpackbits(
            packed, count=min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        ).view(bool)

    def _bit_of(self, token_id: int, plane: int) -> int:
        return token_id >> (self._planes - 1 - plane) & 1

    def _read_numbers(self, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * _INT64_DTYPE.itemsize), _INT64_DTYPE
        )


def _groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value paired with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
