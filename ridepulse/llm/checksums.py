"""CRC-32C of many byte strings at once, with numpy.

The Python libraries at hand have no CRC-32C. Strings are cut into blocks that
advance side by side, eight bytes a step, and the blocks of a string are then
joined: a checksum is moved past a block by a table lookup for each of its bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_POLYNOMIAL = 0x82F63B78  # Castagnoli, bits reversed
_BLOCK = 256
_ONES = np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Steps for a byte with 0 to 7 bytes after it; moves past a whole block for each of the four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(_POLYNOMIAL), one >> 1).astype(np.uint32)

    def past_zero(x: np.ndarray) -> np.ndarray:
        return one[x & 255] ^ (x >> 8)

    steps = [one]
    for _ in range(7):
        steps.append(past_zero(steps[-1]))
    moves = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]
    for _ in range(_BLOCK):
        moves = [past_zero(m) for m in moves]
    return np.array(steps), np.array(moves)


def crc32c(strings: list[bytes]) -> np.ndarray:
    """CRC-32C of each string."""
    steps, moves = _tables()
    sizes = np.array([len(s) for s in strings], dtype=np.int64)
    blocks = -(-sizes // _BLOCK)
    first = np.cumsum(blocks) - blocks
    data = np.zeros((int(blocks.sum()), _BLOCK), dtype=np.uint8)
    flat = data.reshape(-1)
    for s, end in zip(strings, ((first + blocks) * _BLOCK).tolist()):
        if s:  # zeros in front leave a checksum of zero as it is
            flat[end - len(s) : end] = np.frombuffer(s, np.uint8)
            flat[end - len(s) : min(end, end - len(s) + 4)] ^= 255
    sums = np.zeros(len(data), dtype=np.uint32)
    for column in range(0, _BLOCK, 8):
        part = data[:, column : column + 8]
        head = part[:, :4].copy().view("<u4")[:, 0] ^ sums
        sums = steps[7][head & 255] ^ steps[6][head >> 8 & 255] ^ steps[5][head >> 16 & 255] ^ steps[4][head >> 24]
        for i in range(4, 8):
            sums = sums ^ steps[7 - i][part[:, i]]
    total = np.zeros(len(strings), dtype=np.uint32)
    for i in range(int(blocks.max(initial=0))):
        live = np.flatnonzero(blocks > i)
        t = total[live]
        moved = moves[0][t & 255] ^ moves[1][t >> 8 & 255] ^ moves[2][t >> 16 & 255] ^ moves[3][t >> 24]
        total[live] = moved ^ sums[first[live] + i]
    # What a string of fewer than four bytes leaves of the starting value.
    rest = np.where(sizes < 4, _ONES.astype(np.uint64) >> (8 * np.minimum(sizes, 4)).astype(np.uint64), 0)
    return total ^ rest.astype(np.uint32) ^ _ONES


def masked(sums: np.ndarray) -> np.ndarray:
    """Rotated and shifted checksums, so that data that holds checksums can be checksummed."""
    return ((sums >> np.uint32(15)) | (sums << np.uint32(17))) + np.uint32(0xA282EAD8)
