"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each value is stored as a delta from its block's minimum. Most deltas fit in the block's bit width;
the high bits of the rest are patched in from an exception list. Block layout:

* a header: the minimum, bit width, exception count and bytes per exception;
* one 16-byte bit plane per bit of width, least significant first, covering all 128 deltas;
* the exception positions, one byte each, followed by their high bits in little-endian order.
"""

import math

import numpy as np

from tablewood.llm.batches import lengths_to_offsets, lengths_to_segment_ids, ranges

BLOCK_VALUES = 128

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the byte size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. A
    trailing partial block is padded with its minimum.
    """
    pad_length = -len(values) % BLOCK_VALUES
    pad_value = values[pad_length - BLOCK_VALUES :].min() if pad_length else 0
    blocks = np.pad(values.astype("<u4"), (0, pad_length), constant_values=pad_value)
    blocks = blocks.reshape(-1, BLOCK_VALUES)
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    cutoff_rank = max(math.ceil(BLOCK_VALUES * percentile / 100), 1)
    bit_width = _bit_length(np.sort(deltas, axis=1)[:, cutoff_rank - 1])

    high_bits = deltas >> bit_width[:, None].astype("<u4")
    block_ids, positions = np.nonzero(high_bits)
    header = np.empty(len(blocks), _HEADER_DTYPE)
    header["minimum"], header["width"] = minimum, bit_width
    header["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    planes = np.empty((len(blocks), bit_width.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(deltas & (1 << bit) != 0, axis=1)
    high_bytes = high_bits[block_ids, positions].view(np.uint8).reshape(-1, 4)
    sections = (
        header.view(np.uint8),
        planes[np.arange(planes.shape[1]) < bit_width[:, None]].ravel(),
        positions,
        high_bytes[np.arange(4) < header["high_bytes"][block_ids, None]],
    )
    sizes = _section_sizes(header)
    offsets = lengths_to_offsets(sizes.ravel())
    packed = np.empty(offsets[-1], np.uint8)
    for starts, lengths, content in zip(
        offsets[:-1].reshape(sizes.shape).T, sizes.T, sections
    ):
        packed[ranges(starts, lengths)] = content
    return packed, sizes.sum(axis=1)


def unpack_blocks(packed: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode all 128 values of each block starting at the given byte ``offsets``."""
    header = (
        packed[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    sizes = _section_sizes(header)
    section_starts = offsets[:, None] + np.cumsum(sizes, axis=1) - sizes
    plane_bytes, positions, high_bytes = (
        packed[ranges(section_starts[:, section], sizes[:, section])]
        for section in (1, 2, 3)
    )

    bit_width = header["width"]
    planes = np.zeros((len(offsets), bit_width.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < bit_width[:, None]] = plane_bytes.reshape(
        -1, _PLANE_BYTES
    )
    deltas = np.zeros((len(offsets), BLOCK_VALUES), "<u4")
    for bit in reversed(range(planes.shape[1])):
        deltas += deltas
        deltas += np.unpackbits(planes[:, bit], axis=1)

    block_ids = lengths_to_segment_ids(header["exceptions"])
    high_bits = np.zeros((len(block_ids), 4), np.uint8)
    high_bits[np.arange(4) < header["high_bytes"][block_ids, None]] = high_bytes
    deltas[block_ids, positions] |= (
        high_bits.view("<u4").ravel() << bit_width[block_ids]
    )
    return (deltas + header["minimum"][:, None]).ravel()


def _section_sizes(header: np.ndarray) -> np.ndarray:
    """Return per-block byte sizes of the header, bit planes, exception positions and high bits."""
    bit_width = header["width"].astype(np.int64)
    exceptions = header["exceptions"].astype(np.int64)
    header_sizes = np.full(len(header), _HEADER_DTYPE.itemsize)
    return np.stack(
        [
            header_sizes,
            bit_width * _PLANE_BYTES,
            exceptions,
            exceptions * header["high_bytes"],
        ],
        1,
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
