"""Patched frame-of-reference (PFOR) encoding of token ids (Zukowski et al., 2006), in blocks of 128.

Each id is stored as an offset from its block's minimum. The bit width covers a given percentile of the offsets; the
high bits of outliers go to an exception list. Blocks are stored contiguously and can be decoded independently:

    minimum     4 bytes, little-endian
    width       1 byte: bits packed per id
    exceptions  1 byte: number of ids that need more bits
    extra       1 byte: additional bytes stored per exception
    bit planes  width x 16 bytes: bit 0 of all ids, then bit 1, ..., with the first id in the least significant bit
    exceptions  for each, its index in the block (1 byte) and its high bits (extra bytes, little-endian)
"""

import math

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_IDS = 128
PLANE_BYTES = BLOCK_IDS // 8
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("extra", "u1")]
)


def pack(ids: np.ndarray, percentile: float = 0.9) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array of uint32 ids, returning the packed bytes and each block's byte offset.

    The last block is padded with the last id.
    """
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS), "edge").reshape(-1, BLOCK_IDS)
    sorted_ids = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = minimums = sorted_ids[:, 0]
    headers["width"] = widths = _bit_lengths(
        sorted_ids[:, max(math.ceil(percentile * BLOCK_IDS), 1) - 1] - minimums
    )
    headers["extra"] = (_bit_lengths(sorted_ids[:, -1] - minimums) - widths + 7) // 8
    blocks -= minimums[:, None]
    high_bits = blocks >> widths[:, None]
    outliers = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(outliers // BLOCK_IDS, minlength=len(blocks))

    sizes = (
        HEADER.itemsize
        + widths * PLANE_BYTES
        + headers["exceptions"] * (headers["extra"] + np.int64(1))
    )
    starts = lengths_to_offsets(sizes)[:-1]
    payload = np.zeros(sizes.sum() + PLANE_BYTES, np.uint8)
    _sliding_byte_view(payload, HEADER.itemsize)[starts] = headers.view(
        f"V{HEADER.itemsize}"
    )
    for bit in range(widths.max()):
        if bit % 8 == 0:
            octets = (blocks >> bit).astype(np.uint8)
        planes = np.packbits(octets & 1 << bit % 8, bitorder="little").view(
            f"V{PLANE_BYTES}"
        )
        _sliding_byte_view(payload, PLANE_BYTES)[
            _plane_starts(starts[widths > bit], bit)
        ] = planes[widths > bit]

    _, entry_offsets, n_extra = _exception_layout(headers, starts)
    payload[entry_offsets] = outliers % BLOCK_IDS
    for byte in range(headers["extra"].max()):
        payload[entry_offsets[n_extra > byte] + 1 + byte] = (
            high_bits.ravel()[outliers[n_extra > byte]] >> 8 * byte
        )
    return payload[:-PLANE_BYTES].tobytes(), starts


def unpack(packed: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the ids of the blocks at byte offsets `starts`. At least one block is required."""
    payload = np.frombuffer(packed + bytes(PLANE_BYTES), np.uint8)
    headers = _sliding_byte_view(payload, HEADER.itemsize)[starts].view(HEADER)
    widths = headers["width"].astype(np.uint32)
    blocks = np.zeros((len(starts), BLOCK_IDS), np.uint32)
    for low_bit in range(0, widths.max(), 8):
        octets = np.zeros(blocks.size, np.uint8)
        for bit in range(low_bit, low_bit + 8):
            planes = np.zeros(len(starts), f"V{PLANE_BYTES}")
            planes[widths > bit] = _sliding_byte_view(payload, PLANE_BYTES)[
                _plane_starts(starts[widths > bit], bit)
            ]
            octets |= np.unpackbits(
                planes.view(np.uint8), bitorder="little"
            ) * np.uint8(1 << bit - low_bit)
        blocks |= octets.reshape(blocks.shape) << np.uint32(low_bit)

    block_indices, entry_offsets, n_extra = _exception_layout(headers, starts)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    for byte in range(headers["extra"].max()):
        high_bits[n_extra > byte] |= payload[
            entry_offsets[n_extra > byte] + 1 + byte
        ] << np.uint32(8 * byte)
    blocks[block_indices, payload[entry_offsets]] |= high_bits << widths[block_indices]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)


def _sliding_byte_view(payload: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose element i is the `size` bytes starting at offset i."""
    return np.ndarray(len(payload) - size + 1, f"V{size}", payload, strides=1)


def _plane_starts(starts: np.ndarray, bit: int) -> np.ndarray:
    return starts + HEADER.itemsize + bit * PLANE_BYTES


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, byte offset and number of extra bytes of each exception entry."""
    counts = headers["exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(headers)), counts)
    n_extra = headers["extra"][block_indices].astype(np.int64)
    list_starts = _plane_starts(starts, headers["width"].astype(np.int64))
    return (
        block_indices,
        list_starts[block_indices] + concat_ranges(0, counts) * (n_extra + 1),
        n_extra,
    )
