"""Vectorised LEB128 varint encoding and decoding for arrays of 64-bit integers.

Each byte holds seven payload bits, least significant first; its high bit is the continuation flag.
"""

import numpy as np

MORE, PAYLOAD, BITS = 0x80, 0x7F, 7


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the start offset of each value, followed by the end offset."""
    remaining = values.view(np.uint64)
    sizes = np.ones(len(remaining), np.int8)
    for shift in range(BITS, int(remaining.max(initial=0)).bit_length(), BITS):
        sizes += remaining >= 1 << shift
    offsets = np.append(0, sizes.cumsum())
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining
        pending = np.flatnonzero(remaining > PAYLOAD)
        data[positions[pending]] |= MORE
        remaining = remaining[pending] >> BITS
        positions = positions[pending] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded values and the position of each value's last byte."""
    end_positions = np.flatnonzero(data < MORE)
    values = data[end_positions].astype(np.int64)
    # Index -1 wraps around to the last byte, which is safe because it also terminates a varint.
    pending = np.flatnonzero(data[end_positions - 1] >= MORE)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << BITS | data[positions] & PAYLOAD
        has_more = data[positions - 1] >= MORE
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values, end_positions
