"""Lossless binary serialisation of NumPy arrays, so Spark pays per-row overhead once for thousands of values."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<3sq"


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a numeric array. Shuffling helps because the high-order bytes rarely vary."""
    byte_planes = np.ascontiguousarray(
        values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    )
    header = struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), values.size)
    return header + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    """Decompress a packed value into a flat array."""
    (dtype, size), payload = (
        struct.unpack_from(_HEADER_FORMAT, blob),
        blob[struct.calcsize(_HEADER_FORMAT) :],
    )
    values = np.empty(size, dtype.decode())
    byte_planes = np.frombuffer(
        pa.decompress(payload, values.nbytes, "zstd", asbytes=True), np.uint8
    )
    for byte_offset, plane in enumerate(byte_planes.reshape(values.itemsize, size)):
        values.view(np.uint8)[byte_offset :: values.itemsize] = plane
    return values


def unpack_column(blobs: pa.ChunkedArray) -> np.ndarray:
    """Unpack and concatenate a non-empty column of packed arrays."""
    return np.concatenate([unpack(blob.as_py()) for blob in blobs])
