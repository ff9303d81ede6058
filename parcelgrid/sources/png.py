"""Small PNG writer for map tiles (ISO/IEC 15948: 8-bit palette, or RGBA beyond 256 colours)."""

from __future__ import annotations

import struct
import zlib

import numpy as np

CLEAR = -1


def encode_png(colours: np.ndarray) -> bytes:
    """An image of ``0xRRGGBB`` numbers; ``CLEAR`` is transparent."""
    height, width = colours.shape
    palette, index = np.unique(colours, return_inverse=True)
    rgba = np.stack([palette >> 16 & 255, palette >> 8 & 255, palette & 255, np.where(palette == CLEAR, 0, 255)], axis=1).astype(np.uint8)
    few = len(palette) <= 256
    pixels = index.reshape(height, width).astype(np.uint8) if few else rgba[index].reshape(height, 4 * width)
    # Each line starts with its filter type: none.
    lines = np.column_stack([np.zeros(height, np.uint8), pixels])

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">2I5B", width, height, 8, 3 if few else 6, 0, 0, 0)
    table = chunk(b"PLTE", rgba[:, :3].tobytes()) + chunk(b"tRNS", rgba[:, 3].tobytes()) if few else b""
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + table + chunk(b"IDAT", zlib.compress(lines.tobytes(), 6)) + chunk(b"IEND", b"")
