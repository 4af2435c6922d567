"""Render a tile's per-pixel totals as a PNG image. This is the only code that runs in Python workers."""

from __future__ import annotations

import struct
import zlib

import numpy as np

TILE_PIXELS = 256

# Heatmap style: point radius and blur in pixels, minimum opacity, and colour stops (blue, lime, red).
RADIUS = 20
BLUR = 15
MIN_OPACITY = 0.2
GRADIENT = {0.4: (0, 0, 255), 0.65: (0, 255, 0), 1.0: (255, 0, 0)}

KERNEL_RADIUS = RADIUS + BLUR


def blur(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Convolve weights with a separable raised-cosine kernel that peaks at 1 and ends at ``KERNEL_RADIUS`` pixels.

    Coordinates are relative to the tile's top-left corner and may lie up to ``KERNEL_RADIUS`` outside the tile.
    """
    padded = np.zeros((TILE_PIXELS + 2 * KERNEL_RADIUS,) * 2)
    np.add.at(padded, (rows + KERNEL_RADIUS, columns + KERNEL_RADIUS), weights)
    offsets = np.arange(TILE_PIXELS)[:, None] - np.arange(
        -KERNEL_RADIUS, TILE_PIXELS + KERNEL_RADIUS
    )
    kernel = np.where(
        np.abs(offsets) < KERNEL_RADIUS,
        np.cos(offsets * (np.pi / 2 / KERNEL_RADIUS)) ** 2,
        0.0,
    )
    return kernel @ padded @ kernel.T


def colourise(heat: np.ndarray, density: np.ndarray) -> np.ndarray:
    """Map heat values between 0 and 1 to RGBA pixels. Areas with points but no heat keep a faint tint."""
    heat = np.clip(heat, 0, 1)
    channels = [
        np.interp(heat, list(GRADIENT), levels) for levels in zip(*GRADIENT.values())
    ]
    opacity = np.maximum(heat, MIN_OPACITY * np.minimum(density, 1))
    return np.rint(np.stack([*channels, 255 * opacity], axis=-1)).astype(np.uint8)


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an 8-bit RGBA image as PNG bytes."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, _ = pixels.shape
    unfiltered_rows = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
            ),
            encode_chunk(b"IDAT", zlib.compress(unfiltered_rows.tobytes(), 3)),
            encode_chunk(b"IEND", b""),
        ]
    )
