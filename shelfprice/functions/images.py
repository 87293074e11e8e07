"""Per-image helpers run inside Arrow batches: PNG decoding, resizing, normalising.

Decoding goes by the bytes, not the file name.  When Pillow is installed it
decodes every format it knows; without it a small PNG reader (zlib + numpy,
non-interlaced images of every colour type and bit depth) is used and other
content counts as not decodable.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
SIZE = 224
SMALL = 64  # up to so many pixels a side, products with whole matrices are the fastest way to resize
# Channel means and deviations of the CLIP image preprocessing (RGB, 0-1 scale).
CLIP_MEAN = (0.48145466, 0.4578275, 0.40821073)
CLIP_STD = (0.26862954, 0.26130258, 0.27577711)

try:
    from PIL import Image
except ImportError:
    Image = None


def decode_rgb(data: bytes | None) -> np.ndarray | None:
    """``H x W x 3`` uint8 RGB of an image file's bytes, or None when not decodable."""
    if not data:
        return None
    if Image is not None:
        import io
        try:
            with Image.open(io.BytesIO(data)) as im:
                return np.asarray(im.convert("RGB"), dtype=np.uint8)
        except Exception:
            return None
    try:
        return _decode_png(bytes(data))
    except (ValueError, KeyError, IndexError, zlib.error, struct.error):
        return None


def _unfilter(raw: bytes, h: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((h, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(h):
        start = y * (stride + 1)
        kind = raw[start]
        line = np.frombuffer(raw, dtype=np.uint8, count=stride, offset=start + 1)
        if kind == 0:
            out[y] = line
        elif kind == 1:
            for channel in range(bpp):
                np.cumsum(line[channel::bpp], dtype=np.uint8, out=out[y, channel::bpp])
        elif kind == 2:
            np.add(line, prev, out=out[y])
        elif kind in (3, 4):
            out[y] = np.frombuffer((_average if kind == 3 else _paeth)(line.tobytes(), prev.tobytes(), bpp), dtype=np.uint8)
        else:
            raise ValueError("unknown filter")
        prev = out[y]
    return out


def _average(line: bytes, above: bytes, bpp: int) -> bytearray:
    """A scanline whose bytes are differences to the mean of the bytes to the left and above."""
    out = bytearray(bpp) + line
    for i, b in enumerate(above, bpp):
        out[i] = (out[i] + ((out[i - bpp] + b) >> 1)) & 255
    return out[bpp:]


def _paeth(line: bytes, above: bytes, bpp: int) -> bytearray:
    """A scanline whose bytes are differences to the neighbour nearest to left + above - upper left."""
    out = bytearray(bpp) + line
    for i, (b, c) in enumerate(zip(above, bytes(bpp) + above), bpp):
        a = out[i - bpp]
        pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - 2 * c)
        out[i] = (out[i] + (a if pa <= pb and pa <= pc else b if pb <= pc else c)) & 255
    return out[bpp:]


def _decode_png(data: bytes) -> np.ndarray | None:
    if not data.startswith(PNG_SIGNATURE):
        return None
    pos, header, palette, idat, ended = 8, None, None, [], False
    while pos + 12 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        if pos + 12 + length > len(data):
            return None
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            return None
        pos += 12 + length
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if not ended or header is None:
        return None
    w, h, depth, color, _, _, interlace = header
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color]
    if interlace or w == 0 or h == 0:
        return None
    bits = depth * channels
    stride = (w * bits + 7) // 8
    raw = zlib.decompress(b"".join(idat))
    if len(raw) < h * (stride + 1):
        return None
    rows = _unfilter(raw, h, stride, max(1, bits // 8))
    if depth == 16:
        samples = rows.reshape(h, w * channels, 2)[:, :, 0]
    elif depth == 8:
        samples = rows[:, : w * channels]
    else:
        per = 8 // depth
        bitsarr = np.unpackbits(rows, axis=1).reshape(h, stride * per, depth)
        weights = 1 << np.arange(depth - 1, -1, -1)
        samples = (bitsarr * weights).sum(axis=2)[:, : w * channels].astype(np.int32)
        if color == 0:
            samples = samples * 255 // ((1 << depth) - 1)
    pix = np.asarray(samples).reshape(h, w, channels)
    if color == 3:
        if palette is None or pix.max() >= len(palette):
            return None
        return palette[pix[:, :, 0]]
    if color in (0, 4):
        return np.repeat(pix[:, :, :1], 3, axis=2).astype(np.uint8)
    return pix[:, :, :3].astype(np.uint8)


def black_image(size: int = SIZE) -> np.ndarray:
    """The stand-in for an unreadable file: a black ``size x size`` RGB image."""
    return np.zeros((size, size, 3), dtype=np.uint8)


@lru_cache(maxsize=4096)
def _neighbours(n: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two of ``n`` pixels around each of ``size`` new ones, and the share of the second."""
    x = np.clip((np.arange(size, dtype=np.float32) + 0.5) * n / size - 0.5, 0, n - 1)
    low = np.floor(x).astype(np.int64)
    return low, np.minimum(low + 1, n - 1), x - low


@lru_cache(maxsize=SMALL)
def _shares(n: int, size: int) -> np.ndarray:
    """:func:`_neighbours` as a matrix with a row for each new pixel."""
    low, high, share = _neighbours(n, size)
    out = np.zeros((size, n))
    np.add.at(out, (np.arange(size), low), 1 - share)
    np.add.at(out, (np.arange(size), high), share)
    return out


def _resized(img: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The resized channels of ``H x W x 3`` in turn, in memory that the next one overwrites.

    Rows are resized first, each once, then columns; one channel fits the processor's cache.
    """
    if max(img.shape[:2]) <= SMALL:
        down, across = (_shares(n, size) for n in img.shape[:2])
        yield from (down @ (channel @ across.T) for channel in img.transpose(2, 0, 1).astype(np.float64))
        return
    x0, x1, fx = _neighbours(img.shape[1], size)
    y0, y1, fy = _neighbours(img.shape[0], size)
    if len(img) > 2 * size:  # most rows of a large image are not between any new pixels
        used, at = np.unique(np.concatenate([y0, y1]), return_inverse=True)
        img, (y0, y1) = img[used], at.reshape(2, size)
    fy = fy[:, None]
    out, below = np.empty((2, size, size))
    for channel in np.ascontiguousarray(img.transpose(2, 0, 1), dtype=np.float32):
        wide = channel.take(x0, axis=1) * (1 - fx) + channel.take(x1, axis=1) * fx
        wide.take(y0, axis=0, out=out, mode="clip")
        wide.take(y1, axis=0, out=below, mode="clip")
        out *= 1 - fy
        below *= fy
        out += below
        yield out


def resize_bilinear(img: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Resize ``H x W x 3`` to ``size x size`` by bilinear interpolation (pixel centres aligned)."""
    return np.stack([channel.copy() for channel in _resized(img, size)], axis=2)


def model_input(img: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Fill ``out`` (``3 x size x size`` float32) with the resized image: pixels scaled to 0-1,
    minus the channel mean, over the deviation."""
    for target, channel, mean, std in zip(out, _resized(img, out.shape[1]), CLIP_MEAN, CLIP_STD):
        target[...] = channel
        target /= np.float32(255)
        target -= np.float32(mean)
        target /= np.float32(std)
    return out
