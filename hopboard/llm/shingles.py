"""Word shingles of whole texts as 64-bit hashes, and circulant MinHash signatures over them."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

COORDINATES = 128
BAND_ROWS = 8
BANDS = 64


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles, A-Z lower-cased.

    Words are runs of anything but ASCII white space. A text with fewer words
    than ``width`` is one shingle; a null or blank text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MULTIPLIER + hashes[k:k + len(rolled)]
    return np.unique(rolled)


def _permuted(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A fixed permutation of the 32-bit integers (odd factors and xor-shifts are bijections)."""
    values = values * np.uint32(first)
    values ^= values >> np.uint32(15)
    values *= np.uint32(second)
    return values


def signature(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least value of the second permutation, shifted k places.

    The first permutation scatters the shingles over the 32-bit circle; the
    second one is reused for every coordinate, one place further each time, so
    two permutations give the whole signature. ``shingles`` must not be empty.
    """
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    shifts = np.arange(coordinates, dtype=np.uint32)
    lowest = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), 1024):
        block = scattered[start:start + 1024]
        shifted = _permuted(shifts[:, None] + block[None, :], 0x2C1B3C6D, 0x297A2D39)
        np.minimum(lowest, shifted.min(axis=1), out=lowest)
    return lowest


def _band_choice(coordinates: int, bands: int, rows: int) -> np.ndarray:
    """The coordinates of each band: a fixed pseudo-random choice without repeats inside a band."""
    order = np.random.RandomState(7)
    return np.array([order.permutation(coordinates)[:rows] for _ in range(bands)])


_CHOICE = _band_choice(COORDINATES, BANDS, BAND_ROWS)


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; two texts share a key when all the band's coordinates agree."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MULTIPLIER
    for row in range(BAND_ROWS):
        keys = (keys ^ (keys >> np.uint64(31))) * _MULTIPLIER + sig[_CHOICE[:, row]]
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two shingle sets is at least ``percent`` / 100, exactly."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    small, large = (a, b) if len(a) < len(b) else (b, a)
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int(np.count_nonzero(large[places] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
