"""Word shingles of a text as sorted 64-bit hashes, and their HyperMinHash registers."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10

_rng = np.random.default_rng(20240229)
_STEP = _rng.integers(1, 2**63, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BAND = _rng.integers(1, 2**63, size=ROWS, dtype=np.uint64) | np.uint64(1)
# Order in which an empty register looks for a filled one to borrow from.
_PROBES = np.argsort(_rng.random((REGISTERS, REGISTERS)), axis=1).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle has its whole sequence as the only one;
    null and wordless texts have none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(codes))
    count = len(codes) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total += codes[i : i + count] * _STEP[i]
    return np.unique(mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty shingle set.

    The high bits of a shingle's hash choose its register. The register describes the
    smallest second hash it received by its leading-zero count and the bits after the
    first one. Empty registers borrow from a filled one in a fixed random order, so
    small sets compare as well as large ones.
    """
    slots = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
    least = np.minimum.reduceat(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)), starts)
    exponent = np.frexp((least >> np.uint64(11)).astype(np.float64))[1].astype(np.int64)
    zeros = np.minimum(53 - exponent, 63)
    fraction = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(REGISTERS, dtype=np.uint16)
    filled = slots[starts].astype(np.int64)
    out[filled] = (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | fraction.astype(np.uint16)
    if len(filled) < REGISTERS:
        has = np.zeros(REGISTERS, dtype=bool)
        has[filled] = True
        empty = np.flatnonzero(~has)
        probes = _PROBES[empty]
        out[empty] = out[probes[np.arange(len(empty)), has[probes].argmax(axis=1)]]
    return out


def band_keys(regs: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers; equal bands of two sets have equal keys."""
    bands = regs.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    order = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix((bands * _BAND).sum(axis=1, dtype=np.uint64) + order)
