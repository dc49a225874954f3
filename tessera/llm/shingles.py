"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

#: Words in a shingle.
WIDTH = 5
_FACTOR, _LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_hash = xxhash.xxh3_64_intdigest


def words(text: str | None) -> list[bytes]:
    """ASCII-lowercased words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text starts (one entry more than texts)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return np.fromiter(map(_hash, chain.from_iterable(texts)), np.uint64, starts[-1]), starts


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed hashes of hashes."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on; the last positions are missing."""
    last = len(hashes) - width + 1
    if last <= 0:
        return hashes[:0]
    out = hashes[:last].copy()
    for i in range(1, width):
        out *= _FACTOR
        out ^= out >> np.uint64(29)
        out += hashes[i:last + i]
    out *= _LAST
    return out ^ (out >> np.uint64(32))


def set_id(shingles: np.ndarray) -> int | None:
    """Key of a set: equal sets have equal keys, and an empty one has none."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> list[np.ndarray]:
    """Distinct hashes of ``width`` words in each text, ascending.

    A text of fewer words has one shingle, the whole sequence.  A null text and
    one without words have none.
    """
    split = [words(t) for t in texts]
    hashes, starts = word_hashes(split)
    grams, sets = rolled(hashes, width), []
    for text, a, b in zip(split, starts[:-1], starts[1:]):
        if b - a >= width:
            own = np.sort(grams[a:b - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(np.array([_hash(b" ".join(text))] if text else [], np.uint64))
    return sets
