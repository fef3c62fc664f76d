"""Words, rolling hashes and hash exchanges in numpy, for use inside tasks.

A word is a run of anything but ASCII white space. Hashes travel between tasks
as arrays: one row per (task chunk, part) instead of one row per hash, which
keeps a corpus of word windows near its information content in the shuffle.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Multipliers of the 64-bit finaliser and the polynomial over word hashes.
MIX_A, MIX_B, BASE = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word of a UTF-8 text, in order."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * MIX_A
    h = (h ^ (h >> np.uint64(33))) * MIX_B
    return h ^ (h >> np.uint64(33))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its start."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= BASE
        out += words[k:k + n]
    return mix(out)


def part_of(h: np.ndarray, parts: int) -> np.ndarray:
    """Part of each hash by its upper half, so that the lower half stays free."""
    return ((h >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def first_seen(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, the index of the first equal one; and whether the
    value occurs more than once."""
    order = np.argsort(h, kind="stable")
    ranked = h[order]
    new = np.ones(len(h), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    group = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    first, many = np.empty(len(h), np.int64), np.empty(len(h), bool)
    first[order] = order[starts][group]
    many[order] = (np.diff(np.append(starts, len(h))) > 1)[group]
    return first, many
