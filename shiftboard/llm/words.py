"""Hashes of words and word shingles, computed over whole texts with numpy.

Words are runs of characters other than space and the ASCII line controls, with A-Z in
lower case. A word's hash reads its bytes eight at a time, so that the work per word is
small and no Python object is made for it.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5

_WHITE = bytes(range(9, 14))
_PLAIN = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + _WHITE, bytes(range(ord("a"), ord("z") + 1)) + b" " * len(_WHITE)
)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values in which every input bit affects the high and low output bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def word_positions(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's lower-case UTF-8 bytes with eight spaces added, and its words' first and end positions in them."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(_PLAIN) + b" " * 8, dtype=np.uint8)
    white = data == 32
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    if not white[0]:
        edges = np.concatenate(([0], edges))
    return data, edges[::2], edges[1::2]


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, dtype="<u8", buffer=data.data, strides=(1,))


def prefix_hashes(text: str, sizes: tuple[int, ...]) -> np.ndarray:
    """Hashes of the first ``sizes`` bytes (at most 8) of every word that has as many."""
    data, starts, ends = word_positions(text)
    first, lengths = eight_bytes(data)[starts], ends - starts
    return np.concatenate([mixed((first[lengths >= n] & _MASKS[n]) + np.uint64(n)) for n in sizes])


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    data, starts, ends = word_positions(text)
    eights = eight_bytes(data)
    lengths = ends - starts
    # The length tells a word from the same one with NUL characters after it.
    hashes = mixed((eights[starts] & _MASKS[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _ODD)
    longer, at = np.flatnonzero(lengths > 8), 8
    while len(longer):
        part = eights[starts[longer] + at] & _MASKS[np.minimum(lengths[longer] - at, 8)]
        hashes[longer] = mixed(hashes[longer] * _MIX + part)
        at += 8
        longer = longer[lengths[longer] > at]
    return hashes


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words count as one run, no words as none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    hashes = words[:count].copy()
    for i in range(1, size):
        hashes = hashes * _ODD + words[i : i + count]
    return mixed(hashes)
