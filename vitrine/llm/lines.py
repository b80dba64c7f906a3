"""Hashes of the lines of texts, from a block of texts that is divided at line breaks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vitrine.llm.words import Words, mix

_WHITE = np.isin(np.arange(256), list(b"\x20\x09\x0a\x0b\x0c\x0d"))
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class LineKeys:
    """A 128-bit hash (``high``, ``low``) for lines of a block, with the text each is in and its number there, from 0."""

    high: np.ndarray
    low: np.ndarray
    text: np.ndarray
    number: np.ndarray


def line_keys(block: Words, least_length: int) -> LineKeys:
    """The lines of ``block`` that have ``least_length`` characters or more without white space at their ends."""
    size = block.text_starts[-1]
    data = block.data[:size]
    solid = np.append(np.flatnonzero(~_WHITE[data] & (data != 0)), size)
    start = solid[np.searchsorted(solid, block.start)]
    end = solid[np.searchsorted(solid, block.end) - 1] + 1  # at or before the start if the line is blank
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    # U+0000 is held as the byte 255, which counts as a character as well.
    long_enough = (end > start) & (characters[np.maximum(end, start)] - characters[start] >= max(least_length, 1))
    start, end, text = start[long_enough], end[long_enough], block.owner[long_enough]
    breaks = np.flatnonzero(data == 0)
    number = np.searchsorted(breaks, start) - np.searchsorted(breaks, block.text_starts[text])
    high, low = _hashes(block.data, start, end)
    return LineKeys(high, low, text, number)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each range of bytes: the sum of its scattered eight-byte parts, each mixed with its place."""
    if not len(start):
        return [np.zeros(0, np.int64)] * 2
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    parts = (end - start + 7) // 8
    first = np.cumsum(parts) - parts
    place = np.arange(parts.sum()) - np.repeat(first, parts)
    at = np.repeat(start, parts) + 8 * place
    values = eights[at] & _KEEP[np.minimum(np.repeat(end, parts) - at, 8)]
    length = (end - start).astype(np.uint64)
    found = []
    for seed in _SEEDS:
        scattered = mix(values + mix((place.astype(np.uint64) + np.uint64(1)) * seed))
        found.append(mix(np.add.reduceat(scattered, first) + length * seed).view(np.int64))
    return found
