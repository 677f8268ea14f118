"""Words of many texts at once, cut and hashed in their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from porchlight.llm.near_dedup import U64, mix

# A-Z as a-z; every other byte as it is.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Which bytes belong to words: all but white space; or only ASCII letters, digits and all beyond ASCII.
NO_SPACE = np.array([i not in b" \t\n\v\f\r" for i in range(256)])
LETTERS = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
# Longer words are hashed one by one.
LONG = 64


class Words(NamedTuple):
    """The words of some texts: first byte, byte after the last, number of the text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def cut_words(texts: pa.Array, inside: np.ndarray = NO_SPACE) -> Words:
    """Runs of bytes that are ``inside`` words; NULL texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = inside[data]
    starts = padded[1:] & ~padded[:-1]
    ends = padded[:-1] & ~padded[1:]
    # A word never goes on in the next text.
    borders = offsets[padded[offsets] & padded[offsets + 1]]
    starts[borders] = ends[borders] = True
    starts = np.flatnonzero(starts)
    return Words(data, offsets[:-1], starts, np.flatnonzero(ends), np.searchsorted(offsets, starts, side="right") - 1)


def hash_words(words: Words, longest: int | None = None) -> np.ndarray:
    """Hashes of the words in lower case, eight bytes at a time; 0 for words over ``longest`` bytes."""
    lower = np.concatenate([LOWER[words.data], np.zeros(8, np.uint8)])
    eight = np.ndarray(len(lower) - 7, "<u8", lower, strides=(1,))
    sizes = words.ends - words.starts
    hashes = np.where(sizes <= LONG, sizes, 0).astype(U64)
    left, at = np.flatnonzero(sizes <= min(LONG, LONG if longest is None else longest)), 0
    while len(left):
        rest = sizes[left] - at
        taken = eight[words.starts[left] + at] << (U64(8) * (8 - np.minimum(rest, 8)).astype(U64))
        hashes[left] = mix(hashes[left] + taken, 1) | U64(1)
        left, at = left[rest > 8], at + 8
    if longest is not None:
        hashes[sizes > longest] = 0
    for i in np.flatnonzero((sizes > LONG) & (sizes <= (sizes if longest is None else longest))):
        hashes[i] = int.from_bytes(blake2b(lower[words.starts[i] : words.ends[i]], digest_size=8).digest(), "little") | 1
    return hashes


def shards(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive texts of about ``size`` bytes; a longer text is a shard of its own. At least one shard."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // size, append=-1)) + 1
    for first, last in zip([0, *ends[:-1]], ends, strict=True) if len(sizes) else [(0, 0)]:
        yield slice(int(first), int(last))
