"""Simple-8b coding of token ids: several small numbers in each 64-bit word.

The top four bits of a word, its selector, say how many numbers of which width the
other 60 bits hold. Ids are coded in blocks of BLOCK, and the place of each block's
first word is kept, so that any block can be decoded alone and all blocks at once. A
number of more than 60 bits is an escape: its word points into a list of full values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 128
#: Numbers in a word by selector; each takes 60 // number bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = len(COUNTS)
_WIDTHS = 60 // COUNTS
_U64 = np.uint64


class Coded(NamedTuple):
    length: int
    words: np.ndarray
    block_starts: np.ndarray
    escapes: np.ndarray


def _best_selectors(bits: np.ndarray) -> np.ndarray:
    """For each position the first selector whose numbers, from there on, are all narrow enough."""
    n = len(bits) - COUNTS[0]
    best = np.full(n, ESCAPE, np.uint8)
    widest = {1: bits}
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[: len(half) - size // 2], half[size // 2 :])
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        part = 1 << (count.bit_length() - 1)
        most = np.maximum(widest[part][:n], widest[part][count - part : count - part + n])
        best[most <= _WIDTHS[selector]] = selector
    return best


def encode(numbers: np.ndarray) -> Coded:
    """Pack unsigned numbers; the words of all blocks are chosen side by side."""
    numbers = numbers.astype(_U64)
    n_blocks = -(-len(numbers) // BLOCK)
    # Each block is followed by zeros, which its last word may take in.
    stride = BLOCK + int(COUNTS[0])
    padded = np.zeros((n_blocks, stride), _U64)
    full = np.zeros(n_blocks * BLOCK, _U64)
    full[: len(numbers)] = numbers
    padded[:, :BLOCK] = full.reshape(-1, BLOCK)
    flat = np.concatenate([padded.reshape(-1), np.zeros(COUNTS[0], _U64)])
    # Above 2**53 a number may be rounded up to the next power of two: one bit too many does no harm.
    bits = np.frexp(flat.astype(np.float64))[1].astype(np.uint8)
    selectors, steps = _best_selectors(bits), np.append(COUNTS, 1)

    block = np.arange(n_blocks)
    at, ends = block * stride, block * stride + np.minimum(BLOCK, len(numbers) - block * BLOCK)
    begins = np.zeros(len(flat), bool)
    while len(at):
        begins[at] = True
        at = at + steps[selectors[at]]
        more = at < ends[block]
        at, block = at[more], block[more]
    place = np.flatnonzero(begins)
    chosen = selectors[place]
    words = chosen.astype(_U64) << _U64(60)
    for selector, (count, width) in enumerate(zip(COUNTS, _WIDTHS)):
        mine = np.flatnonzero(chosen == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= flat[place[mine] + k] << _U64(k * width)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=_U64)
    sizes = np.bincount(place // stride, minlength=n_blocks)
    return Coded(len(numbers), words, (np.cumsum(sizes) - sizes).astype(np.uint32), flat[place[escaped]])


def decode(coded: Coded) -> np.ndarray:
    """The numbers, from all blocks at once."""
    if not coded.length:
        return np.zeros(0, _U64)
    selectors = (coded.words >> _U64(60)).astype(np.int64)
    counts = np.append(COUNTS, 1)[selectors]
    before = np.cumsum(counts) - counts
    starts = coded.block_starts.astype(np.int64)
    in_block = before - np.repeat(before[starts], np.diff(np.append(starts, len(counts))))
    counts = np.minimum(counts, BLOCK - in_block)  # the zeros after a block's end
    word = np.repeat(np.arange(len(counts)), counts)
    k = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = np.append(_WIDTHS, 60)[selectors].astype(_U64)
    out = (coded.words[word] >> (k.astype(_U64) * width[word])) & ((_U64(1) << width[word]) - _U64(1))
    if len(coded.escapes):
        escaped = selectors[word] == ESCAPE
        out[escaped] = coded.escapes[out[escaped].astype(np.int64)]
    return out[: coded.length]
