"""Sets of word shingles as sorted 64-bit hashes, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are hashed at once.
CHUNK = 1 << 20
_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunk_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts one after the other, sorted and distinct in each, and how many each has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    letters = np.flatnonzero(~space)
    first = np.cumsum(ends - starts) - (ends - starts)
    place = np.arange(len(letters)) - np.repeat(first, ends - starts)
    words = mixed(np.add.reduceat(_BYTE[data[letters]] * _PLACE[place % 4096] + (place // 4096).astype(np.uint64), first) + (ends - starts).astype(np.uint64))
    lengths = np.array([len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])))
    before = np.cumsum(n_words) - n_words
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    shingles = words[: max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        shingles = mixed(shingles + np.uint64(k)) + words[k : k + len(shingles)]
    shingles = mixed(shingles)
    for i, (at, n) in enumerate(zip(before.tolist(), n_words.tolist())):
        if n >= width:
            own = shingles[at : at + n - width + 1].copy()
            own.sort()
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif n:
            own = words[at : at + 1]
            for k in range(1, n):
                own = mixed(own + np.uint64(k)) + words[at + k : at + k + 1]
            own = mixed(own ^ np.uint64(n))
        else:
            continue
        hashes.append(own)
        sizes[i] = len(own)
    return np.concatenate(hashes), sizes


def shingle_sets(texts: list[str | None], width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(slice of ``texts``, hashes, sizes) for runs of texts.

    A to Z are lower-cased.  A text with fewer than ``width`` words has one
    shingle, the whole sequence; one without words has none.
    """
    start, held, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append((text or "").encode().lower())
        held += len(run[-1])
        if held >= CHUNK or i + 1 == len(texts):
            yield slice(start, i + 1), *_chunk_sets(run, width)
            start, held, run = i + 1, 0, []
