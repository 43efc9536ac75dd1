"""Hashes of the words of many texts at once, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

MIX = 0x9E3779B97F4A7C15
#: ASCII white space separates words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signs() -> np.ndarray:
    """A value per byte: A-Z count as a-z, white space as nothing."""
    value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MIX))
    value[65:91] = value[97:123]
    value[SPACE] = 0
    return value


SIGNS = signs()


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word, A-Z in lower case, and the place of its text."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    space = SPACE[data]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, MIX, np.uint64))
    sums = np.add.reduceat(SIGNS[data[starts[0] :]] * powers[place], starts - starts[0])
    return mixed(sums + (ends - starts).astype(np.uint64)), text


def in_portions(texts: Iterable[str | None], most: int = 300_000) -> Iterator[slice]:
    """Slices of a list of texts of about ``most`` characters each; a longer text is one by itself."""
    start = held = at = 0
    for at, t in enumerate(texts, 1):
        held += len(t or "")
        if held >= most:
            yield slice(start, at)
            start, held = at, 0
    if at > start:
        yield slice(start, at)
