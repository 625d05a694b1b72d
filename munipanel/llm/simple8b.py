"""Simple-8b: whole numbers packed into 64-bit words, decoded with array arithmetic.

The top four bits of a word select how many numbers it holds and how wide they
are, the lower sixty hold them, first number lowest. A number of over sixty
bits is escaped: selector 0, then the plain number in the next word.

``pack`` writes, all little-endian: the number count (64 bits), the word count
(64 bits), for every ``BLOCK_WORDS`` words the numbers before them (64 bits
each), then the words. These offsets let ``unpack_range`` decode only the blocks it needs.
"""

from __future__ import annotations

import numpy as np

#: (numbers in a word, bits of each) by selector; selector 0 escapes.
SELECTORS = {
    1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7),
    8: (7, 8), 9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60),
}
ESCAPE = 0
BLOCK_WORDS = 1024
_SHIFT = np.uint64(60)
#: Numbers by selector; 15 marks the plain word after an escape.
_HELD = np.array([0, *(n for n, _ in SELECTORS.values()), 1], np.int64)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each position the selector that holds the most numbers from there on."""
    n = len(values)
    best = np.zeros(n, np.uint8)
    largest = int(values.max())
    for selector, (count, bits) in reversed(SELECTORS.items()):
        if largest < 1 << bits:
            best[:] = selector
            continue
        wide = np.zeros(n + count, np.int32)
        np.cumsum(values >= np.uint64(1 << bits), out=wide[1 : n + 1], dtype=np.int32)
        wide[n + 1 :] = wide[n]
        fits = wide[count : count + n] == wide[:n]
        if not fits.any():
            break
        best[fits] = selector
    return best


def pack(values: np.ndarray) -> bytes:
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(2, "<u8").tobytes()
    best = _selectors(values)
    step = np.maximum(_HELD[best], 1).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = best[starts]
    escaped = chosen == ESCAPE
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for selector, (count, bits) in SELECTORS.items():
        own = chosen == selector
        if own.any():
            first = starts[own]
            word = np.full(len(first), selector, np.uint64) << _SHIFT
            for k in range(count):
                word |= padded[first + k] << np.uint64(k * bits)
            words[place[own]] = word
    words[place[escaped] + 1] = values[starts[escaped]]
    before = np.zeros(len(words), np.int64)
    before[place] = starts
    before[place[escaped] + 1] = starts[escaped]
    return b"".join(np.asarray(x, "<u8").tobytes() for x in ([n, len(words)], before[::BLOCK_WORDS], words))


def _unpack_words(words: np.ndarray, after_escape: bool = False) -> np.ndarray:
    selector = (words >> _SHIFT).astype(np.int64)
    plain = np.zeros(len(words), bool)
    plain[0] = after_escape
    for k in np.flatnonzero(selector == ESCAPE):
        if not plain[k] and k + 1 < len(words):
            plain[k + 1] = True
    selector[plain] = 15
    held = _HELD[selector]
    ends = np.cumsum(held)
    out = np.zeros(int(ends[-1]), np.uint64)
    for s, (count, bits) in SELECTORS.items():
        own = selector == s
        if own.any():
            word, first, mask = words[own], (ends - held)[own], np.uint64((1 << bits) - 1)
            for k in range(count):
                out[first + k] = (word >> np.uint64(k * bits)) & mask
    out[(ends - held)[plain]] = words[plain]
    return out


def _parts(data: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    all_words = np.frombuffer(data, "<u8")
    n, count = int(all_words[0]), int(all_words[1])
    blocks = -(-count // BLOCK_WORDS)
    return n, all_words[2 : 2 + blocks].astype(np.int64), all_words[2 + blocks :]


def unpack(data: bytes) -> np.ndarray:
    """All numbers that ``pack`` wrote."""
    n, _, words = _parts(data)
    return _unpack_words(words)[:n] if n else np.zeros(0, np.uint64)


def unpack_range(data: bytes, start: int, stop: int) -> np.ndarray:
    """The numbers ``start`` to ``stop``, decoding only the blocks that hold them."""
    n, before, words = _parts(data)
    start, stop = max(start, 0), min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint64)
    low = int(np.searchsorted(before, start, "right")) - 1
    while low and before[low] == before[low - 1]:
        low -= 1
    high = int(np.searchsorted(before, stop, "left"))
    first, last = low * BLOCK_WORDS, min(high * BLOCK_WORDS + 1, len(words))
    # A block that opens with the plain word of an escape repeats the escape's offset.
    opens_plain = first > 0 and words[first - 1] >> _SHIFT == ESCAPE and _escape_at(words, first - 1)
    values = _unpack_words(words[first:last], opens_plain)
    return values[start - before[low] : stop - before[low]]


def _escape_at(words: np.ndarray, at: int) -> bool:
    """Whether the word with selector 0 at ``at`` escapes, rather than being a plain number itself."""
    run = 0
    while at - run - 1 >= 0 and words[at - run - 1] >> _SHIFT == ESCAPE:
        run += 1
    return run % 2 == 0
