"""Distinct word shingles of many texts at once, as 48-bit hashes.

White space is space and the control characters from tab to carriage return;
A to Z count as lower case. A text with fewer words than a shingle holds is
one shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts handled at once: about this many characters, and at most so many texts.
PORTION, TEXTS = 500_000, 60_000
HASH = np.uint64(2**48 - 1)
# Code points of Thai, Lao, Burmese, Khmer, Japanese and Chinese below 65,536.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# Bytes that part words when only ASCII letters and digits, and all signs beyond ASCII, belong to them.
PUNCTUATION = np.array([value < 128 and not chr(value).isalnum() for value in range(256)])
_BYTES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _ODD = 0x9E3779B97F4A7C17, np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(32))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of a base; only the longest list so far is kept for each."""
    if len(_known_powers.get(base, ())) < n:
        _known_powers[base] = np.cumprod(np.append(np.uint64(1), np.full(max(n, PORTION), base % 2**64, dtype=np.uint64)), dtype=np.uint64)
    return _known_powers[base][:n]


def _word_hashes(data: np.ndarray, between: np.ndarray = _SPACE, parted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and a hash of its bytes.

    ``between`` tells the bytes outside words, ``parted`` the places in
    ``data`` where a new word starts although no such byte stands before it.
    """
    inside = np.concatenate([[False], ~between[data], [False]])
    border = inside[1:] != inside[:-1]
    if parted is not None:
        border[:-1] |= parted & inside[1:-1]
    change = np.flatnonzero(border)
    opens = np.flatnonzero(inside[1:][change])
    starts, ends = change[opens], change[opens + 1]
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64))
    # A word's sum is brought back to position 0, so that place doesn't matter.
    back = _powers(pow(_BASE, -1, 2**64), len(data))[starts]
    return starts, ends, mixed((sums[ends] - sums[starts]) * back)


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where signs of scripts without spaces start, and what follows each of them."""
    after = np.append(data[1:], [0]).astype(np.int64), np.append(data[2:], [0, 0]).astype(np.int64)[: len(data)]
    code = (data.astype(np.int64) & 15) << 12 | (after[0] & 63) << 6 | after[1] & 63
    three = (data >= 0xE0) & (data < 0xF0) & np.logical_or.reduce([(code >= low) & (code <= high) for low, high in UNSPACED])
    four = (data == 0xF0) & (after[0] >= 0xA0)
    parted = three | four
    for signs, size in ((three, 3), (four, 4)):
        next_ = np.flatnonzero(signs) + size
        parted[next_[next_ < len(data)]] = True
    return parted


def word_spans(raw: list[bytes], between: np.ndarray = _SPACE, unspaced: bool = False) -> tuple[np.ndarray, ...]:
    """All texts end to end, start, end and hash of their words, and how many words each text has.

    With ``unspaced``, every sign of a script without spaces between words is a word.
    """
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    starts, ends, hashes = _word_hashes(data, between, _unspaced(data) if unspaced else None)
    text_ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    return data, starts, ends, hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def word_hashes(raw: list[bytes], between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, end to end, and how many words each text has."""
    return word_spans(raw, between)[3:]


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of words from ``first`` up to ``end``, wherever it stands."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes) * _powers(_BASE, len(hashes)), dtype=np.uint64))
    return mixed((sums[end] - sums[first]) * _powers(pow(_BASE, -1, 2**64), len(hashes) + 1)[first] + (end - first).astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, sorted, end to end, and how many each text has."""
    raw = [(text or "").encode().lower() for text in texts]
    starts, _, hashes = _word_hashes(np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8))
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    owner = np.searchsorted(text_ends, starts, side="right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    place = np.arange(len(hashes)) - first[owner]
    begins = place <= np.maximum(count[owner] - words, 0)
    at = np.flatnonzero(begins)
    total = np.minimum(count[owner[at]], words).astype(np.uint64)
    for k in range(words):
        word = hashes[np.minimum(at + k, len(hashes) - 1)]
        total += np.where(place[at] + k < count[owner[at]], mixed(word + np.uint64(k + 1)), np.uint64(0))
    # The text's number above the hash sorts both at once.
    keys = np.sort((owner[at].astype(np.uint64) << np.uint64(48)) | (mixed(total) >> np.uint64(16)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return keys & HASH, np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(texts))


def portions(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts that ``shingle_sets`` takes at once."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= PORTION or i + 1 - start == TEXTS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
