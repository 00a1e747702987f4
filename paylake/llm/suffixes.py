"""Suffix arrays by induced sorting, one bucket of first bytes at a time."""

from __future__ import annotations

import numpy as np

#: Texts are shards of bounded size, so 32 bits hold any position.
POSITION = np.int32


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number; the text is read as if zeros followed."""
    raw, out = np.concatenate([text, np.zeros(15, np.uint8)]), np.empty(len(text) + 8, np.uint64)
    for shift in range(8):
        part = raw[shift:shift + (len(raw) - shift) // 8 * 8].view("<u8")
        out[shift::8] = part[:len(out[shift::8])]
    return out[:len(text)]


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later (S-type)."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def induce(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S-type ones in theirs.

    Going up through the buckets, each suffix places its left neighbour if that
    one is larger; going down, if it is smaller. A neighbour in the same bucket
    follows in the same pass.
    """
    buckets = range(int(text.max()) + 1)
    first = text[seeds]
    larger = _pass(text, buckets, {c: [seeds[first == c]] for c in np.unique(first).tolist()}, np.array([len(text) - 1], POSITION))
    smaller = _pass(text, reversed(buckets), {c: [larger[c][::-1]] for c in buckets}, np.array([], POSITION))
    return np.concatenate([part for c in buckets for part in (larger[c], smaller[c][::-1])])


def _pass(text: np.ndarray, buckets, known: dict[int, list[np.ndarray]], start: np.ndarray) -> dict[int, np.ndarray]:
    """What each bucket receives; ``known`` suffixes place their neighbours after those received."""
    incoming: dict[int, list[np.ndarray]] = {}
    if len(start):
        incoming[int(text[start[0]])] = [start]
    done, passed = {}, np.zeros(256, bool)
    for c in buckets:
        parts, chunk = incoming.pop(c, []), None
        chunk = np.concatenate(parts) if parts else np.array([], POSITION)
        received = [chunk]
        while len(chunk):
            chunk = chunk[chunk > 0] - 1
            chunk = chunk[text[chunk] == c]
            received.append(chunk)
        done[c] = np.concatenate(received)
        passed[c] = True
        order = np.concatenate([done[c], *known.get(c, [])])
        left = order[order > 0] - 1
        left = left[~passed[text[left]]]
        letters = text[left]
        left = left[np.argsort(letters, kind="stable")]
        counts = np.bincount(letters, minlength=1)
        at = 0
        for letter in np.flatnonzero(counts).tolist():
            incoming.setdefault(letter, []).append(left[at:at + counts[letter]])
            at += counts[letter]
    return done


def _names(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for sorted substrings text[start:end + 1], equal for equal ones."""
    length = ends - starts
    same = np.flatnonzero(length[1:] == length[:-1])
    equal = np.zeros(len(starts), bool)
    step = 0
    while len(same):
        over = length[same] < step
        equal[same[over] + 1] = True
        same = same[~over]
        same = same[text[starts[same] + step] == text[starts[same + 1] + step]]
        step += 1
    return np.cumsum(~equal) - 1


def _stable_order(numbers: np.ndarray) -> np.ndarray:
    """Positions of numbers below 2**32 in ascending order, by their lower and then their upper half."""
    order = np.argsort((numbers & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((numbers >> 16).astype(np.uint16)[order], kind="stable")]


def _order_of_tails(rank: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Start positions of all tails of ``rank`` in sorted order, from the order of its single numbers.

    Each turn, tails known by their first ``step`` numbers are told apart by the
    next as many, whose order is known as well.
    """
    step = 1
    while rank[order[-1]] < len(rank):
        ended = np.arange(max(len(rank) - step, 0), len(rank), dtype=POSITION)
        order = np.concatenate([ended, order[order >= step] - POSITION(step)])
        order = order[_stable_order(rank[order])]
        following = np.append(rank[step:], np.zeros(min(step, len(rank)), POSITION))
        own, after = rank[order], following[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(True, (own[1:] != own[:-1]) | (after[1:] != after[:-1])))
        step *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in sorted order.

    Only the leftmost S-type suffixes are sorted themselves: their substrings up
    to the next one by inducing, equal ones by what follows them, twice as far
    each turn. All other suffixes are induced from these.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=POSITION)
    rising = smaller_than_next(text)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]).astype(POSITION) + POSITION(1)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = induce(text, leftmost)
        order = order[is_leftmost[order]]
        place = np.searchsorted(leftmost, order)
        rank = np.empty(len(leftmost), POSITION)
        rank[place] = _names(text, order, np.append(leftmost[1:], len(text) - 1)[place]) + 1
        leftmost = leftmost[_order_of_tails(rank, place.astype(POSITION))]
    return induce(text, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position in ``order``, how many bytes its suffix shares with the one before it there, up to ``limit``."""
    words, before = words_at(text), np.full(len(text), -1, POSITION)
    before[order[1:]] = order[:-1]
    shared, open_ = np.zeros(len(text), POSITION), np.flatnonzero(before >= 0).astype(POSITION)
    for at in range(0, limit, 8):
        a, b = open_ + at, before[open_] + at
        inside = (a < len(text)) & (b < len(text))
        open_, a, b = open_[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        equal = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        shared[open_] += equal
        open_ = open_[equal == 8]
    return np.minimum(np.minimum(shared, limit), len(text) - np.maximum(np.arange(len(text), dtype=POSITION), before))
