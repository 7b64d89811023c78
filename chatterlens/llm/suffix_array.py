"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

A suffix is smaller (S) or larger (L) than the one after it. The leftmost S
suffixes are sorted first: induction orders the substrings between them, equal
substrings get equal names, and the shorter string of names is ranked in turn.
From their order one sweep up places all L suffixes and one sweep down all S
suffixes. Both sweeps take each letter's bucket as a block instead of single
suffixes, so the work stays linear and runs in numpy.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes below 255), in order."""
    n = len(text)
    letters = np.zeros(n + 1, np.uint8)  # a last letter smaller than any other
    np.add(text, 1, out=letters[:n], casting="unsafe")
    turns = np.flatnonzero(letters[1:] != letters[:-1])
    small = np.zeros(n + 1, bool)
    small[: n] = np.repeat(letters[turns] < letters[turns + 1], np.diff(turns, prepend=-1))
    small[n] = True
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(letters, minlength=256))])

    order = _induce(letters, small, starts, leftmost)
    is_leftmost = np.zeros(n + 1, bool)
    is_leftmost[leftmost] = True
    by_substring = order[is_leftmost[order]]
    names = _name_substrings(letters, leftmost, by_substring)
    return _induce(letters, small, starts, leftmost[_rank(names)])[1:]


def _induce(letters: np.ndarray, small: np.ndarray, starts: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in theirs."""
    order = np.empty(len(letters), np.int32)
    first, last = starts[:-1].tolist(), starts[1:].tolist()
    own = letters[leftmost]
    given = np.split(leftmost[np.argsort(own, kind="stable")], np.cumsum(np.bincount(own, minlength=256))[:-1])

    def before(block: np.ndarray, kind: bool) -> list[tuple[int, np.ndarray]]:
        """The suffixes one letter longer than those of ``block``, by first letter."""
        longer = block[block > 0] - 1
        longer = longer[small[longer] == kind]
        if not len(longer):
            return []
        head = letters[longer]
        longer = longer[np.argsort(head, kind="stable")]
        counts = np.bincount(head)
        ends = np.cumsum(counts)
        return [(c, longer[ends[c] - counts[c]: ends[c]]) for c in np.flatnonzero(counts).tolist()]

    up = list(first)
    for c in range(256):
        at = first[c]
        while at < up[c]:
            block, at = order[at: up[c]], up[c]
            for head, found in before(block, False):
                order[up[head]: up[head] + len(found)] = found
                up[head] += len(found)
        for head, found in before(given[c], False):
            order[up[head]: up[head] + len(found)] = found
            up[head] += len(found)
    down = list(last)
    order[0], down[0] = len(letters) - 1, 0
    for c in range(255, -1, -1):
        at = last[c]
        while at > down[c]:
            block, at = order[down[c]: at][::-1], down[c]
            for head, found in before(block, True):
                order[down[head] - len(found): down[head]] = found[::-1]
                down[head] -= len(found)
        for head, found in before(order[first[c]: up[c]][::-1], True):
            order[down[head] - len(found): down[head]] = found[::-1]
            down[head] -= len(found)
    return order


def _name_substrings(letters: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers for the substrings from one leftmost S suffix to the next, equal for equal ones."""
    index = np.zeros(len(letters), np.int32)
    index[leftmost] = np.arange(len(leftmost))
    place = index[ordered]
    sizes = np.diff(leftmost, append=leftmost[-1:])[place]
    same = sizes[1:] == sizes[:-1]
    rows, step = np.flatnonzero(same), 0
    while len(rows):
        alike = letters[ordered[rows] + step] == letters[ordered[rows + 1] + step]
        same[rows[~alike]] = False
        step += 1
        rows = rows[alike]
        rows = rows[sizes[rows] >= step]
    names = np.empty(len(leftmost), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(~same)])
    return names


def _rank(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names.

    Names are as many as a tenth of the text or more, which leaves nothing to
    sweep in blocks; so suffixes that are alike so far are sorted again by the
    ranks 1, 2, 4, ... names further on.
    """
    size, step = len(names), 1
    order, rank = np.argsort(names), np.empty(len(names) + 1, np.int64)
    rank[size] = -1
    slots, keys = np.arange(size), names[order]
    while True:
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        rank[order[slots]] = slots[np.repeat(heads[:-1], np.diff(heads))]
        slots = slots[~(new[:-1] & new[1:])]
        if not len(slots):
            return order
        rows = order[slots]
        keys = rank[rows] * (size + 1) + rank[np.minimum(rows + step, size)] + 1
        by_key = np.argsort(keys)
        order[slots], keys = rows[by_key], keys[by_key]
        step *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix, by position, shares with the one before it in ``order``.

    Where the bytes before both suffixes agree, the count is one less than the
    previous position's; only the other positions are compared byte by byte.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    former = np.empty(n, np.int32)
    former[order[1:]] = order[:-1]
    former[order[0]] = -1
    here = np.arange(n, dtype=np.int32)
    fresh = (here == 0) | (former <= 0) | (text[here - 1] != text[np.maximum(former - 1, 0)])
    rows = np.flatnonzero(fresh)
    shared = np.zeros(len(rows), np.int32)
    active = np.flatnonzero(former[rows] >= 0)
    while len(active):
        a, b = rows[active] + shared[active], former[rows[active]] + shared[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        equal = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) // 8)
        shared[active] += np.minimum(equal, n - np.maximum(a, b)).astype(np.int32)
        active = active[equal == 8]
    group = np.cumsum(fresh) - 1
    return shared[group] - (here - rows[group]).astype(np.int32)
