"""Suffix arrays by induced sorting, over many short strings laid end to end.

Suffixes are classified as S (smaller than the next suffix) or L (larger).
Leftmost S suffixes (LMS) cut the text into substrings; these are sorted by an
induction from their first letters, named, and the named text is ranked
recursively, each step over twice as many neighbours. One more induction orders
all suffixes in linear time. Both inductions work on whole buckets of letters.
"""

from __future__ import annotations

import numpy as np


def joined(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as letters from 2, with a 1 after each string and a 0 at the end; and where strings start."""
    text = np.frombuffer(b"\0".join([*strings, b""]) + b"\0", np.uint8).astype(np.int16) + 2
    ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)) + 1) - 1
    text[ends] = 1
    text[-1] = 0
    return text, np.r_[0, ends[:-1] + 1]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """S types; a run of equal letters has the type of its last."""
    step = np.r_[np.diff(text), 1]
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


class _Buckets:
    """The suffix array in the making: a bucket per first letter, L suffixes before S suffixes."""

    def __init__(self, text: np.ndarray, is_s: np.ndarray) -> None:
        self.text, self.is_s = text, is_s
        self.letters = int(text.max()) + 1
        self.ends = np.cumsum(np.bincount(text, minlength=self.letters))
        self.starts = np.r_[0, self.ends[:-1]]
        self.order = np.empty(len(text), np.int32)

    def _grouped(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Positions by letter, keeping their order; letters, turns within a letter and counts."""
        letter = self.text[at]
        by_letter = np.argsort(letter, kind="stable")
        counts = np.bincount(letter, minlength=self.letters)
        letter = letter[by_letter]
        return at[by_letter], letter, np.arange(len(at)) - (np.cumsum(counts) - counts)[letter], counts

    def _before(self, at: np.ndarray, of_s: bool) -> np.ndarray:
        at = at[at > 0] - 1
        return at[self.is_s[at] == of_s]

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Order all suffixes from the LMS suffixes in ``lms``, sorted as far as known."""
        seeds, _, _, counts = self._grouped(lms)
        seed_ends = np.cumsum(counts)
        heads = self.starts.copy()

        def append(at: np.ndarray) -> None:
            at, letter, turn, n = self._grouped(self._before(at, False))
            self.order[heads[letter] + turn] = at
            heads[:] += n

        for c in range(self.letters):
            done = self.starts[c]
            while done < heads[c]:  # suffixes that start with a run of this letter join their own bucket
                at, done = self.order[done : heads[c]], heads[c]
                append(at)
            if counts[c]:
                append(seeds[seed_ends[c] - counts[c] : seed_ends[c]])

        tails = self.ends.copy()

        def prepend(at: np.ndarray) -> None:
            at, letter, turn, n = self._grouped(self._before(at, True))
            self.order[tails[letter] - 1 - turn] = at
            tails[:] -= n

        last = len(self.text) - 1  # nothing follows the last suffix to induce it from
        tails[self.text[last]] -= 1
        self.order[tails[self.text[last]]] = last
        for c in range(self.letters - 1, -1, -1):
            done = self.ends[c]
            while done > tails[c]:
                at, done = self.order[tails[c] : done][::-1], tails[c]
                prepend(at)
            prepend(self.order[self.starts[c] : heads[c]][::-1])
        return self.order


def _same_as_previous(text: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each substring (start, size) equals the one before it in the list."""
    same = np.r_[False, size[1:] == size[:-1]]
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        differs = text[at[open_] + k] != text[at[open_ - 1] + k]
        same[open_[differs]] = False
        k += 1
        open_ = open_[~differs & (size[open_] > k)]
    return same


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of at least their first ``depth`` letters.

    ``text`` ends with a letter that is smaller than all others.
    """
    is_s = _smaller_than_next(text)
    lms = np.flatnonzero(is_s & ~np.r_[True, is_s[:-1]]).astype(np.int32)
    buckets = _Buckets(text, is_s)
    if len(lms) < 2:
        return buckets.induce(lms)
    number = np.full(len(text), -1, np.int32)
    number[lms] = np.arange(len(lms))
    found = number[buckets.induce(lms)]
    found = found[found >= 0]
    size = np.r_[np.diff(lms) + 1, 1]
    names = np.empty(len(lms), np.int64)
    names[found] = np.cumsum(~_same_as_previous(text, lms[found], size[found]))
    step = 1
    while step <= depth and names.max() < len(names):
        pairs = names << 32 | np.r_[names[step:], np.zeros(min(step, len(names)), np.int64)][: len(names)]
        found = np.argsort(pairs, kind="stable")
        names[found] = np.cumsum(np.r_[True, np.diff(pairs[found]) != 0])
        step *= 2
    return buckets.induce(lms[np.argsort(names, kind="stable")])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Per text position, letters in common with the suffix before it in ``order``, up to ``most``.

    Prefixes end where a string of ``joined`` ends.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    common = np.zeros(len(text), np.int16)
    padded = np.r_[text, np.zeros(most, text.dtype)]
    at = np.flatnonzero(before >= 0)
    for k in range(most):
        letter = padded[at + k]
        at = at[(letter == padded[before[at] + k]) & (letter > 1)]
        if not len(at):
            break
        common[at] = k + 1
    return common
