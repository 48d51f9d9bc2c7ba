"""A suffix array over the words of one shard of texts, built and searched inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Ends a text, and stands for any word that cannot match. No match runs across it.
SEPARATOR = 0


class Matches(NamedTuple):
    """The query suffixes whose first ``length`` words occur, each in the slots ``low`` to ``high`` of the array.

    ``narrows`` tells whether some of those occurrences don't go on to match the next word.
    """

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    narrows: np.ndarray


def _distance_to_separator(words: np.ndarray) -> np.ndarray:
    """For each position in a sequence that ends with ``BREAK``, the number of words up to the next one."""
    breaks = np.flatnonzero(words == SEPARATOR)
    return np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(words))


class SuffixArray:
    """``starts`` lists the positions of a sequence of word numbers, in the order of the suffixes there."""

    def __init__(self, words: np.ndarray):
        """Sort by prefix doubling, each pass over just the suffixes still tied (Larsson and Sadakane, 2007)."""
        self.words = words
        self.starts = np.flatnonzero(words)
        remaining = _distance_to_separator(words)
        rank = np.zeros(len(words), np.int64)
        slots = np.arange(len(self.starts))
        keys = words[self.starts]
        depth = 1
        while len(slots):
            order = np.argsort(keys)
            starts = self.starts[slots][order]
            keys = keys[order]
            self.starts[slots] = starts
            opens = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[starts] = np.maximum.accumulate(slots * opens[:-1]) + 1
            tied = np.flatnonzero(
                ~(opens[:-1] & opens[1:]) & (remaining[starts] >= depth)
            )
            slots, starts = slots[tied], starts[tied]
            keys = rank[starts] * (len(words) + 1) + rank[starts + depth]
            depth *= 2

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary-search all suffixes of the query at once, a word further at each step, up to their longest match."""
        suffixes = np.flatnonzero(query)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.starts))
        length = 0
        while len(suffixes):
            wanted = query[suffixes + length]
            next_low = self._first_slot(wanted, length, low, high)
            next_high = np.where(
                wanted == SEPARATOR,
                next_low,
                self._first_slot(wanted + 1, length, next_low, high),
            )
            if length:
                yield Matches(
                    length, suffixes, low, high, next_high - next_low < high - low
                )
            found = next_low < next_high
            suffixes = suffixes[found]
            low = next_low[found]
            high = next_high[found]
            length += 1

    def _first_slot(
        self, wanted: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """In each range of slots, the first whose word at ``depth`` is at least the wanted one."""
        low, high = low.copy(), high.copy()
        open_ranges = np.flatnonzero(low < high)
        while len(open_ranges):
            middle = (low[open_ranges] + high[open_ranges]) // 2
            below = self.words[self.starts[middle] + depth] < wanted[open_ranges]
            low[open_ranges[below]] = middle[below] + 1
            high[open_ranges[~below]] = middle[~below]
            open_ranges = open_ranges[low[open_ranges] < high[open_ranges]]
        return low
