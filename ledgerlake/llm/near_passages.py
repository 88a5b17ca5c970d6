"""Passages that a text repeats with words changed, added or left out.

Items are cut into stretches of some twenty words. A stretch is found where most of its words stand within
a small distance of their place. If it may lack m words, then one of any m + 1 of its words must be there,
so the search starts from the m + 1 rarest and misses nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words of a stretch; it has up to twice as many if the item can't be cut evenly.
STRETCH = 20
#: Percent of a stretch's words that must be found.
NEAR_PERCENT = 80
#: Words by which they may be out of place.
DISTANCE = 8
#: Possible places compared at a time, which bounds memory.
PLACES_AT_ONCE = 20_000


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)


@dataclass
class Passages:
    """Items to search for, as stretches of words, and the words that a search starts from."""

    vocabulary: np.ndarray  # sorted
    item_lengths: np.ndarray
    item: np.ndarray  # per stretch, as are the next three
    first: np.ndarray
    length: np.ndarray
    needed: np.ndarray
    terms: np.ndarray  # numbers in the vocabulary, of all stretches in turn
    rare_from: np.ndarray  # per word of the vocabulary, where its entries in the next two start
    rare_stretch: np.ndarray
    rare_place: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray]) -> Passages:
        """Prepare items, each an array of word hashes."""
        lengths = np.array([len(words) for words in items], dtype=np.int64)
        vocabulary, terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]), return_inverse=True)
        parts = np.maximum(1, lengths // STRETCH)
        item = np.repeat(np.arange(len(items)), parts)
        number = _ranges(np.zeros(len(items), np.int64), parts)
        start, end = (lengths[item] * k // parts[item] for k in (number, number + 1))
        length = end - start
        needed = -(-length * NEAR_PERCENT // 100)
        # How rare a word is among the items stands for how rare it is in texts; this only matters for speed.
        stretch = np.repeat(np.arange(len(item)), length)
        first = np.cumsum(length) - length
        order = np.lexsort((np.bincount(terms, minlength=len(vocabulary))[terms], stretch))
        rare = order[_ranges(first, length - needed + 1)]
        rare = rare[np.argsort(terms[rare], kind="stable")]
        return cls(vocabulary, lengths, item, first, length, needed, terms,
                   np.searchsorted(terms[rare], np.arange(len(vocabulary) + 1)), stretch[rare], rare - first[stretch[rare]])

    def find(self, words: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> dict[tuple[int, int], float]:
        """Share of an item's words found near their place, by row and item, for items with a stretch in that row.

        Row ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``; ``known`` marks those of the vocabulary.
        """
        at = np.flatnonzero(known)
        if not len(at):
            return {}
        term = np.searchsorted(self.vocabulary, words[at])
        row = np.searchsorted(bounds, at, side="right") - 1
        margin = int(self.length.max()) + DISTANCE + 1
        position = at + (row + 1) * margin  # rows are so far apart that no stretch reaches into the next
        span = len(words) + (len(bounds) + 1) * margin
        postings = np.sort(term * span + position)

        entries = self.rare_from[term + 1] - self.rare_from[term]
        entry = _ranges(self.rare_from[term], entries)
        places = self.rare_stretch[entry] * span + np.repeat(position, entries) - self.rare_place[entry] + margin
        places, chosen = np.unique(places, return_index=True)
        rows, stretches = np.repeat(row, entries)[chosen], self.rare_stretch[entry[chosen]]
        starts = places - stretches * span - margin
        best = {}
        for k in range(0, len(places), PLACES_AT_ONCE):
            own, start = stretches[k:k + PLACES_AT_ONCE], starts[k:k + PLACES_AT_ONCE]
            length = self.length[own]
            lowest = (self.terms[_ranges(self.first[own], length)] * span
                      + _ranges(start, length) - DISTANCE)
            following = np.searchsorted(postings, lowest)
            there = (following < len(postings)) & (postings[np.minimum(following, len(postings) - 1)] <= lowest + 2 * DISTANCE)
            count = np.add.reduceat(there.astype(np.int64), np.cumsum(length) - length)
            for i in np.flatnonzero(count >= self.needed[own]):
                key = int(rows[k + i]), int(own[i])
                best[key] = max(best.get(key, 0), int(count[i]))
        shares = {}
        for (in_row, stretch), n in best.items():
            key = in_row, int(self.item[stretch])
            shares[key] = shares.get(key, 0) + n / int(self.item_lengths[key[1]])
        return shares
