"""FM-index of a text of words: counts and finds phrases without reading the text again."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class Bits:
    """A row of bits that tells how many ones stand before any place."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        self._before = np.append(0, ones[:-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> Bits:
        packed = np.zeros(8 * (len(bits) // 64 + 1), dtype=np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return cls(packed.view(np.uint64))

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[places >> 6] + np.bitwise_count(self.words[places >> 6] & below)


def _first_of_run(starts: np.ndarray) -> np.ndarray:
    """For each row, the last row up to it that starts a run."""
    return np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order; the last symbol must be one of those that occur once.

    Suffixes are ranked by their first symbols, as many as fit one 64-bit key.
    Then the known length doubles, and only suffixes that are still tied are
    sorted again.
    """
    n = len(symbols)
    bits = int(symbols.max() + 1).bit_length()
    known = 63 // bits
    padded = np.append(symbols, np.zeros(known, dtype=np.int64))
    key = np.zeros(n, dtype=np.int64)
    for shift in range(known):
        key = key << bits | padded[shift : shift + n]
    rank, tied = np.zeros(n, dtype=np.int64), np.arange(n)
    while len(tied):
        order = np.argsort(key)
        key, tied = key[order], tied[order]
        old = rank[tied]
        new_key = np.append(True, key[1:] != key[:-1])
        new_rank = np.append(True, old[1:] != old[:-1])
        rank[tied] = old + _first_of_run(new_key) - _first_of_run(new_rank)
        tied = tied[~(new_key & np.append(new_key[1:], True))]
        key = rank[tied] * n + rank[np.minimum(tied + known, n - 1)]
        known *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Index of a text of word numbers from 1, in which every document ends with a 0.

    The Burrows-Wheeler transform is kept in a wavelet tree whose levels are one
    row of bits each.  The text places of every ``SAMPLE_EVERY``-th word of a
    document are kept, the first one always, so that a walk back from any word
    ends inside its document.
    """

    def __init__(self, size: int, counts: np.ndarray, levels: list[Bits], sampled: Bits, places: np.ndarray) -> None:
        self.size, self.counts, self.levels, self.sampled, self.places = size, counts, levels, sampled, places
        self._starts = np.cumsum(counts, dtype=np.int64) - counts
        end = np.array([size])
        self._zeros = [size - int(bits.ones_before(end)[0]) for bits in levels]

    @classmethod
    def of(cls, text: np.ndarray) -> FMIndex:
        ends = np.flatnonzero(text == 0)
        symbols = text + (len(ends) - 1)
        symbols[ends] = np.arange(len(ends))  # every end differs, so no suffix is compared beyond its document
        order = suffix_order(symbols)
        starts = np.append(0, ends[:-1] + 1)
        offsets = np.arange(len(text)) - np.repeat(starts, ends + 1 - starts)
        sampled = offsets[order] % SAMPLE_EVERY == 0
        column, levels = text[order - 1].astype(np.int32), []
        for level in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> level & 1).astype(bool)
            levels.append(Bits.of(ones))
            column = np.concatenate([column[~ones], column[ones]])
        return cls(len(text), np.bincount(text), levels, Bits.of(sampled), order[sampled])

    def _down(self, level: int, one: np.ndarray, places: np.ndarray) -> np.ndarray:
        ones = self.levels[level].ones_before(places)
        return np.where(one, self._zeros[level] + ones, places - ones)

    def _before(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The sorted place that each word takes when those before each of its ``places`` (rows) come first."""
        within = np.vstack([np.zeros_like(words), places])
        for level in range(len(self.levels)):
            within = self._down(level, words >> (len(self.levels) - 1 - level) & 1, within)
        return self._starts[words] + within[1:] - within[0]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Half-open ranges of suffixes that begin with each phrase, found from its last word backwards.

        Each row of ``phrases`` is one phrase, filled up at the left with -1; a 0 is a
        word that the text lacks.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.where((phrases == 0).any(axis=1), 0, self.size)
        for column in reversed(range(phrases.shape[1])):
            rows = np.flatnonzero((low < high) & (phrases[:, column] > 0))
            low[rows], high[rows] = self._before(phrases[rows, column], np.vstack([low[rows], high[rows]]))
        return low, high

    def text_places(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes start in the text: step back word by word up to one whose place was kept."""
        found = np.empty(len(suffixes), dtype=np.int64)
        waiting, at, steps = np.arange(len(suffixes)), suffixes, 0
        while len(waiting):
            kept = self.sampled.at(at)
            found[waiting[kept]] = self.places[self.sampled.ones_before(at[kept])] + steps
            waiting, at = waiting[~kept], self._one_back(at[~kept])
            steps += 1
        return found

    def _one_back(self, suffixes: np.ndarray) -> np.ndarray:
        words, within = np.zeros_like(suffixes), np.vstack([np.zeros_like(suffixes), suffixes])
        for level, bits in enumerate(self.levels):
            one = bits.at(within[1])
            words, within = words << 1 | one, self._down(level, one, within)
        return self._starts[words] + within[1] - within[0]

    def to_columns(self) -> dict[str, bytes | int]:
        return {
            "size": self.size,
            "counts": self.counts.astype(np.int32).tobytes(),
            "levels": b"".join(bits.words.tobytes() for bits in self.levels),
            "sampled": self.sampled.words.tobytes(),
            "places": self.places.astype(np.int32).tobytes(),
        }

    @classmethod
    def from_columns(cls, size: int, counts: bytes, levels: bytes, sampled: bytes, places: bytes) -> FMIndex:
        rows = np.frombuffer(levels, dtype=np.uint64).reshape(-1, size // 64 + 1)
        return cls(
            size, np.frombuffer(counts, dtype=np.int32), [Bits(row) for row in rows],
            Bits(np.frombuffer(sampled, dtype=np.uint64)), np.frombuffer(places, dtype=np.int32),
        )
