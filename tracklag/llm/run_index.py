"""Run-length Burrows-Wheeler transform (BWT) index over one shard of byte strings.

Implements the r-index of Gagie, Navarro and Prezza (2018), which stores only the runs of equal
symbols in the BWT and the suffix array samples at both ends of each run. More repetitive input
produces fewer runs.
"""

import numpy as np

from tracklag.llm.arrays import uint64_windows, lengths_to_offsets

_BITS = 21  # Two ranks and a position are packed into one 64-bit sort key.
MAX_SYMBOLS = (1 << _BITS) - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Symbols must be in the range 1 to 511."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    positions = np.arange(size)
    keys = _pack_pairs(_pack_pairs(symbols.astype(np.int64), 1, 9), 2, 18)
    prefix_length = 4
    ranks = np.empty(size, np.int64)
    sorted_ranks = np.ones(size, np.int64)
    while True:
        keys <<= _BITS
        keys |= positions
        keys.sort()
        order = keys & MAX_SYMBOLS
        keys >>= _BITS
        sorted_ranks[1:] = keys[1:] != keys[:-1]
        if np.cumsum(sorted_ranks, out=sorted_ranks)[-1] == size:
            return order
        ranks[order] = sorted_ranks
        keys = _pack_pairs(ranks, prefix_length, _BITS)
        prefix_length = 2 * prefix_length


def _pack_pairs(values: np.ndarray, distance: int, bits: int) -> np.ndarray:
    pairs = values << bits
    pairs[:-distance] |= values[distance:]
    return pairs


class RunLengthIndex:
    """Index of the strings in `data` delimited by `offsets`, each terminated with a separator.

    A row is a suffix's rank in sorted order. A string may represent multiple `copies`; their rows
    are adjacent, so they only lengthen runs. Apart from one bit per row and the text, which is used
    to compute match lengths at sampled positions, every array has one entry per run or per string.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        self._offsets = offsets
        self._separators = offsets[1:] + np.arange(len(copies))
        self._text = np.insert(data, offsets[1:], 0)
        symbols = self._text.astype(np.int16) + 2
        symbols[self._separators] = 1

        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        rows = lengths_to_offsets(np.repeat(copies, np.diff(offsets) + 1)[suffixes])
        bounds = np.flatnonzero(np.diff(bwt, prepend=0, append=0))
        self.run_symbols = bwt[bounds[:-1]]
        self.run_starts = rows[bounds[:-1]]
        self.run_lengths = np.diff(rows[bounds])
        self.first_samples = suffixes[bounds[:-1]]
        self.last_samples = suffixes[bounds[1:] - 1]
        self._separator_rows = rows[np.argsort(suffixes[: len(copies)])]

        is_run_start = np.zeros((rows[-1] // 64 + 1) * 64, bool)
        is_run_start[self.run_starts] = True
        self._start_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits))

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte position.

        All strings are traversed together, from last byte to first. A suffix's longest common
        prefix (LCP) is with the row above or below it. Within a run, that neighbour is preceded by
        the same byte, so the LCP grows by one. At a run boundary the match cannot be extended, so
        the LCP comes from the boundary sample of the next run of that byte.
        """
        run_ends = self.run_starts + self.run_lengths - 1
        runs = np.column_stack([self.run_starts, run_ends, *self._run_steps()]).astype(
            np.int32
        )
        lengths = np.diff(self._offsets)
        length_order = np.argsort(-lengths)
        active_counts = len(length_order) - np.cumsum(np.bincount(lengths))

        statistics = np.zeros(self._offsets[-1], np.int32)
        rows = self._separator_rows[length_order]
        positions = self._offsets[length_order + 1]
        lcp_above = lcp_below = np.zeros(len(length_order), np.int64)
        for n in active_counts[:-1].tolist():
            rows, positions = rows[:n], positions[:n] - 1
            first, last, shift, first_lcp, last_lcp = runs.take(
                self._runs_of(rows), axis=0
            ).T
            lcp_above = np.where(rows == first, first_lcp, lcp_above[:n] + 1)
            lcp_below = np.where(rows == last, last_lcp, lcp_below[:n] + 1)
            statistics[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + shift
        return statistics

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's run index using a rank query on the run-start bit vector."""
        word_indices = rows >> 6
        prefix_bits = self._start_bits.take(word_indices) << (~rows & 63).view(
            np.uint64
        )
        return self._runs_before.take(word_indices) + np.bitwise_count(prefix_bits) - 1

    def _run_steps(self) -> np.ndarray:
        """Return each run's LF-mapping row shift and the LCP lengths at its mapped boundaries."""
        order = np.argsort(self.run_symbols, kind="stable")
        shifts, lcp_above, lcp_below = steps = np.zeros((3, len(order)), np.int64)
        shifts[order] = (
            lengths_to_offsets(self.run_lengths[order])[:-1] - self.run_starts[order]
        )
        prev_runs, next_runs = order[:-1], order[1:]
        size = len(self._text)
        lcp_above[next_runs] = lcp_below[prev_runs] = self._common_lengths(
            (self.last_samples[prev_runs] - 1) % size,
            (self.first_samples[next_runs] - 1) % size,
        )
        return steps

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of positions, up to the end of either string."""
        ends = np.repeat(self._separators, np.diff(self._offsets) + 1)
        max_lengths = np.minimum(ends[left] - left, ends[right] - right)
        words = uint64_windows(self._text)
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while active.size:
            diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
            lengths[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
            offset += 8
            active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
        return np.minimum(lengths, max_lengths)
