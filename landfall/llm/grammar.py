"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

Frequent adjacent pairs are repeatedly replaced by new symbols. The original algorithm replaces one pair per step. Here
each pass replaces all frequent pairs at once. As in the original, the more frequent pair takes priority on overlap.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import lengths_to_offsets, mix_bits

# A rule is stored as three integers and saves one per use, so it only reduces the size from four uses on.
MIN_PAIR_FREQUENCY = 4
# Compression stops after a pass that removes less than this fraction of the symbols.
MIN_GAIN = 0.02
# The number of symbols between seek index entries, each of which stores an offset into the uncompressed ids.
SEEK_INDEX_INTERVAL = 1024


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence.

    Symbols below `first_rule` are token ids. Symbol ``first_rule + n`` represents the pair `lefts[n]`, `rights[n]`
    and expands to `lengths[n]` ids. `marks` is the seek index: `marks[n]` is the number of ids before symbol
    ``n * SEEK_INDEX_INTERVAL``."""

    first_rule: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``. Only symbols that overlap the range are expanded."""
        symbol_lengths = np.append(np.ones(self.first_rule, np.int64), self.lengths)
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, stop)
        symbols = self.symbols[first * SEEK_INDEX_INTERVAL : last * SEEK_INDEX_INTERVAL]
        positions = lengths_to_offsets(symbol_lengths[symbols])[:-1] + (
            int(self.marks[first]) - start
        )
        ids = np.empty(stop - start, np.uint32)
        while len(symbols):
            in_range = (positions < len(ids)) & (
                positions + symbol_lengths[symbols] > 0
            )
            is_terminal = symbols < self.first_rule
            terminals = np.flatnonzero(in_range & is_terminal)
            nonterminals = np.flatnonzero(in_range & ~is_terminal)
            ids[positions[terminals]] = symbols[terminals]
            rules = symbols[nonterminals] - self.first_rule
            positions = positions[nonterminals]
            lefts = self.lefts[rules]
            symbols = np.append(lefts, self.rights[rules])
            positions = np.append(positions, positions + symbol_lengths[lefts])
        return ids


def _pair_ranks(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequency rank of the pair at each position, and the pairs indexed by rank.

    Frequent pairs are ranked from 1 in ascending order of frequency; all others get 0. Ranks are looked up in a hash
    table without probing, so a pair evicted by a collision is deferred to the next pass.
    """
    distinct, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    # Break ties by hash. In a phrase with strictly increasing ranks, only one pair could be replaced per pass.
    order = np.lexsort(
        [mix_bits(distinct[frequent].astype(np.uint64)), counts[frequent]]
    )
    pairs_by_rank = np.pad(distinct[frequent[order]], (1, 0))
    key_bits = 8 * pairs.itemsize
    table_bits = len(pairs_by_rank).bit_length() + 3

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return values * (0x9E3779B97F4A7C15 >> 64 - key_bits) >> key_bits - table_bits

    table = np.zeros(2**table_bits, np.int32)
    np.maximum.at(
        table,
        hash_to_slot(pairs_by_rank),
        np.arange(len(pairs_by_rank), dtype=np.int32),
    )
    ranks = table.take(hash_to_slot(pairs))
    return ranks * (pairs_by_rank.take(ranks) == pairs), pairs_by_rank


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return positions whose pair outranks both overlapping pairs. In a run of one symbol, select every other pair."""
    repeats = np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] > 0)) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats - 1, 0)
    )
    padded = np.pad(ranks, 1)
    padded[repeats[(repeats - run_starts) % 2 == 1] + 1] = 0
    return np.flatnonzero((padded[1:-1] > padded[:-2]) & (padded[1:-1] > padded[2:]))


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar that expands to `ids`, which must not be empty."""
    # Remap the ids to a dense range during compression, so that a pair nearly always fits in 32 bits.
    is_present = np.bincount(ids) > 0
    symbols = (np.cumsum(is_present, dtype=np.uint32) - 1).take(ids)
    symbol_lengths = np.ones(is_present.sum(), np.int64)
    rules, gain = np.empty((2, 0), np.int64), 1.0
    while gain >= MIN_GAIN and len(symbols) >= 2 * MIN_PAIR_FREQUENCY:
        vocab_size = len(symbol_lengths)
        pairs = (
            symbols[:-1]
            * (np.uint32(vocab_size) if vocab_size <= 2**16 else np.uint64(vocab_size))
            + symbols[1:]
        )
        ranks, pairs_by_rank = _pair_ranks(pairs)
        positions = _select_non_overlapping_pairs(ranks)
        is_frequent = (
            np.bincount(ranks[positions], minlength=len(pairs_by_rank))
            >= MIN_PAIR_FREQUENCY
        )
        positions = positions[is_frequent.take(ranks[positions])]
        symbols[positions] = (vocab_size + np.cumsum(is_frequent) - 1).take(
            ranks[positions]
        )
        gain = len(positions) / len(symbols)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        new_rules = np.array(
            np.divmod(pairs_by_rank[is_frequent], vocab_size), np.int64
        )
        rules = np.hstack([rules, new_rules])
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[new_rules].sum(axis=0)
        )
    seek_index = lengths_to_offsets(symbol_lengths.take(symbols))[
        :-1:SEEK_INDEX_INTERVAL
    ]
    symbol_ids = np.append(
        np.flatnonzero(is_present), len(is_present) + np.arange(rules.shape[1])
    ).astype(np.uint32)
    return Grammar(
        len(is_present),
        *symbol_ids[rules],
        symbol_lengths[is_present.sum() :],
        symbol_ids.take(symbols),
        seek_index
    )
