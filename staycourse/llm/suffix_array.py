"""Vectorised suffix array construction with DC3, difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_SIZE = 2048


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Keys must be below ``2 ** key_bits``.

    If they fit, the indices are packed into the low bits of the keys to avoid an argsort.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _dense_ranks(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the 1-based dense ranks of the keys, their sort order and the maximum rank."""
    sorted_keys, order = _sort_with_indices(keys, key_bits)
    sorted_ranks = np.ones(len(keys), dtype=np.int64)
    sorted_ranks[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty_like(sorted_ranks)
    ranks[order] = sorted_ranks.cumsum(out=sorted_ranks)
    return ranks, order, int(sorted_ranks[-1])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of the lexicographically sorted suffixes of a sequence of positive integers."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 4, dtype=np.int64)
    text[:n] = symbols
    symbol_bits = int(text.max()).bit_length()
    rank_bits = (n + 3).bit_length()
    pairs = text[:-1] << symbol_bits | text[1:]
    pair_bits = 2 * symbol_bits
    if pair_bits + max(symbol_bits, rank_bits) > 63:
        pairs = _dense_ranks(pairs, pair_bits)[0]
        pair_bits = rank_bits

    # Sort the triples at positions 1 and 2 modulo 3. Padding at the end of the first class separates the two.
    mod1_positions = np.arange(1, n + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, n, 3)])
    triple_ranks, order, n_distinct = _dense_ranks(
        pairs[sample] << symbol_bits | text[sample + 2], pair_bits + symbol_bits
    )
    if n_distinct < len(sample):
        order = suffix_array(triple_ranks)
    order = order[1:] if n % 3 == 1 else order
    sorted_sample = sample[order]
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Advancing a mod-0 suffix and a sample suffix by one or two symbols puts both in the sample, where ranks break ties.
    one_symbol_keys = text[:n] << rank_bits | rank[1 : n + 1]
    two_symbol_keys = pairs[:n] << rank_bits | rank[2 : n + 2]
    mod0_keys, sorted_mod0 = _sort_with_indices(
        one_symbol_keys[::3], symbol_bits + rank_bits
    )
    sorted_mod0 *= 3
    is_mod1 = order < len(mod1_positions)
    mod0_slots = np.arange(len(sorted_mod0))
    mod0_slots += np.searchsorted(
        one_symbol_keys[sorted_sample.compress(is_mod1)], mod0_keys
    )
    mod0_slots += np.searchsorted(
        two_symbol_keys[sorted_sample.compress(~is_mod1)], two_symbol_keys[sorted_mod0]
    )

    merged = np.empty(n, dtype=np.int64)
    is_sample_slot = np.ones(n, dtype=bool)
    is_sample_slot[mod0_slots] = False
    merged[mod0_slots], merged[np.flatnonzero(is_sample_slot)] = (
        sorted_mod0,
        sorted_sample,
    )
    return merged


def equal_to_next(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return whether the ``length`` bytes at each start equal those at the next start. The last entry is False."""
    prefixes = sliding_window_view(data, length)
    is_equal = np.zeros(len(starts), dtype=bool)
    for offset in range(0, len(starts) - 1, _COMPARE_BATCH_SIZE):
        batch = (
            prefixes[starts[offset : offset + _COMPARE_BATCH_SIZE + 1]]
            .view(f"S{length}")
            .ravel()
        )
        is_equal[offset : offset + len(batch) - 1] = batch[1:] == batch[:-1]
    return is_equal
