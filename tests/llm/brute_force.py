"""Brute-force reference implementations of the exact operators, over a dictionary of texts keyed by ID."""

from collections import Counter
from itertools import combinations

import regex
import xxhash

Corpus = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return regex.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def _coverage_mask(size: int, starts: list[int], width: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + width] = [True] * width
    return mask


def without_repeated_bytes(corpus: Corpus, length: int) -> dict[int, tuple]:
    """Return each document's byte count, removed byte count, removed span count and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    counts = Counter(
        window for text in encoded.values() for window in sliding_windows(text, length)
    )
    result = {}
    for doc_id, text in encoded.items():
        mask = _coverage_mask(
            len(text),
            [i for i, w in enumerate(sliding_windows(text, length)) if counts[w] > 1],
            length,
        )
        num_spans = sum(
            current and not previous for previous, current in zip([False, *mask], mask)
        )
        result[doc_id] = (
            len(text),
            sum(mask),
            num_spans,
            bytes(byte for byte, removed in zip(text, mask) if not removed),
        )
    return result


def without_repeated_words(corpus: Corpus, length: int) -> dict[int, tuple]:
    """Return each document's word count, removed word count and remaining text."""
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        words = tuple(split_words(corpus[doc_id]))
        windows = sliding_windows(words, length)
        mask = _coverage_mask(
            len(words),
            [i for i, window in enumerate(windows) if window in seen],
            length,
        )
        seen.update(windows)
        result[doc_id] = (
            len(words),
            sum(mask),
            " ".join(word for word, removed in zip(words, mask) if not removed),
        )
    return result


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def hamming_components(hashes: dict[int, int], radius: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= radius
    ]
    return components(hashes, edges)


def compute_quality_statistics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, and whether a fixed rule fails."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 3))
    num_repeated = sum(
        _coverage_mask(
            len(words),
            [i for i, w in enumerate(sliding_windows(words, 3)) if counts[w] > 1],
            3,
        )
    )
    num_symbols = len(regex.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def find_contaminated_pairs(
    corpus: Corpus, items: Corpus, shingle_size: int = 5, threshold: float = 0.8
) -> set[tuple]:
    """Return (doc_id, item_id, containment) for each pair whose shingle containment is at least ``threshold``."""

    def tokenize(text: str | None) -> tuple:
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    item_shingles = {
        key: set(sliding_windows(w, min(shingle_size, len(w))))
        for key, text in items.items()
        if (w := tokenize(text))
    }
    shingle_sizes = {
        len(shingle) for shingles in item_shingles.values() for shingle in shingles
    }
    pairs = set()
    for doc_id, text in corpus.items():
        doc_shingles = {
            shingle
            for size in shingle_sizes
            for shingle in sliding_windows(tokenize(text), size)
        }
        scores = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles.items()
        }
        pairs |= {
            (doc_id, item_id, containment)
            for item_id, containment in scores.items()
            if containment >= threshold
        }
    return pairs
