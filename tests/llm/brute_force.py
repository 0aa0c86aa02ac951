"""Brute-force reference implementations of near-duplicate and repeated-substring detection."""

import re
from collections import Counter
from itertools import combinations

from tests.by_hand import find_components


def brute_force_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Cluster documents by pairwise Jaccard similarity.

    Return each row's ID, distinct shingle count, component ID and whether it is retained.
    """

    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {tuple(words[pos : pos + shingle_size]) for pos in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= threshold_pct * (len(a) + len(b) - n_shared)
    ]
    result = []
    for component in find_components(range(len(rows)), edges):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        result += [
            (rows[i][0], len(shingle_sets[i]), component_id, rows[i][0] == component_id)
            for i in component
        ]
    return result


def brute_force_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, repeated byte spans and the bytes left after removing those spans."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(t[pos : pos + min_length])
        for t in texts
        for pos in range(len(t) - min_length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if hash_counts[hash(text[pos : pos + min_length])] > 1:
                repeat_mask[pos : pos + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    b for b, is_repeated in zip(text, repeat_mask) if not is_repeated
                ),
            )
        )
    return result
