"""A BPE vocabulary compiled into a deterministic finite-state transducer that counts tokens.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund, Martens and van der Merwe, 2024). The encoding of each prefix is therefore
the encoding of a shorter prefix plus one piece, and a finite amount of context determines which.
That context is the state. A transition consumes one character and emits the change in token count,
which is negative when the character causes earlier tokens to merge.
"""

import math
from collections import defaultdict

import numpy as np

from tracklag.llm.arrays import IntHashTable
from tracklag.llm.pieces import SPACE_MARK, Vocabulary

START_STATE = 0
# Sentinel one past the last Unicode code point. It emits zero and resets to the start state.
END_OF_TEXT = 0x110000

_CHARACTER_BITS = 21
_UNKNOWN = -1


class CountingTransducer:
    """A lazily compiled token-counting transducer for one vocabulary.

    There are far more possible states than any corpus visits. As in a regex engine's lazy DFA,
    each transition is therefore compiled on first use and cached in a lookup table.

    A state holds the last piece of the text so far and the partial matches of longer pieces. These
    are grouped by matched `prefix`, each group with a `mask` of candidate pieces and a `base_count`,
    the number of tokens before the prefix relative to the current count. Pieces are indexed in
    sorted order, so the bitmask covers the contiguous range of pieces that start with `prefix`.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._rules = _AdjacencyRules(vocabulary)
        self.forget()

    def __len__(self) -> int:
        """Return the number of compiled transitions."""
        return len(self._transitions)

    def forget(self) -> None:
        """Clear the transition cache. This invalidates all state ids except `START_STATE`."""
        self._states: list[tuple] = [("",)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions = IntHashTable([], np.empty(0, np.int64), _UNKNOWN)
        self._followers: dict[tuple[str, str], int] = {}

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its state. Return end states and token count deltas."""
        deltas = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = states << _CHARACTER_BITS | code_points
            transitions = self._transitions.get(keys)
            if (cache_misses := np.flatnonzero(transitions == _UNKNOWN)).size:
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.array([self._compile(key) for key in new_keys.tolist()])
                self._transitions.add(new_keys, compiled)
                transitions[cache_misses] = compiled[inverse]
            states = transitions >> 16
            deltas += transitions.astype(np.int16)
        return states, deltas

    def _compile(self, key: int) -> int:
        """Compile a transition into a packed integer: the target state id, then a 16-bit delta."""
        source_id, code_point = divmod(key, 1 << _CHARACTER_BITS)
        if code_point == END_OF_TEXT:
            return START_STATE << 16
        target, delta = self._step(
            self._states[source_id], chr(code_point).replace(SPACE_MARK, " ")
        )
        target_id = self._numbers.setdefault(target, len(self._states))
        if target_id == len(self._states):
            self._states.append(target)
        return target_id << 16 | delta & 0xFFFF

    def _step(self, state: tuple, character: str) -> tuple[tuple, int]:
        ranges = self._rules.ranges
        if character not in ranges:
            return self._states[START_STATE], len(character.encode())
        last_piece, *partial_matches = state
        if (last_piece, character) not in self._followers:
            self._followers[last_piece, character] = self._rules.followers(
                last_piece, character
            )

        groups = [(character, self._followers[last_piece, character], 0)]
        for prefix, mask, base_count in partial_matches:
            if subrange := ranges.get(prefix + character):
                mask = mask >> (subrange.start - ranges[prefix].start) & (
                    (1 << len(subrange)) - 1
                )
                groups.append((prefix + character, mask, base_count))

        # The encoding of a text is unique, so exactly one group has a piece that ends here.
        for i, (prefix, mask, base_count) in enumerate(groups):
            if mask & 1 and prefix in self._rules.formed_at:
                last_piece, delta = prefix, base_count + 1
                groups[i] = prefix, mask - 1, base_count
        next_matches = [
            (prefix, mask, base_count - delta)
            for prefix, mask, base_count in groups
            if mask
        ]
        return (last_piece, *next_matches), delta


class _AdjacencyRules:
    """Rules for which pieces can be adjacent, derived from each piece's own merge sequence."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {
            piece: vocabulary.ranks.item(i) for piece, i in vocabulary.ids.items()
        }
        self._halves = {
            piece: parts for piece in self._ranks if (parts := self._last_merge(piece))
        }
        self.formed_at = {piece: -1 for piece in self._ranks if len(piece) == 1}
        self.formed_at |= {piece: self._ranks[piece] for piece in self._halves}

        self.ranges: dict[str, range] = {}
        for index, piece in enumerate(sorted(self.formed_at)):
            for prefix in (piece[: n + 1] for n in range(len(piece))):
                self.ranges[prefix] = range(
                    self.ranges.get(prefix, [index])[0], index + 1
                )

        # `_family` is a bitmask of each piece and all its descendants through merges on the right.
        self._family = {piece: self._bit(piece) for piece in self.formed_at}
        self._children = defaultdict(list)
        for piece in sorted(self._halves, key=len, reverse=True):
            left, right = self._halves[piece]
            if max(self.formed_at[left], self.formed_at[right]) > self.formed_at[piece]:
                raise ValueError(f"the piece {piece!r} ranks before its own parts")
            self._family[left] |= self._family[piece]
            self._children[left].append(piece)

        self._partners = defaultdict(list)
        for left, right in vocabulary.merges():
            if right in self.formed_at:
                self._partners[left, right[0]].append(right)

    def followers(self, piece: str, character: str) -> int:
        """Return a bitmask of the pieces that start with `character` and can follow `piece`.

        As merges build two adjacent pieces, progressively longer parts meet at their boundary. The
        pair is invalid if two such parts coexist and would merge across the boundary before either
        merges within its own piece.
        """
        allowed_mask = (1 << len(self.ranges[character])) - 1
        next_merge_rank = math.inf
        while piece:
            for right in self._partners.get((piece, character), ()):
                rank = self._ranks[piece + right]
                if max(rank, self.formed_at[right]) < next_merge_rank:
                    allowed_mask &= ~self._still_starting_with(
                        right, max(rank, self.formed_at[piece])
                    )
            piece, next_merge_rank = (
                self._halves.get(piece, ("", ""))[1],
                self.formed_at[piece],
            )
        return allowed_mask

    def _still_starting_with(self, part: str, rank: int) -> int:
        """Return a bitmask of the pieces whose first part stays `part` until at least `rank`."""
        later_children = (
            child
            for child in self._children.get(part, ())
            if self.formed_at[child] >= rank
        )
        return self._bit(part) + sum(self._family[child] for child in later_children)

    def _bit(self, piece: str) -> int:
        return 1 << (self.ranges[piece].start - self.ranges[piece[0]].start)

    def _last_merge(self, piece: str) -> tuple[str, ...]:
        """Return the last pair merged when encoding `piece`, or () if no merge produces it."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts) if len(parts) == 2 else ()
