"""Byte-pair encoding (BPE) by dynamic programming over byte prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, i.e. encoding the pair's bytes
in isolation yields the same two tokens. Each prefix therefore has exactly one valid last token: the one that ends there
and is compatible with the last token of the preceding prefix. A table of these tokens represents the encodings of all
prefixes, and can be updated incrementally when bytes are appended or the suffix changes.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

_REMEMBERED = 2**18
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class _BoundedCache(dict):
    """Memoise ``compute`` by argument, clearing the whole cache when it reaches its size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PrefixTable:
    """Track the last token of every prefix of a mutable text. ``ranks`` must contain all single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._token_starts = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._merges, self._endings, self._fits = (
            _BoundedCache(self._merges_of),
            _BoundedCache(self._endings_of),
            _BoundedCache(self._fit),
        )
        self.text = b""
        self._last_tokens = [b""]
        self._stems = [b""]

    def _merges_of(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history: for each step, the next merge's rank and the current first and last parts."""
        parts = [_SINGLE_BYTES[byte] for byte in token]
        steps = []
        while True:
            pair_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(pair_ranks, default=math.inf)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == math.inf:
                return steps
            merge_index = pair_ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)

    def _endings_of(self, tail: bytes) -> tuple[bytes, list[bytes]]:
        """Return the longest suffix of ``tail`` that is a token prefix, and all suffixes merges can produce, longest first."""
        suffixes = [
            tail[start:]
            for start in range(len(tail))
            if tail[start:] in self._token_starts
        ]
        return suffixes[0], [
            suffix
            for suffix in suffixes
            if suffix in self._ranks and self._merges[suffix][-1][1] == suffix
        ]

    def _fit(self, pair: tuple[bytes, bytes]) -> bool:
        """Check whether two adjacent tokens are compatible, i.e. no merge crosses the boundary between them.

        Replays both tokens' merges in rank order, leftmost first on ties.
        """
        if not pair[0]:
            return True
        left_merges = iter(self._merges[pair[0]])
        right_merges = iter(self._merges[pair[1]])
        (left_rank, _, left), (right_rank, right, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_rank = self._ranks.get(left + right, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, right, _ = next(right_merges)
            elif left_rank < math.inf:
                left_rank, _, left = next(left_merges)
            else:
                return True

    def append(self, data: bytes) -> None:
        """Append bytes to the text. Existing entries are unchanged."""
        last_tokens = self._last_tokens
        partial_matches = self._stems
        suffix_cache = self._endings
        compatibility_cache = self._fits
        for byte in data:
            partial_match, candidates = suffix_cache[
                partial_matches[-1] + _SINGLE_BYTES[byte]
            ]
            for token in candidates:
                # One candidate is always valid, so the last one needs no compatibility check.
                if (
                    token is candidates[-1]
                    or compatibility_cache[last_tokens[-len(token)], token]
                ):
                    break
            last_tokens.append(token)
            partial_matches.append(partial_match)
        self.text += data

    def rewrite(self, text: bytes) -> None:
        """Replace the current text with ``text``, reusing the entries for their longest common prefix."""
        min_length = min(len(self.text), len(text))
        diff_bits = int.from_bytes(self.text[:min_length]) ^ int.from_bytes(
            text[:min_length]
        )
        prefix_length = min_length - (diff_bits.bit_length() + 7) // 8
        self.text = text[:prefix_length]
        del self._last_tokens[prefix_length + 1 :], self._stems[prefix_length + 1 :]
        self.append(text[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token ids of the full text by backtracking from its last token."""
        ids, end = [], len(self.text)
        while end:
            token = self._last_tokens[end]
            ids.append(self._ranks[token])
            end -= len(token)
        return ids[::-1]
