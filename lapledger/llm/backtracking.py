"""Byte-pair encoding (BPE) of a single word without replaying its merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is itself a valid encoding
(Berglund and van der Merwe, 2023). The encoder greedily picks the longest token compatible with the
previous one and backtracks when there is none. Only one valid sequence ends at each position, so no
position is entered twice and the running time is linear in the word length.
"""

from collections.abc import Sequence

import ahocorasick

NUM_BYTE_TOKENS = 256
# The pair cache is cleared when it reaches this size.
MAX_CACHED_PAIRS = 600_000


class PairValidityCache(dict):
    """Lazily populated cache of whether two tokens can be adjacent, keyed by ``left * stride + right``."""

    def __init__(self, merges: Sequence[Sequence[int]]):
        self._parts = [None] * NUM_BYTE_TOKENS + list(merges)
        self.stride = len(self._parts)
        self._merged = {
            left * self.stride + right: token
            for token, (left, right) in enumerate(merges, NUM_BYTE_TOKENS)
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        is_valid = self[pair_key] = self.stay_apart(
            *divmod(pair_key, self.stride), self.stride
        )
        return is_valid

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge below ``rank_limit`` crosses the token boundary, undoing the latest merge each step."""
        while self._merged.get(left * self.stride + right, rank_limit) >= rank_limit:
            if left < NUM_BYTE_TOKENS and right < NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the one across the boundary takes precedence.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class BacktrackingEncoder:
    """BPE encoder whose token IDs are the 256 bytes, then one per entry in ``merges`` (pairs of earlier IDs).

    Words and tokens are represented as strings with one character per byte.
    """

    def __init__(self, merges: Sequence[Sequence[int]]):
        self._pairs = PairValidityCache(merges)
        vocab = [chr(byte) for byte in range(NUM_BYTE_TOKENS)]
        reachable = [True] * NUM_BYTE_TOKENS
        for token, (left, right) in enumerate(merges, NUM_BYTE_TOKENS):
            vocab.append(vocab[left] + vocab[right])
            # A token is unreachable if an earlier merge always takes precedence over its own.
            reachable.append(
                reachable[left]
                and reachable[right]
                and self._pairs.stay_apart(left, right, token)
            )
        token_to_id = {
            text: token for token, text in enumerate(vocab) if reachable[token]
        }

        def find_longest_prefix(text: str) -> int | None:
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            return next(
                (token_to_id[prefix] for prefix in prefixes if prefix in token_to_id),
                None,
            )

        self._sizes = list(map(len, vocab))
        self._shorter = list(map(find_longest_prefix, vocab))
        self._matcher = ahocorasick.Automaton()
        for text, token in token_to_id.items():
            self._matcher.add_word(text, (token, len(text) - 1))
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode ``word`` as token IDs, equivalent to applying all merges in order."""
        sizes = self._sizes
        prefix_tokens = self._shorter
        pair_validity = self._pairs
        stride = self._pairs.stride
        longest_matches = [None] * (len(word) + 1)
        for end_index, (token, end_offset) in self._matcher.iter(word):
            longest_matches[end_index - end_offset] = token

        tokens = []
        position = 0
        candidate = longest_matches[0]
        word_length = len(word)
        while position < word_length:
            if candidate is None:
                position -= sizes[tokens[-1]]
                candidate = prefix_tokens[tokens.pop()]
            elif tokens and not pair_validity[tokens[-1] * stride + candidate]:
                candidate = prefix_tokens[candidate]
            else:
                tokens.append(candidate)
                position += sizes[candidate]
                candidate = longest_matches[position]
        return tokens
