"""Count greedy WordPiece tokens in linear time without building the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), storing only the number
of tokens that each failure link pops instead of the token list.
"""

from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ledgerlake.llm.batches import iter_block_slices, map_texts, struct_array
from ledgerlake.llm.characters import code_points
from ledgerlake.llm.vocabularies import WordPieces
from ledgerlake.llm.words import TokenizedTexts

# Characters treated as standalone words.
SINGLE_CHAR_WORD_PATTERN = r"([[:punct:]\pP\p{Han}])"

# Trie roots for word-initial pieces and continuation pieces.
WORD_ROOT, PIECE_ROOT = 0, 1
NO_NODE = -1

# A worker needs roughly ten times this much memory and retains most of it for later tasks.
TEXT_BLOCK_BYTES = 1 << 22

# Below this many words, scalar trie traversal is faster than vectorised traversal.
MIN_WORDS_PER_STEP = 128


class LongestMatchAutomaton:
    """A vocabulary trie with failure links.

    When the next character has no transition, greedy matching emits ``pops[node]`` pieces from the
    characters consumed so far and moves to ``fail[node]``, which is ``NO_NODE`` if no piece matches.
    """

    def __init__(self, vocab: WordPieces):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(WORD_ROOT, piece) for piece in sorted(vocab.initial)
        }
        terminal_nodes |= {
            self._insert(PIECE_ROOT, piece) for piece in sorted(vocab.continuing)
        }
        self.fail = [NO_NODE] * len(self.children)
        self.pops = [0] * len(self.children)
        edges = ~np.arange(len(self.children))
        queue = deque([WORD_ROOT, PIECE_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                link = (
                    (PIECE_ROOT, 1)
                    if node in terminal_nodes
                    else self._detour(parent, character)
                )
                self.fail[node], self.pops[node] = link
                edges[node] = parent << 32 | ord(character)
                queue.append(node)
        self._edges, self._links = pd.Index(edges), np.array([self.fail, self.pops])

    def count_all(self, words: pa.Array) -> np.ndarray:
        """Compute ``count`` for each of ``words`` using a vectorised trie traversal."""
        (fail, pops), points = self._links, code_points(words)
        lengths = pc.utf8_length(words).to_numpy()
        ends = np.cumsum(lengths + 1, dtype=np.int64) - 1
        active = np.arange(len(words))
        positions = ends - lengths
        nodes = np.full(len(words), WORD_ROOT)
        totals = np.zeros(len(words), np.int64)
        while len(active) >= MIN_WORDS_PER_STEP:
            children = self._edges.get_indexer(nodes << 32 | points[positions])
            is_consumed = positions == ends[active]
            can_advance = (children != NO_NODE) & ~is_consumed
            totals[active] += pops[nodes] * ~can_advance
            nodes = np.where(can_advance, children, fail[nodes])
            totals[active[nodes == NO_NODE]] = 0
            remaining = np.flatnonzero(
                (nodes != NO_NODE) & ~(is_consumed & (nodes == PIECE_ROOT))
            )
            active = active[remaining]
            nodes = nodes[remaining]
            positions = (positions + can_advance)[remaining]
        totals[active] = list(map(self.count, words.take(active).to_pylist()))
        return totals

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or zero if greedy matching cannot tokenize it."""
        children = self.children
        fail = self.fail
        pops = self.pops
        node, total = WORD_ROOT, 0
        for character in word:
            while character not in children[node]:
                total, node = total + pops[node], fail[node]
                if node == NO_NODE:
                    return 0
            node = children[node][character]
        while node != PIECE_ROOT:
            total, node = total + pops[node], fail[node]
            if node == NO_NODE:
                return 0
        return total

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _detour(self, parent: int, character: str) -> tuple[int, int]:
        """Follow failure links from ``parent`` until a node has a transition on ``character``."""
        node = self.fail[parent]
        pop_count = self.pops[parent]
        while node != NO_NODE and character not in self.children[node]:
            node, pop_count = self.fail[node], pop_count + self.pops[node]
        return (
            (NO_NODE, 0)
            if node == NO_NODE
            else (self.children[node][character], pop_count)
        )


def count_tokens(text: Column | str, vocab: WordPieces) -> Column:
    """Return a struct with the ``n_words``, ``n_tokens`` and ``n_unknown`` of a text.

    Words are split on whitespace, and each punctuation mark or Han character is a separate word.
    Words of any length are tokenized left to right, longest match first; a word that cannot be
    tokenized counts as one unknown token. All counts are zero for a null or blank text.
    """
    automaton = LongestMatchAutomaton(vocab)

    def kernel(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(
            texts,
            lambda raw: pc.replace_substring_regex(
                raw, SINGLE_CHAR_WORD_PATTERN, r" \1 "
            ),
        )
        counts = np.zeros(len(words.distinct), np.int64)
        for block in iter_block_slices(words.distinct):
            counts[block] = automaton.count_all(words.distinct[block])
        return struct_array(
            n_words=words.sum_by_text(np.ones_like(counts)).astype(np.int64),
            n_tokens=words.sum_by_text(np.maximum(counts, 1)).astype(np.int64),
            n_unknown=words.sum_by_text(counts == 0).astype(np.int64),
        )

    return map_texts(
        text, kernel, "n_words long, n_tokens long, n_unknown long", TEXT_BLOCK_BYTES
    )
