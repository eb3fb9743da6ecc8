"""Fuzzy-match words against lexicon terms within a bounded edit distance.

Each word has a Levenshtein automaton. Its state is one bitmask per edit count, where bit ``j`` is
set if the word's first ``j`` letters can be transformed into the input consumed so far. A batch of
automata traverses the lexicon's trie together, pruning branches that reach a dead state.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hamsift.llm.arrays import decode_code_points, lengths_to_offsets, expand_ranges

MAX_EDITS = 2
MAX_TERM_LETTERS = 60
_WORD_BATCH_SIZE = 1024


class Matches(NamedTuple):
    """Parallel arrays of word indices, ``Trie.terms`` indices and edit distances."""

    words: np.ndarray
    terms: np.ndarray
    distances: np.ndarray


class Trie:
    """A trie of terms, each with a maximum edit distance. Nodes are in breadth-first order.

    Terms longer than ``MAX_TERM_LETTERS`` do not fit in a bitmask and only support exact matches.
    """

    def __init__(self, edits: Mapping[str, int]):
        for term, n_edits in edits.items():
            if not (
                term and 0 <= n_edits <= MAX_EDITS * (len(term) <= MAX_TERM_LETTERS)
            ):
                raise ValueError(f"The term {term!r} is empty or has too many edits.")
        short_terms = sorted(term for term in edits if len(term) <= MAX_TERM_LETTERS)
        self._long_terms = pa.array(sorted(edits.keys() - short_terms), pa.string())
        self.terms = short_terms + self._long_terms.to_pylist()
        prefixes = {
            term[:end] for term in short_terms for end in range(1, len(term) + 1)
        }
        nodes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node for node, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes[1:]], np.int64)
        self._children = 1 + lengths_to_offsets(
            np.bincount(parents, minlength=len(nodes))
        )
        self._letters, self._alphabet = pd.Index(
            [-1] + [ord(p[-1]) for p in nodes[1:]]
        ).factorize()

        # Each node stores its term index and its subtree's edit distance and word length bounds.
        self._term, self._edits, self._longest = np.full((3, len(nodes)), -1)
        self._shortest = np.full(len(nodes), MAX_TERM_LETTERS)
        self._term_edits = np.array([edits[term] for term in self.terms], np.int64)
        for index, term in enumerate(short_terms):
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            self._term[path[-1]] = index
            np.maximum.at(self._edits, path, edits[term])
            np.minimum.at(self._shortest, path, len(term) - edits[term])
            np.maximum.at(self._longest, path, len(term) + edits[term])

    def search(self, words: pa.Array) -> Matches:
        """Return all (word, term) pairs within the term's maximum edit distance."""
        code_points, offsets = decode_code_points(words)
        letters = self._alphabet.get_indexer(code_points.astype(np.int64))
        lengths = np.diff(offsets)
        eligible = np.flatnonzero(
            (lengths >= self._shortest[0]) & (lengths <= self._longest[0])
        )
        long_ids = (
            pc.index_in(words.cast(pa.string()), self._long_terms)
            .fill_null(-1)
            .to_numpy()
        )
        exact = np.flatnonzero(long_ids >= 0)
        long_offset = len(self.terms) - len(self._long_terms)
        matches = [
            np.stack([exact, long_offset + long_ids[exact], np.zeros_like(exact)])
        ]
        for start in range(0, len(eligible), _WORD_BATCH_SIZE):
            batch = eligible[start : start + _WORD_BATCH_SIZE]
            masks = self._letter_masks(letters, offsets[batch], lengths[batch])
            matches += (
                np.stack([batch[w], t, d])
                for w, t, d in self._walk(masks, lengths[batch])
            )
        return Matches(*np.hstack(matches))

    def _letter_masks(
        self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a position bitmask per word and letter; unknown letters use the last column."""
        masks = np.zeros((len(starts), len(self._alphabet) + 1), np.int64)
        for position in range(lengths.max()):
            words = np.flatnonzero(lengths > position)
            masks[words, letters[starts[words] + position]] |= 2 << position
        return masks

    def _walk(self, masks: np.ndarray, lengths: np.ndarray) -> Iterator[Matches]:
        words = np.arange(len(lengths))
        nodes = np.zeros(len(lengths), np.int64)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1)[:, None]) - 1, len(words), axis=1
        )
        while len(words):
            n_children = self._children[nodes + 1] - self._children[nodes]
            parents = np.repeat(np.arange(len(words)), n_children)
            words = words[parents]
            nodes = expand_ranges(self._children[nodes], n_children)
            length = lengths[words]
            min_length = self._shortest[nodes]
            max_length = self._longest[nodes]
            in_range = np.flatnonzero((length >= min_length) & (length <= max_length))
            words = words[in_range]
            nodes = nodes[in_range]
            length = length[in_range]

            match_masks = masks[words, self._letters[nodes]]
            states = _advance_states(
                states.take(parents[in_range], axis=1), match_masks
            )
            max_edit_states = states[self._edits[nodes], np.arange(len(words))]
            active = np.flatnonzero(max_edit_states & ((2 << length) - 1))
            words = words[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            terminal = np.flatnonzero(self._term[nodes] >= 0)
            terms = self._term[nodes[terminal]]
            distances = (
                MAX_EDITS
                + 1
                - (states[:, terminal] >> lengths[words[terminal]] & 1).sum(axis=0)
            )
            is_match = distances <= self._term_edits[terms]
            yield Matches(
                words[terminal][is_match], terms[is_match], distances[is_match]
            )


def _advance_states(states: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Consume one letter, applying the match, insertion, substitution and deletion transitions."""
    shifted = states << 1
    next_states = shifted & match_masks
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | shifted[edits - 1] | next_states[edits - 1] << 1
        )
    return next_states
