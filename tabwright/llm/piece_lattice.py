"""Optimal subword segmentation in a single Viterbi pass driven by an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Mapping
from functools import cache, lru_cache
from itertools import pairwise

CACHED_PAIRS = 1 << 17
# Penalty for an out-of-vocabulary character, relative to the lowest piece score, as in SentencePiece.
UNKNOWN_PENALTY = 10


class AhoCorasickAutomaton:
    """A trie of vocabulary pieces, rooted at state 0 (Aho and Corasick, 1975).

    ``fallback`` holds each state's failure link, to its longest proper suffix in the trie. ``output`` holds
    its output link, to the longest proper suffix that is a complete piece, or to the root if there is none.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges, self.piece = [{}], [None]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self.edges[state].setdefault(char, len(self.edges))
                if state == len(self.edges):
                    self.edges.append({})
                    self.piece.append(None)
            self.piece[state] = piece
        self.fallback, self.output = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque(self.edges[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.edges[parent].items():
                suffix = self.fallback[state] = self.step(self.fallback[parent], char)
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        """Return the next state after consuming ``char``."""
        while state and char not in self.edges[state]:
            state = self.fallback[state]
        return self.edges[state].get(char, 0)


class Segmenter:
    """Segments words into vocabulary pieces according to their ``scores``.

    For a unigram vocabulary, the scores are log probabilities and the best path maximizes their sum.
    With ``merges``, they are BPE merge priorities. Two pieces may then be adjacent only if applying BPE
    to their characters yields exactly those two pieces, and the only valid path is the BPE segmentation.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores = scores
        self._automaton = AhoCorasickAutomaton(scores)
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._history = cache(self._merge_history)
        self._may_follow = lru_cache(CACHED_PAIRS)(self._stay_apart) if merges else None

    def __call__(self, word: str) -> list[str]:
        """Segment ``word``. Unknown characters become single-character pieces, and ties favor a longer last piece."""
        step = self._automaton.step
        piece_at = self._automaton.piece
        output = self._automaton.output
        scores = self._scores
        may_follow = self._may_follow
        path_scores, last_pieces, state = [0.0], [""], 0
        for char in word:
            state = step(state, char)
            best_score, best_piece = -math.inf, char
            match = state if piece_at[state] else output[state]
            while match:
                piece, match = piece_at[match], output[match]
                score = path_scores[-len(piece)] + scores[piece]
                if score > best_score and (
                    may_follow is None or may_follow(last_pieces[-len(piece)], piece)
                ):
                    best_score, best_piece = score, piece
                    if may_follow:
                        break
            if char not in scores and (
                best_score == -math.inf
                or not may_follow
                and path_scores[-1] + self._unknown > best_score
            ):
                best_score = path_scores[-1] + self._unknown
                best_piece = char
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) for each stage of applying BPE to ``piece``."""
        symbols, stages = list(piece), []
        while True:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                (
                    symbols[0],
                    symbols[-1],
                    priority := max(priorities, default=-math.inf),
                )
            )
            if priority == -math.inf:
                return stages
            pos = priorities.index(priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges by priority, leftmost first, and check that none crosses their boundary."""
        right_history = self._history(right)
        if right_history[-1][0] != right or not left:
            return right_history[-1][0] == right
        left_history = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (_, tail, left_priority), (head, _, right_priority) = (
                left_history[left_idx],
                right_history[right_idx],
            )
            boundary_priority = self._scores.get(tail + head, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_idx += 1
            else:
                right_idx += 1
