"""Online Viterbi segmentation of character streams into subword pieces.

Each character boundary has one backpointer: the last piece of the best path to it. An incomplete piece must have
started within the maximum piece length, so only paths to those most recent boundaries survive. Once all survivor
paths converge on one boundary, everything before it is final; those pieces are emitted and the window advances.
The search is vectorized across streams, one per column of the window. The occasional long stream would incur
NumPy's per-call overhead with no batch to amortize it, so it runs the same algorithm in plain Python.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import pairwise

import numpy as np

from floorledger.llm.memo import PairCache

STREAMS_AT_ONCE = 1 << 16
LONG_STREAM = 256
# A stream's survivor paths must fit in a 64-bit mask.
_MAX_PIECE_LENGTH = 61


class StreamingViterbi:
    """Viterbi decoder over the vocabulary in ``scores``. Every input character must itself be a piece.

    For a unigram model, scores are summed along a path, and ties go to the path with the longer last piece.
    For a BPE model (``by_merges``), scores only set merge priority. A path equals the BPE output if and only if each
    adjacent pair, encoded in isolation, yields that same pair: the first merge to cross a boundary of the path
    would also cross it within that pair. BPE transitions therefore score either 0 (valid) or -inf (invalid).

    ``texts`` lists all pieces and their prefixes, shortest first; results are indices into that list.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self.texts = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}, key=len
        )
        self.longest = len(self.texts[-1])
        if self.longest > _MAX_PIECE_LENGTH:
            raise ValueError(f"Pieces may have up to {_MAX_PIECE_LENGTH} characters.")
        self._numbers = {text: index for index, text in enumerate(self.texts)}
        self._lengths = np.array([len(text) for text in self.texts])
        self._scores = np.array([scores.get(text, -np.inf) for text in self.texts])
        self._next_shorter = np.array(
            [self._longest_end(text[1:], scores) for text in self.texts], np.int32
        )
        self._last_piece = np.where(
            self._scores > -np.inf, np.arange(len(self.texts)), self._next_shorter
        )
        self._by_merges = by_merges
        self._merges = _BpeMerges(scores)
        self._advance, self._may_follow = PairCache(self._tail_after, 19), PairCache(
            self._stay_apart, 21
        )

    def commits(
        self, codes: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decode the streams concatenated in ``codes``, yielding end positions and piece ids as they are finalized."""
        lengths = np.diff(ends, prepend=0)
        long, short = np.split(
            np.argsort(-lengths, kind="stable"),
            [np.count_nonzero(lengths >= LONG_STREAM)],
        )
        for stream in long:
            yield from self._search_alone(
                codes, ends[stream] - lengths[stream], ends[stream]
            )
        for batch_start in range(0, len(short), STREAMS_AT_ONCE):
            streams = short[batch_start : batch_start + STREAMS_AT_ONCE]
            yield from self._search(
                codes, ends[streams] - lengths[streams], lengths[streams]
            )

    def _search(
        self, codes: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Decode a batch of streams, given their window ``starts`` and the characters ``remaining`` from there."""
        pieces = np.zeros((1, len(starts)), np.int32)
        totals = np.zeros((1, len(starts)))
        states = np.zeros(len(starts), np.int32)
        while len(starts):
            n_computed = len(pieces)
            padding = (0, min(self.longest, remaining[0] + 1 - n_computed)), (0, 0)
            pieces = np.pad(pieces, padding)
            totals = np.pad(totals, padding, constant_values=-np.inf)
            for boundary in range(n_computed, len(pieces)):
                n_active = np.count_nonzero(remaining >= boundary)
                states[:n_active] = self._advance(
                    states[:n_active], codes[starts[:n_active] + boundary - 1]
                )
                self._relax(
                    pieces, totals, boundary, self._last_piece[states[:n_active]]
                )

            n_active = np.count_nonzero(remaining >= len(pieces))
            committed = yield from self._trace_back(
                pieces, starts, remaining, states[:n_active]
            )
            pieces = pieces[committed:, :n_active]
            totals = totals[committed:, :n_active]
            starts = starts[:n_active] + committed
            remaining = remaining[:n_active] - committed

    def _relax(
        self,
        pieces: np.ndarray,
        totals: np.ndarray,
        boundary: int,
        candidates: np.ndarray,
    ) -> None:
        """Score the pieces ending at ``boundary``, longest first. No score is positive, so a total of 0 is optimal."""
        streams = np.arange(len(candidates))
        while len(streams):
            prev_idx = boundary - self._lengths[candidates], streams
            if self._by_merges:
                total = np.where(
                    self._may_follow(pieces[prev_idx], candidates), 0.0, -np.inf
                )
            else:
                total = totals[prev_idx] + self._scores[candidates]
            better = total > totals[boundary][streams]
            pieces[boundary][streams[better]], totals[boundary][streams[better]] = (
                candidates[better],
                total[better],
            )
            candidates = self._next_shorter[candidates]
            is_active = (candidates > 0) & (total < 0)
            streams = streams[is_active]
            candidates = candidates[is_active]

    def _trace_back(
        self,
        pieces: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        states: np.ndarray,
    ) -> Iterator:
        """Backtrack all survivor paths and yield each stream's pieces up to the point where its paths converge.

        Bit ``n`` of a stream's ``survivors`` mask marks a path ``n`` boundaries back. ``states`` covers only the
        unfinished streams. Return the boundary up to which all of those are committed.
        """
        survivors, committed = np.zeros((2, len(starts)), np.int64)
        survivors[: len(states)] = (2 << self._lengths[states]) - 1
        for boundary in range(len(pieces) - 1, 0, -1):
            active = survivors[: np.count_nonzero(remaining >= boundary)]
            active[active == 0] = 1
            converged = np.flatnonzero(active == 1)
            yield starts[converged] + boundary - 1, pieces[boundary][converged]
            committed[converged] = np.maximum(committed[converged], boundary)
            active[:] = (
                active | (active & 1) << self._lengths[pieces[boundary, : len(active)]]
            ) >> 1
        return committed[: len(states)].min(initial=len(pieces))

    def _search_alone(
        self, codes: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        window, state = [(0, 0.0)], 0
        for offset in range(start, end, self.longest):
            for code in codes[offset : min(offset + self.longest, end)].tolist():
                state = self._advance.one(state, code)
                window.append(self._best_step(window, self._last_piece.item(state)))
            survivors, converged = (
                (2 << len(self.texts[state])) - 1 if offset + self.longest < end else 1
            ), []
            for boundary in range(len(window) - 1, 0, -1):
                converged += [boundary] * (survivors == 1)
                survivors = (
                    survivors | (survivors & 1) << len(self.texts[window[boundary][0]])
                ) >> 1
            if converged:
                yield np.array(converged) + start - 1, np.array(
                    [window[boundary][0] for boundary in converged]
                )
                window, start = window[converged[0] :], start + converged[0]

    def _best_step(
        self, window: list[tuple[int, float]], candidate: int
    ) -> tuple[int, float]:
        best = 0, -math.inf
        while candidate and best[1] < 0:
            prev_piece, total = window[-len(self.texts[candidate])]
            if self._by_merges:
                total = (
                    0.0 if self._may_follow.one(prev_piece, candidate) else -math.inf
                )
            else:
                total += self._scores.item(candidate)
            best = (candidate, total) if total > best[1] else best
            candidate = self._next_shorter.item(candidate)
        return best

    def _tail_after(self, state: int, code: int) -> int:
        """Return the next state: the id of the longest suffix of the input so far that is a piece or piece prefix."""
        return self._longest_end(self.texts[state] + chr(code), self._numbers)

    def _stay_apart(self, left: int, right: int) -> bool:
        return self._merges.stay_apart(self.texts[left], self.texts[right])

    def _longest_end(self, text: str, vocabulary: Mapping[str, float]) -> int:
        while text and text not in vocabulary:
            text = text[1:]
        return self._numbers[text]


class _BpeMerges:
    """Replays the BPE merges that build each piece from its characters: highest score first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._stages = cache(self._stages_of)

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds the two adjacent pieces without merging across their boundary."""
        left_stages = self._stages(left)
        right_stages = self._stages(right)
        if not left or not right_stages:
            return bool(right_stages)
        left_idx = right_idx = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_stages[left_idx],
                right_stages[right_idx],
            )
            cross_score = self._scores.get(last + first, -math.inf)
            if left_score < cross_score >= right_score:
                return False
            if left_score < right_score:
                right_idx += 1
            elif left_score > -math.inf:
                left_idx += 1
            else:
                return True

    def _stages_of(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) per stage, or an empty list if the piece is unreachable."""
        parts = list(piece)
        stages = []
        scores = self._scores
        while merges := {
            i: scores[a + b]
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        }:
            i = max(merges, key=merges.get)
            stages.append((parts[0], parts[-1], merges[i]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*stages, (piece, piece, -math.inf)] if parts == [piece] else []
