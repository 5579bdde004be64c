"""Linear-chain conditional random fields over words, in numpy.

A chain is a line of words. A word's emission score is
the sum of learned weights of its character n-grams, of its affixes (n-grams
touching the marked word edges) and of the whole word (the lexicon feature);
label transitions are learned too. Forward-backward runs over many chains at
once, one position of every chain per step, so its cost follows the number of
words and not the number of chains.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

# Ship this module with the tasks that use it: executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words, or a line end, which ends the chain.
TOKEN = re.compile(r"[^\W\d_]+|\n")

# A run of words without a stop is continued as a new chain after this many
# words, so one step never handles a single endless chain.
CHAIN_WORDS = 256

# Longest character n-gram used as a feature.
NGRAM = 5

# Words whose emissions a worker remembers between batches.
REMEMBERED_WORDS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(0x100000001B3)


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_features(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word: ``(bucket ids, index of their word)``."""
    marked = [f"\x02{w.lower()}\x03" for w in words]
    size = np.fromiter(map(len, marked), np.int64, len(marked))
    code = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"),
                         np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), size)
    ends = np.cumsum(size)
    room = ends[owner] - np.arange(len(code))
    ids, owners = [], []
    h = np.zeros(len(code), np.uint64)
    for n in range(1, NGRAM + 1):
        h = h[:len(code) - n + 1] * _PRIME + code[n - 1:] + np.uint64(n)
        inside = room[:len(h)] >= n
        ids.append(_spread(h[inside]) % np.uint64(buckets))
        owners.append(owner[:len(h)][inside])
    place = np.arange(len(code)) - (ends - size)[owner]
    whole = np.add.reduceat(_spread(code * _MIX + place.astype(np.uint64)), ends - size) \
        if len(marked) else np.zeros(0, np.uint64)
    ids.append(_spread(whole) % np.uint64(buckets))
    owners.append(np.arange(len(marked)))
    return np.concatenate(ids).astype(np.int64), np.concatenate(owners)


def emissions(weights: np.ndarray, words: list[str]) -> np.ndarray:
    """Emission scores, one row per word and one column per label."""
    ids, owners = word_features(words, len(weights))
    count = np.bincount(owners, minlength=len(words))[:, None]
    return np.stack([np.bincount(owners, weights[ids, k], len(words))
                     for k in range(weights.shape[1])], 1) / np.maximum(count, 1)


def cut_chains(breaks: np.ndarray, limit: int = CHAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Chains between the stops of a token sequence: ``(starts, lengths)``.
    ``breaks`` is true where a token is a stop."""
    at = np.flatnonzero(breaks)
    starts = np.concatenate([[0], at + 1])
    lengths = np.concatenate([at, [len(breaks)]]) - starts
    pieces = -(-lengths // limit)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + piece * limit
    lengths = np.minimum(np.repeat(lengths, pieces) - piece * limit, limit)
    return starts, lengths


def forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray, count_pairs: bool = False
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Label marginals of every position, and the expected number of each
    transition over all chains if ``count_pairs``. Positions outside chains
    keep zeros."""
    labels = scores.shape[1]
    marginals = np.zeros(scores.shape, scores.dtype)
    pairs = np.zeros((labels, labels))
    keep = lengths > 0
    if not keep.any():
        return marginals, pairs
    order = np.argsort(-lengths[keep], kind="stable")
    starts, lengths = starts[keep][order], lengths[keep][order]
    longest = int(lengths[0])
    # Chains still running at each step; rows are laid out step by step.
    alive = np.searchsorted(-lengths, -np.arange(longest), side="left")
    at = np.concatenate([[0], np.cumsum(alive)])
    rows = np.concatenate([starts[:n] + t for t, n in enumerate(alive)])
    local = scores[rows]
    local = np.exp(local - local.max(1, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((labels, 1), scores.dtype)
    alpha = np.empty_like(local)
    now = local[:at[1]]
    for t in range(longest):
        if t:
            now = (now[:alive[t]] @ move) * local[at[t]:at[t + 1]]
        now = now / (now @ ones)
        alpha[at[t]:at[t + 1]] = now
    beta = np.ones_like(local)
    for t in range(longest - 1, 0, -1):
        ahead = local[at[t]:at[t + 1]] * beta[at[t]:at[t + 1]]
        back = ahead @ move.T
        before = slice(at[t - 1], at[t - 1] + alive[t])
        if count_pairs:
            norm = (alpha[before] * back) @ ones
            pairs += move * ((alpha[before] / norm).T @ ahead)
        beta[before] = back / (back @ ones)
    alpha *= beta
    alpha /= alpha @ ones
    marginals[rows] = alpha
    return marginals, pairs


@dataclass
class WordChains:
    """A trained model: label names, feature weights and transitions."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    _seen: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {"labels": self.labels, "weights": self.weights,
                "transitions": self.transitions, "_seen": {}, "_scores": []}

    def _table(self, tokens: set[str]) -> np.ndarray:
        """Scores of all remembered tokens, with a last column that is 1 for
        stops, after adding ``tokens``."""
        fresh = [t for t in tokens if t not in self._seen]
        if fresh:
            if len(self._seen) + len(fresh) > REMEMBERED_WORDS:
                self._seen.clear()
                self._scores.clear()
                fresh = list(tokens)
            self._seen.update(zip(fresh, range(len(self._seen), len(self._seen) + len(fresh))))
            stops = np.array([[t == "\n"] for t in fresh])
            self._scores.append(np.hstack([emissions(self.weights, fresh), stops])
                                .astype(np.float32))
            self._scores[:] = [np.concatenate(self._scores)]
        return self._scores[0]

    def tag(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """``(tokens, marginals, is word, ends)``: every token of ``texts`` in
        order, the label marginals of each, whether it is a word and where each
        text's tokens end. Each text closes with a stop of its own."""
        flat: list[str] = []
        ends = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            flat += TOKEN.findall(text)
            flat.append("\n")
            ends[i] = len(flat)
        if not flat:
            return flat, np.zeros((0, len(self.labels))), np.zeros(0, bool), ends
        table = self._table(set(flat))
        scores = table[np.fromiter(map(self._seen.__getitem__, flat), np.int64, len(flat))]
        stops = scores[:, -1] > 0
        marginals, _ = forward_backward(scores[:, :-1], *cut_chains(stops), self.transitions)
        return flat, marginals, ~stops, ends


def train(chains: list[tuple[list[str], list[int]]], labels: list[str], *, buckets: int = 1 << 16,
          epochs: int = 2, chains_per_step: int = 500, least_steps: int = 150, rate: float = 1.0,
          decay: float = 1e-7, seed: int = 7) -> WordChains:
    """Fit a model to labelled chains by Adagrad on the conditional likelihood: in
    ``epochs`` passes, or more until ``least_steps`` steps are made."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((buckets, len(labels)))
    moves = np.zeros((len(labels), len(labels)))
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    chains = [c for c in chains if c[0]]
    passes = max(epochs, -(-least_steps * chains_per_step // max(1, len(chains))))
    for _ in range(min(passes, 10 * epochs) if chains else 0):
        order = rng.permutation(len(chains))
        for at in range(0, len(order), chains_per_step):
            batch = [chains[i] for i in order[at:at + chains_per_step]]
            lengths = np.array([len(w) for w, _ in batch])
            starts = np.cumsum(lengths) - lengths
            index: dict[str, int] = {}
            ids = np.array([index.setdefault(w, len(index)) for ws, _ in batch for w in ws])
            truth = np.concatenate([np.asarray(y) for _, y in batch])
            features, owners = word_features(list(index), buckets)
            per_word = np.bincount(owners, minlength=len(index))
            scores = np.stack([np.bincount(owners, weights[features, k], len(index))
                               for k in range(len(labels))], 1) / per_word[:, None]
            marginals, pairs = forward_backward(scores[ids], starts, lengths, moves, True)
            miss = -marginals
            miss[np.arange(len(truth)), truth] += 1
            first = np.zeros(len(truth), bool)
            first[starts] = True
            later = np.flatnonzero(~first)
            observed = np.zeros_like(moves)
            np.add.at(observed, (truth[later - 1], truth[later]), 1)
            step_m = (observed - pairs) / len(truth) - 1e-3 * moves
            seen_m += step_m ** 2
            moves += 0.5 * step_m / np.sqrt(seen_m)
            used, where = np.unique(features, return_inverse=True)
            for k in range(len(labels)):
                word_miss = np.bincount(ids, miss[:, k], len(index)) / per_word
                step = np.bincount(where, word_miss[owners], len(used)) / len(truth) \
                    - decay * weights[used, k]
                seen_w[used, k] += step ** 2
                weights[used, k] += rate * step / np.sqrt(seen_w[used, k])
    return WordChains(labels, weights, moves)
