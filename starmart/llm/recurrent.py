"""A small gated recurrent language model in numpy.

The vocabulary is cut into classes of equally many words, by frequency.  The
probability of a word is that of its class times that of the word within it, so
scoring a word costs two short softmaxes instead of one over the vocabulary.
Texts run side by side; their states are carried from one window of steps to the
next, so a score covers the complete text.  Training follows gradients back to the
start of a window only, and starts long texts afresh now and then.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapreplace

import numpy as np

from starmart.llm.tables import ragged_ranges

HIDDEN = 32
# Texts trained on side by side: more where there is so much text that this still gives ``UPDATES``.
LANES, MOST_LANES, UPDATES = 64, 256, 100
# Steps that gradients reach back, and words of a text that are learnt in one go.
STEPS, PIECE = 16, 1024
RATE = 0.006
# Texts that are scored side by side, and words whose scores are computed together.
SCORED_TEXTS = 1024
SCORED_WORDS = 1 << 14


@dataclass(frozen=True)
class Shape:
    """Sizes of the model: ``words`` numbers in classes of ``per_class``."""

    words: int

    @property
    def per_class(self) -> int:
        return int(np.ceil(np.sqrt(self.words)))

    @property
    def classes(self) -> int:
        return -(-self.words // self.per_class)

    def parts(self) -> dict[str, tuple[int, ...]]:
        """Names and shapes of the parameters."""
        h, padded = HIDDEN, self.classes * self.per_class
        return {
            "embedding": (padded, h), "input": (h, 3 * h), "input_bias": (3 * h,), "state": (h, 3 * h), "state_bias": (h,),
            "to_class": (h, self.classes), "class_bias": (self.classes,),
            "to_word": (self.classes, h, self.per_class), "word_bias": (self.classes, self.per_class),
        }

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(int(np.prod(s)) for s in self.parts().values())

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parameters by name, as views of one flat array."""
        found, at = {}, 0
        for name, shape in self.parts().items():
            size = int(np.prod(shape))
            found[name] = flat[at : at + size].reshape(shape)
            at += size
        return found


def initial(shape: Shape, counts: np.ndarray) -> np.ndarray:
    """Small random weights, with biases that give each word its share of ``counts``."""
    rng = np.random.default_rng(0)
    flat = (0.1 * rng.standard_normal(shape.size)).astype(np.float32)
    p = shape.views(flat)
    share = np.zeros(shape.classes * shape.per_class)
    share[: shape.words] = np.maximum(counts, 0.1)
    share = share.reshape(shape.classes, -1)
    p["input_bias"][:], p["state_bias"][:] = 0, 0
    p["class_bias"][:] = np.log(share.sum(axis=1) / share.sum())
    # Numbers beyond the vocabulary, which fill up the last class, never occur.
    with np.errstate(divide="ignore"):
        p["word_bias"][:] = np.maximum(np.log(share / share.sum(axis=1, keepdims=True)), -30)
    p["to_class"][:] *= 0.1
    p["to_word"][:] *= 0.1
    return flat


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of ``x``, written over it."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's probabilities, written over ``x``, and the logarithm of what they were divided by."""
    top = np.zeros((len(x), 1), x.dtype)
    if max(x.max(), -x.min()) > 60:  # only then can exponentials leave the range of numbers
        top = x.max(axis=1, keepdims=True)
        x -= top
    np.exp(x, out=x)
    total = (x @ np.ones(x.shape[1], x.dtype))[:, None]
    x *= 1 / total
    return x, (top + np.log(total))[:, 0]


def _by_class(shape: Shape, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings words of one class together, and where each class then stands."""
    of = (words // shape.per_class).astype(np.uint16)
    order = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[order], np.arange(shape.classes + 1)).tolist()
    return order, [(c, slice(a, b)) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _within(p: dict[str, np.ndarray], own: np.ndarray, classes: list[tuple[int, slice]]) -> np.ndarray:
    """What the states ``own``, in order of their words' classes, give to each word of the class."""
    found = np.empty((len(own), p["word_bias"].shape[1]), own.dtype)
    for c, at in classes:
        np.matmul(own[at], p["to_word"][c], out=found[at])
        found[at] += p["word_bias"][c]
    return found


class Scorer:
    """Log-probabilities of whole texts under fixed parameters."""

    def __init__(self, shape: Shape, flat: np.ndarray) -> None:
        self.shape, self.p = shape, shape.views(flat)
        # What a word adds to the gates, for the whole vocabulary at once.
        self.gates = self.p["embedding"] @ self.p["input"] + self.p["input_bias"]

    def _step(self, state: np.ndarray, before: np.ndarray) -> np.ndarray:
        h, gates = HIDDEN, self.gates[before]
        pulled = state @ self.p["state"]
        open_ = _sigmoid(gates[:, : 2 * h] + pulled[:, : 2 * h])
        new = np.tanh(gates[:, 2 * h :] + open_[:, h:] * (pulled[:, 2 * h :] + self.p["state_bias"]))
        return new + open_[:, :h] * (state - new)

    def _words(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The log-probability of each word in its state."""
        order, classes = _by_class(self.shape, words)
        states, words, place = states[order], words[order], np.arange(len(words))
        of = words // self.shape.per_class
        whole = states @ self.p["to_class"]
        whole += self.p["class_bias"]
        within = _within(self.p, states, classes)
        result = np.empty(len(words), states.dtype)
        given = whole[place, of] + within[place, words - of * self.shape.per_class]
        result[order] = given - _softmax(whole)[1] - _softmax(within)[1]
        return result

    def score(self, words: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
        """The log-probability of each text.

        ``words`` holds the texts' word numbers one after another, ``sizes``
        how many each has; ``first`` is what stands before every text.
        """
        result = np.empty(len(sizes))
        order, starts = np.argsort(-sizes, kind="stable"), np.cumsum(sizes) - sizes
        for some in np.split(order, range(SCORED_TEXTS, len(order), SCORED_TEXTS)):
            result[some] = self._side_by_side(words, starts[some], sizes[some], first)
        return result

    def _side_by_side(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
        """The log-probability of the texts that start at ``starts``, the longest first."""
        active = len(lengths)
        sums = np.zeros(active)
        state, before = np.zeros((active, HIDDEN), np.float32), np.full(active, first)
        states, targets, texts, waiting = [], [], [], 0
        for t in range(int(lengths[0]) if active else 0):
            # Longer texts come first, so those that go on are a prefix.
            active = int(np.searchsorted(-lengths[:active], -t))
            state = self._step(state[:active], before[:active])
            before = words[starts[:active] + t]
            states.append(state)
            targets.append(before)
            texts.append(active)
            waiting += active
            if waiting >= SCORED_WORDS or t + 1 == lengths[0]:
                found = self._words(np.concatenate(states), np.concatenate(targets))
                place = np.concatenate([np.arange(n) for n in texts])
                sums += np.bincount(place, found, minlength=len(sums))
                states, targets, texts, waiting = [], [], [], 0
        return sums


def _lanes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal texts to lanes of about equal length.

    Returns the places of the words lane by lane, and each lane's start and length, the longest first.
    Texts of more than ``PIECE`` words are dealt in pieces, so that no lane goes on long after the others.
    """
    pieces = -(-sizes // PIECE)
    nth = ragged_ranges(np.zeros(len(sizes), np.int64), pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * PIECE
    lengths = np.minimum(np.repeat(sizes, pieces) - nth * PIECE, PIECE)
    width = min(max(int(sizes.sum()) // (STEPS * UPDATES), LANES), MOST_LANES, len(lengths))
    lanes = [(0, lane, []) for lane in range(width)]
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, lane, dealt = lanes[0]
        dealt.append(piece)
        heapreplace(lanes, (length + int(lengths[piece]), lane, dealt))
    lanes.sort(key=lambda lane: (-lane[0], lane[1]))
    # Within a lane, long and short ones are mixed.
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(dealt) for _, _, dealt in lanes]) if lanes else np.zeros(0, np.int64)
    length = np.array([lane[0] for lane in lanes], np.int64)
    return ragged_ranges(starts[order], lengths[order]), np.cumsum(length) - length, length


class Trainer:
    """Truncated backpropagation through time with adaptive steps (Adam)."""

    def __init__(self, shape: Shape, flat: np.ndarray) -> None:
        self.shape, self.flat = shape, flat.copy()
        self.p = shape.views(self.flat)
        self.slope = np.zeros_like(self.flat)
        self.g = shape.views(self.slope)
        self.mean, self.square, self.updates = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    def learn(self, words: np.ndarray, sizes: np.ndarray, first: int) -> None:
        """One pass over the texts, given as for ``Scorer.score``.

        Each lane takes one text after another, so that windows stay full to the end.
        """
        earlier, fresh = np.concatenate([[first], words[:-1]]), np.zeros(len(words), bool)
        fresh[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        earlier[fresh] = first
        places, begin, size = _lanes(sizes)
        fresh[places[1:][np.diff(places) != 1]] = True  # pieces of long texts start afresh too
        state = np.zeros((len(size), HIDDEN), np.float32)
        for t in range(0, int(size[0]) if len(size) else 0, STEPS):
            going = int(np.searchsorted(-size, -t))
            begin, size, state = begin[:going], size[:going], state[:going]
            steps = np.arange(t, min(t + STEPS, int(size[0])))[:, None]
            inside = steps < size
            at = places[np.minimum(begin + steps, len(places) - 1)]
            state = self._window(earlier[at], words[at], inside, inside & fresh[at], state)

    def _window(
        self, given: np.ndarray, target: np.ndarray, inside: np.ndarray, starts: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Learn from one window (steps by lanes), where texts begin at ``starts``; returns the states after it."""
        p, g, h = self.p, self.g, HIDDEN
        gates = (p["embedding"] @ p["input"] + p["input_bias"])[given]
        new_texts = [np.flatnonzero(row) for row in starts]
        earlier, states = np.empty((*given.shape, h), np.float32), np.empty((*given.shape, h), np.float32)
        kept = []
        for t, step in enumerate(gates):
            earlier[t] = state
            earlier[t, new_texts[t]] = 0
            pulled = earlier[t] @ p["state"]
            open_ = _sigmoid(step[:, : 2 * h] + pulled[:, : 2 * h])
            old = pulled[:, 2 * h :] + p["state_bias"]
            new = np.tanh(step[:, 2 * h :] + open_[:, h:] * old)
            apart = earlier[t] - new
            state = np.add(new, open_[:, :h] * apart, out=states[t])
            kept.append((open_, old, new, apart))

        self.slope[:] = 0
        back = np.zeros_like(states)
        back[inside] = self._output(states[inside], target[inside])
        to_old, late = np.ascontiguousarray(p["state"].T), np.zeros_like(state)
        for t in range(len(gates) - 1, -1, -1):
            (open_, old, new, apart), slopes = kept[t], gates[t]  # the gates' slopes take their place
            late += back[t]
            keep, reset = open_[:, :h], open_[:, h:]
            to_new = late * (1 - keep)
            np.multiply(late * apart, keep * (1 - keep), out=slopes[:, :h])
            to_new *= 1 - new * new
            np.multiply(to_new * old, reset * (1 - reset), out=slopes[:, h : 2 * h])
            np.multiply(to_new, reset, out=slopes[:, 2 * h :])
            g["state"] += earlier[t].T @ slopes
            g["state_bias"] += slopes[:, 2 * h :].sum(axis=0)
            late *= keep
            late += slopes @ to_old
            late[new_texts[t]] = 0
            slopes[:, 2 * h :] = to_new
        flat, given = gates.reshape(-1, 3 * h), given.ravel()
        g["input"] += p["embedding"][given].T @ flat
        g["input_bias"] += np.ones(len(flat), flat.dtype) @ flat
        # Slopes of equal words are added up before they are passed on.
        order = np.argsort(given.astype(np.min_scalar_type(self.shape.words)), kind="stable")
        cuts = np.flatnonzero(np.diff(given[order], prepend=-1))
        g["embedding"][given[order[cuts]]] += np.add.reduceat((flat @ p["input"].T)[order], cuts, axis=0)
        self._update()
        return state

    def _output(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Slopes of both softmaxes' parameters; returns those of the states."""
        p, g, n = self.p, self.g, np.float32(1 / len(words))
        order, classes = _by_class(self.shape, words)
        states, words, place = states[order], words[order], np.arange(len(words))
        wrong, _ = _softmax(states @ p["to_class"] + p["class_bias"])
        wrong[place, words // self.shape.per_class] -= 1
        wrong *= n
        g["to_class"] += states.T @ wrong
        g["class_bias"] += wrong.sum(axis=0)
        back = wrong @ p["to_class"].T
        wrong, _ = _softmax(_within(p, states, classes))
        wrong[place, words % self.shape.per_class] -= 1
        wrong *= n
        for c, at in classes:
            g["to_word"][c] = states[at].T @ wrong[at]
            g["word_bias"][c] = wrong[at].sum(axis=0)
            back[at] += wrong[at] @ p["to_word"][c].T
        result = np.empty_like(back)
        result[order] = back
        return result

    def _update(self) -> None:
        self.updates += 1
        size = np.sqrt(self.slope @ self.slope)
        if size > 1:  # one odd window must not throw the parameters off
            self.slope /= size
        self.mean *= 0.9
        self.mean += 0.1 * self.slope
        self.square *= 0.99
        self.slope *= self.slope
        self.slope *= 0.01
        self.square += self.slope
        rate = RATE * np.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
        step = np.sqrt(self.square)
        step += np.float32(1e-8)
        np.divide(self.mean, step, out=step)
        step *= np.float32(rate)
        self.flat -= step
