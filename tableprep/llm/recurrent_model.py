"""A small gated recurrent language model in numpy.

Frequent words have a place in the output of their own, factored into classes:
first the class, then the word within it. All other words share one further
class; how likely each is there follows from its count in the corpus, which the
caller adds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WITHIN = 64


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Learner:
    """Adam: steps along the running mean of the gradients, scaled by their running size."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.rate, self.steps = rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def update(self, weights: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        speed = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            weights[k] -= speed * self.mean[k] / (np.sqrt(self.square[k]) + 1e-6)


@dataclass
class Recurrent:
    """Weights by name. Words are numbered by falling count; `words` stands for any other word, `end` ends a text."""

    words: int
    end: int
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, others: int, end: int, hidden: int = 16, seed: int = 3) -> Recurrent:
        """A model that predicts by count alone, before any training."""
        words, random = len(counts), np.random.default_rng(seed)
        classes = -(-words // WITHIN)
        padded = np.full(classes * WITHIN, 1e-6)
        padded[:words] = counts + 0.5
        padded = padded.reshape(classes, WITHIN)

        def small(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype(np.float32)

        return cls(words, end, {
            "input": small(words + 1, 3 * hidden), "gates": small(hidden, 2 * hidden), "state": small(hidden, hidden),
            "class": np.zeros((hidden, classes + 1), np.float32),
            "class_bias": np.log(np.append(padded.sum(1), others + 0.5)).astype(np.float32),
            "word": np.zeros((classes, hidden, WITHIN), np.float32), "word_bias": np.log(padded).astype(np.float32),
        })

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after the words `before`, and what training needs of it."""
        w, n = self.weights, h.shape[1]
        x = w["input"][before]
        gates = _sigmoid(x[:, : 2 * n] + h @ w["gates"])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + (reset * h) @ w["state"])
        return keep * h + (1 - keep) * new, keep, reset, new

    def _by_class(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(class of each target, targets with an output of their own in order of class, where each class ends)."""
        classes = len(self.weights["word"])
        group = np.where(target == self.words, classes, target // WITHIN)
        order = np.argsort(group.astype(np.int16) if classes < 1 << 15 else group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(classes + 1))
        return group, order[ends[0] : ends[-1]], ends - ends[0]

    def _within(self, h: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The outputs for all words of each state's class, for states in order of class."""
        w, scores = self.weights, np.empty((len(h), WITHIN), np.float32)
        for c in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[c], ends[c + 1])
            np.matmul(h[rows], w["word"][c], out=scores[rows])
            scores[rows] += w["word_bias"][c]
        return scores

    def log_probability(self, h: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of each target's probability; of the class of all other words, if it is one of those."""
        group, own, ends = self._by_class(target)
        p = _log_softmax(h @ self.weights["class"] + self.weights["class_bias"])[np.arange(len(h)), group]
        p[own] += _log_softmax(self._within(h[own], ends))[np.arange(len(own)), target[own] % WITHIN]
        return p

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log probability of each text ids[starts[i]:starts[i + 1]], read from its first to its last word.

        All texts advance together, longest first, and each keeps its state to
        its end. Outputs are computed for many steps at a time.
        """
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begin, sizes, total = starts[:-1][order], -lengths[order], np.zeros(len(order))
        h = np.zeros((len(order), self.weights["state"].shape[0]), np.float32)
        before = np.full(len(order), self.end)
        states, rows, waiting = [], [], 0
        for t in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(sizes, -t))  # those longer than t
            h = self.step(before[:active], h[:active])[0]
            before = ids[begin[:active] + t]
            states.append(h)
            rows.append(before)
            waiting += active
            if waiting > 20_000 or t == -sizes[0] - 1:
                p = self.log_probability(np.concatenate(states), np.concatenate(rows))
                texts = np.concatenate([np.arange(len(r)) for r in rows])
                total += np.bincount(texts, p, len(total))
                states, rows, waiting = [], [], 0
        result = np.empty(len(total))
        result[order] = total
        return result

    def train(self, ids: np.ndarray, learner: Learner, streams: int = 256, window: int = 16) -> None:
        """Truncated backpropagation over whole texts, each closed by an end: every word is predicted once.

        The words are read in parallel streams, with the state handed on from window to window.
        """
        if not len(ids):
            return
        streams = min(streams, -(-len(ids) // window))
        length = -(-len(ids) // streams)
        # Each stream begins with the word before its first; -1 fills up the last one and isn't learnt.
        text = np.full(streams * length + 1, -1)
        text[0], text[1 : len(ids) + 1] = self.end, ids
        text = text[np.arange(streams)[:, None] * length + np.arange(length + 1)]
        h = np.zeros((streams, self.weights["state"].shape[0]), np.float32)
        for at in range(0, length, window):
            grads, h = self._gradients(text[:, at : at + window + 1], h)
            learner.update(self.weights, grads)

    def _gradients(self, part: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        w, n = self.weights, h.shape[1]
        words, target = part[:, :-1].T, part[:, 1:].T.reshape(-1)
        goes_on = (words != self.end)[:, :, None].astype(np.float32)  # a new text starts afresh
        past = []
        for before, on in zip(words, goes_on, strict=True):
            h = h * on
            after, *inner = self.step(before, h)
            past.append((h, *inner, after))
            h = after
        old, keep, reset, new, outputs = (np.stack(x) for x in zip(*past, strict=True))

        grads, flat = {}, outputs.reshape(-1, n)
        each = np.float32(1 / max(1, (target >= 0).sum()))
        group, own, ends = self._by_class(target)
        error = _softmax(flat @ w["class"] + w["class_bias"])
        error[np.arange(len(target)), group] -= 1
        error *= (target >= 0)[:, None] * each
        grads["class"], grads["class_bias"] = flat.T @ error, error.sum(0)
        back = error @ w["class"].T
        states, inner = flat[own], _softmax(self._within(flat[own], ends))
        inner[np.arange(len(own)), target[own] % WITHIN] -= 1
        inner *= each
        grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        more = np.empty_like(states)
        for c in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[c], ends[c + 1])
            grads["word"][c], grads["word_bias"][c] = states[rows].T @ inner[rows], inner[rows].sum(0)
            more[rows] = inner[rows] @ w["word"][c].T
        back[own] += more

        back, later = back.reshape(outputs.shape), np.zeros_like(h)
        slope_new, slope_keep = (1 - keep) * (1 - new * new), (old - new) * keep * (1 - keep)
        slope_reset, inputs = old * reset * (1 - reset), np.empty((*words.shape, 3 * n), np.float32)
        for t in range(len(past) - 1, -1, -1):
            d = back[t] + later
            d_new = np.multiply(d, slope_new[t], out=inputs[t, :, 2 * n :])
            d_reset_state = d_new @ w["state"].T
            np.multiply(d, slope_keep[t], out=inputs[t, :, :n])
            np.multiply(d_reset_state, slope_reset[t], out=inputs[t, :, n : 2 * n])
            later = (d * keep[t] + d_reset_state * reset[t] + inputs[t, :, : 2 * n] @ w["gates"].T) * goes_on[t]
        inputs, words = inputs.reshape(-1, 3 * n), words.reshape(-1)
        grads["state"] = (reset * old).reshape(-1, n).T @ inputs[:, 2 * n :]
        grads["gates"] = old.reshape(-1, n).T @ inputs[:, : 2 * n]
        # All uses of a word add up in one go; -1 counts for the last row, and its error is zero.
        words = np.where(words < 0, self.words, words)
        order = np.argsort(words.astype(np.uint16) if self.words < 1 << 16 else words, kind="stable")
        at = np.flatnonzero(np.diff(words[order], prepend=-1))
        grads["input"] = np.zeros_like(w["input"])
        grads["input"][words[order][at]] = np.add.reduceat(inputs[order], at)
        return grads, h
