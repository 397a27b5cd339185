"""A small gated recurrent language model in numpy with a class-factored output.

A token's probability is that of its class times that of the token within its class. Frequent words fall into classes
of equal size; all other words fall into one class for each kind of ending, in which callers share out the probability
by word counts. Training uses backpropagation truncated to windows; the state runs on across windows, in training and
in scoring, and starts anew at every document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ENDINGS = 64
CLASS_WORDS = 64
_WINDOW = 24


class RecurrentModel:
    """Weights: ``inputs`` (gates by previous token), ``state``, ``classes`` and ``words`` (by class)."""

    def __init__(self, vocabulary: int, hidden: int = 16, seed: int = 11):
        rng = np.random.default_rng(seed)
        groups = -(-vocabulary // CLASS_WORDS)
        self.vocabulary, self.hidden = vocabulary, hidden
        self.shapes = {
            "inputs": (vocabulary + ENDINGS, 3 * hidden),
            "state": (hidden, 3 * hidden),
            "classes": (hidden + 1, ENDINGS + groups),
            "words": (groups, hidden + 1, CLASS_WORDS),
        }
        for name, shape in self.shapes.items():
            scale = 0.3 if name in ("inputs", "state") else 0.0
            setattr(self, name, (scale * rng.standard_normal(shape)).astype(np.float32))
        # The last class may have fewer words; the missing ones get no probability.
        spare = np.arange(groups * CLASS_WORDS).reshape(groups, CLASS_WORDS) >= vocabulary
        self.words[:, -1][spare] = -1e4

    def flat(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([getattr(self, n).ravel() for n in self.shapes])

    def load(self, flat: np.ndarray) -> RecurrentModel:
        """Take weights as given by :meth:`flat`."""
        at = 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at : at + size].reshape(shape).astype(np.float32))
            at += size
        return self

    def _step(self, gates: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        k = self.hidden
        inner = h @ self.state
        zr = 0.5 + 0.5 * np.tanh(0.5 * (gates[:, : 2 * k] + inner[:, : 2 * k]))
        z, r = zr[:, :k], zr[:, k:]
        new = np.tanh(gates[:, 2 * k :] + r * inner[:, 2 * k :])
        return h + z * (new - h), z, r, new, inner[:, 2 * k :]

    def _output(self, h: np.ndarray, tokens: np.ndarray, learn: bool) -> tuple:
        """Log probability of each token (of its class, for rare words), and the gradients if ``learn``."""
        h = np.concatenate([h, np.ones((len(h), 1), np.float32)], axis=1)
        frequent = tokens < self.vocabulary
        kind = np.where(frequent, ENDINGS + tokens // CLASS_WORDS, tokens - self.vocabulary)
        rows = np.arange(len(h))
        p, logs = _log_softmax(h @ self.classes, rows, kind, learn)
        grads = {}
        if learn:
            p[rows, kind] -= 1
            grads["classes"] = h.T @ p
            back = p @ self.classes.T
            grads["words"] = np.zeros_like(self.words)
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(ENDINGS, self.classes.shape[1] + 1))
        for g, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            if a < b:
                at = order[a:b]
                mine, word = h[at], tokens[at] % CLASS_WORDS
                p, own = _log_softmax(mine @ self.words[g], np.arange(b - a), word, learn)
                logs[at] += own
                if learn:
                    p[np.arange(b - a), word] -= 1
                    grads["words"][g] = mine.T @ p
                    back[at] += p @ self.words[g].T
        return logs, grads, back[:, :-1] if learn else None

    def train(self, documents: Sequence[np.ndarray], start: int, rate: float = 0.01, lanes: int = 256) -> int:
        """One pass of truncated backpropagation over documents (arrays of token numbers); returns the tokens seen."""
        if not documents:
            return 0
        stream = np.concatenate(documents)
        fresh = np.zeros(len(stream), bool)
        fresh[np.cumsum([0] + [len(d) for d in documents[:-1]])] = True
        before = np.where(fresh, start, np.roll(stream, 1))
        lanes = max(1, min(lanes, len(stream) // _WINDOW))
        steps = len(stream) // lanes
        cut = [x[: steps * lanes].reshape(lanes, steps).T for x in (stream, before, ~fresh)]
        memory = {n: np.full(s, 1e-6, np.float32) for n, s in self.shapes.items()}
        h = np.zeros((lanes, self.hidden), np.float32)
        for a in range(0, steps, _WINDOW):
            tokens, given, keep = (x[a : a + _WINDOW] for x in cut)
            h, grads = self._window(tokens, given, keep[:, :, None].astype(np.float32), h)
            for name, g in grads.items():
                g /= tokens.shape[1]
                m = memory[name]
                m *= 0.98
                m += 0.02 * g * g
                g *= rate
                g /= np.sqrt(m) + np.float32(1e-4)
                setattr(self, name, getattr(self, name) - g)
        return len(stream)

    def _window(self, tokens, given, keep, h) -> tuple[np.ndarray, dict]:
        gates, k, states = self.inputs[given], self.hidden, []
        # The state before each step and the step's z, r, new state and inner candidate.
        saved = np.empty((5, *gates.shape[:2], k), np.float32)
        for t in range(len(gates)):
            h = h * keep[t]
            out, *rest = self._step(gates[t], h)
            saved[0, t] = h
            for i, x in enumerate(rest, start=1):
                saved[i, t] = x
            states.append(out)
            h = out
        _, grads, back = self._output(np.concatenate(states), tokens.ravel(), True)
        back = back.reshape(len(tokens), -1, k)
        held, z, r, new, inner = saved
        stays = 1 - z
        by_new, by_z, by_r = z * (1 - new * new), (new - held) * z * stays, inner * r * (1 - r)
        inputs, inside = np.empty_like(gates), np.empty_like(gates)
        later = np.zeros_like(h)
        for t in range(len(tokens) - 1, -1, -1):
            later += back[t]
            row = inputs[t]
            d_new = later * by_new[t]
            row[:, :k] = later * by_z[t]
            row[:, k : 2 * k] = d_new * by_r[t]
            row[:, 2 * k :] = d_new
            inside[t, :, : 2 * k] = row[:, : 2 * k]
            inside[t, :, 2 * k :] = d_new * r[t]
            later = (later * stays[t] + inside[t] @ self.state.T) * keep[t]
        grads["state"] = held.reshape(-1, k).T @ inside.reshape(-1, 3 * k)
        flat = given.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        grads["inputs"] = np.zeros_like(self.inputs)
        grads["inputs"][flat[order][first]] = np.add.reduceat(inputs.reshape(len(flat), -1)[order], first, axis=0)
        return h, grads

    def log_likelihoods(self, documents: Sequence[np.ndarray], start: int) -> np.ndarray:
        """Natural log probability of each whole document, with rare words counted as their class.

        Documents run side by side in lanes, one after the other within a lane, so none is cut or padded much.
        """
        sizes = np.array([len(d) for d in documents], np.int64)
        out = np.zeros(len(documents))
        if not sizes.sum():
            return out
        height = max(int(sizes.max()), 512)
        lanes: list[list[int]] = []
        filled: list[int] = []
        open_lane = 0
        for i in np.argsort(-sizes, kind="stable").tolist():
            while open_lane < len(lanes) and filled[open_lane] + sizes[i] > height:
                open_lane += 1
            if open_lane == len(lanes):
                lanes.append([])
                filled.append(0)
            lanes[open_lane].append(i)
            filled[open_lane] += int(sizes[i])
        order = np.argsort(-np.array(filled), kind="stable")
        tokens = np.zeros((height, len(lanes)), np.int32)
        given = np.full((height, len(lanes)), start, np.int32)
        owner = np.full((height, len(lanes)), -1, np.int32)
        fresh = np.zeros((height, len(lanes)), bool)
        for lane, k in enumerate(order.tolist()):
            at = 0
            for i in lanes[k]:
                d = documents[i]
                tokens[at : at + len(d), lane] = d
                given[at + 1 : at + len(d), lane] = d[:-1]
                owner[at : at + len(d), lane] = i
                fresh[at, lane] = True
                at += len(d)
        running = np.sort(np.array(filled))
        h = np.zeros((len(lanes), self.hidden), np.float32)
        for a in range(0, height, _WINDOW):
            # Lanes are ordered by length, so those still running come first.
            n = len(lanes) - int(np.searchsorted(running, a, "right"))
            if not n:
                break
            h, states = h[:n], []
            for x, f in zip(self.inputs[given[a : a + _WINDOW, :n]], fresh[a : a + _WINDOW, :n], strict=True):
                if f.any():
                    h = np.where(f[:, None], np.float32(0), h)
                h = self._step(x, h)[0]
                states.append(h)
            logs, _, _ = self._output(np.concatenate(states), tokens[a : a + _WINDOW, :n].ravel(), False)
            whose = owner[a : a + _WINDOW, :n].ravel()
            real = whose >= 0
            out += np.bincount(whose[real], logs[real], minlength=len(out))
        return out


def _log_softmax(z: np.ndarray, rows: np.ndarray, at: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (if ``learn``), and the log probability of one entry of each row."""
    z -= z.max(axis=1, keepdims=True)
    chosen = z[rows, at]
    np.exp(z, out=z)
    total = z @ np.ones(z.shape[1], z.dtype)
    if learn:
        z /= total[:, None]
    return z, chosen - np.log(total)
