"""A character tagger: bidirectional LSTM with a conditional random field.

Plain numpy, for windows of equal length. ``fit`` minimises the negative log
likelihood of the whole tag sequence; ``decode`` returns the likeliest one.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharacterTagger:
    """Tags each character of a window, given as small integer codes."""

    def __init__(self, codes: int, tags: int, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "out_bias": np.zeros(tags),
                        "moves": np.zeros((tags, tags))}
        for side in ("left", "right"):
            bias = np.zeros(4 * hidden)
            bias[hidden:2 * hidden] = 1  # remember by default
            self.weights |= {f"{side}_in": rng.normal(0, 0.3, (codes, 4 * hidden)), f"{side}_bias": bias,
                             f"{side}_own": rng.normal(0, 0.2, (hidden, 4 * hidden))}

    def _run(self, side: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over the first axis of ``codes`` (time, windows)."""
        h = self.hidden
        state = cell = np.zeros((codes.shape[1], h))
        states, steps = np.zeros((*codes.shape, h)), []
        w_in, own, bias = (self.weights[f"{side}_{k}"] for k in ("in", "own", "bias"))
        for t, code in enumerate(codes):
            gates = w_in[code] + state @ own + bias
            put, keep, show = (_sigmoid(gates[:, k * h:(k + 1) * h]) for k in range(3))
            new = np.tanh(gates[:, 3 * h:])
            before, cell = (state, cell), keep * cell + put * new
            shown = np.tanh(cell)
            state = states[t] = show * shown
            steps.append((before, put, keep, show, new, shown))
        return states, steps

    def _back(self, side: str, codes: np.ndarray, steps: list, towards: np.ndarray, slopes: dict) -> None:
        own, h = self.weights[f"{side}_own"], self.hidden
        d_state = d_cell = np.zeros((codes.shape[1], h))
        for t in range(len(codes) - 1, -1, -1):
            (state, cell), put, keep, show, new, shown = steps[t]
            d_state = d_state + towards[t]
            d_cell = d_cell + d_state * show * (1 - shown**2)
            d_gates = np.concatenate((d_cell * new * put * (1 - put), d_cell * cell * keep * (1 - keep),
                                      d_state * shown * show * (1 - show), d_cell * put * (1 - new**2)), axis=1)
            np.add.at(slopes[f"{side}_in"], codes[t], d_gates)
            slopes[f"{side}_own"] += state.T @ d_gates
            slopes[f"{side}_bias"] += d_gates.sum(0)
            d_state, d_cell = d_gates @ own.T, d_cell * keep

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        left, left_steps = self._run("left", codes)
        right, right_steps = self._run("right", codes[::-1])
        both = np.concatenate((left, right[::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, left_steps, right_steps

    def _slopes(self, codes: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood."""
        scores, both, left, right = self._scores(codes)
        length, n, moves = len(codes), codes.shape[1], self.weights["moves"]
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[t] += _log_sum(forward[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, length):
            pairs = forward[t - 1][:, :, None] + moves + (scores[t] + backward[t])[:, None, :] - total[:, None, None]
            slopes["moves"] += np.exp(pairs).sum(0)
            np.add.at(slopes["moves"], (gold[t - 1], gold[t]), -1)
        error = np.exp(forward + backward - total[:, None])
        error[np.arange(length)[:, None], np.arange(n), gold] -= 1
        slopes["out"] += np.tensordot(both, error, ((0, 1), (0, 1)))
        slopes["out_bias"] += error.sum((0, 1))
        towards = error @ self.weights["out"].T
        self._back("left", codes, left, towards[:, :, :self.hidden], slopes)
        self._back("right", codes[::-1], right, towards[::-1, :, self.hidden:], slopes)
        return {k: v / n for k, v in slopes.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 64, rate: float = 0.02,
            seed: int = 1) -> CharacterTagger:
        """Adam over random batches of windows (windows, characters)."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(codes), batch)
            slopes = self._slopes(codes[chosen].T, tags[chosen].T)
            norm = np.sqrt(sum((x**2).sum() for x in slopes.values()))
            for k, slope in slopes.items():
                slope = slope * min(1, 5 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] = self.weights[k] - rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (windows, characters)."""
        scores = self._scores(codes.T)[0]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["moves"]
            back.append(ways.argmax(1))
            best = ways.max(1) + scores[t]
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
