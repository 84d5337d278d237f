"""A character tagger: a bidirectional LSTM with CRF transitions, trained in numpy."""

from __future__ import annotations

import numpy as np

#: Character classes: ASCII as it is, one class for everything beyond, 0 for padding.
CLASSES = 129


def char_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 128, points, 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class CharTagger:
    """Tags each character of equally long windows; ``weights`` is all it needs to be sent to executors."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        for side in ("ahead", "back"):
            # A class's row holds its input weights and the bias, so no multiplication is needed.
            self.weights[f"{side}_in"] = draw(CLASSES, 4 * hidden)
            self.weights[f"{side}_in"][:, hidden : 2 * hidden] += 1
            self.weights[f"{side}_state"] = draw(hidden, 4 * hidden)

    def _run(self, windows: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states in reading order of the side, and what the gradient needs."""
        h = c = np.zeros((len(windows), self.hidden), np.float32)
        states, steps = [], []
        inputs, recurrent = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        for t in range(windows.shape[1]):
            gates = inputs[windows[:, t]] + h @ recurrent
            n = self.hidden
            opened = _sigmoid(gates[:, : 3 * n])
            i, f, o, g = opened[:, :n], opened[:, n : 2 * n], opened[:, 2 * n :], np.tanh(gates[:, 3 * n :])
            before, c, last = c, f * c + i * g, h
            squashed = np.tanh(c)
            h = o * squashed
            states.append(h)
            steps.append((i, f, o, g, before, squashed, last))
        return np.stack(states, axis=1), steps

    def scores(self, windows: np.ndarray) -> np.ndarray:
        return self._scores(windows)[0]

    def _scores(self, windows: np.ndarray):
        ahead, steps_ahead = self._run(windows, "ahead")
        back, steps_back = self._run(windows[:, ::-1], "back")
        both = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, steps_ahead, steps_back

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most probable tags of each window."""
        scores, move = self.scores(windows), self.weights["move"]
        best, came = scores[:, 0], []
        for t in range(1, windows.shape[1]):
            options = best[:, :, None] + move
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of the tags."""
        scores, both, *steps = self._scores(windows)
        move, length, rows = self.weights["move"], windows.shape[1], np.arange(len(windows))
        total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
        forward, backward = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            forward.append(total(forward[-1][:, :, None] + move, 1) + scores[:, t])
            backward.append(total(move + (scores[:, length - t] + backward[-1])[:, None, :], 2))
        backward.reverse()
        norm = total(forward[-1], 1)
        slope = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - norm[:, None, None])
        slope[rows[:, None], np.arange(length), tags] -= 1
        slope /= len(windows)
        moves = np.zeros_like(move)
        for t in range(1, length):
            pair = forward[t - 1][:, :, None] + move + (scores[:, t] + backward[t])[:, None, :] - norm[:, None, None]
            moves += np.exp(pair).sum(axis=0)
        np.subtract.at(moves, (tags[:, :-1], tags[:, 1:]), 1)
        out = {
            "out": np.einsum("bth,btk->hk", both, slope), "bias": slope.sum(axis=(0, 1)), "move": moves / len(windows),
        }
        states = slope @ self.weights["out"].T
        n = self.hidden
        for side, step, part, text in (("ahead", steps[0], states[:, :, :n], windows), ("back", steps[1], states[:, ::-1, n:], windows[:, ::-1])):
            recurrent = self.weights[f"{side}_state"]
            into, again = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(recurrent)
            dh = dc = np.zeros((len(windows), n), np.float32)
            for t in reversed(range(length)):
                i, f, o, g, before, squashed, last = step[t]
                dh = dh + part[:, t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate(
                    [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                np.add.at(into, text[:, t], gates)
                again += last.T @ gates
                dh, dc = gates @ recurrent.T, dc * f
            out[f"{side}_in"], out[f"{side}_state"] = into, again
        return out

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.05, seed: int = 0) -> None:
        """Fit the weights with Adam on random batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            for name, slope in self._gradient(windows[pick], tags[pick]).items():
                slope = np.clip(slope, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                self.weights[name] -= (rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
