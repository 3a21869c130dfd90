"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Long texts are read in overlapping windows. Each window is decoded on its own, and every character
takes its tag from the window in whose middle half it lies, so that one sequence of tags results
for the whole text, each with context on both sides.
"""

from collections.abc import Sequence

import numpy as np

LENGTH, STRIDE = 64, 32
MARGIN = (LENGTH - STRIDE) // 2
SYMBOLS = 97  # printable ASCII, other characters, padding
OTHER, PADDING = 95, 96


def encode(text: str) -> np.ndarray:
    """A symbol per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where((points >= 32) & (points < 127), points - 32, OTHER).astype(np.int64)


def windows(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows at ``starts`` minus the margin, padded at the text's ends."""
    padded = np.concatenate([np.full(MARGIN, PADDING), symbols, np.full(LENGTH, PADDING)])
    return padded[starts[:, None] + np.arange(LENGTH)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


class Tagger:
    """Tags characters with 0 (nothing) to ``tags - 1``."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7, weights: dict | None = None):
        self.hidden = hidden
        if weights is not None:
            self.p = weights
            return
        draw = np.random.default_rng(seed)
        new = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.p = {
            "symbol": new(2, SYMBOLS, 4 * hidden, scale=0.3),  # one table per direction
            "state": new(2, hidden, 4 * hidden, scale=hidden ** -0.5),
            "emit": new(2 * hidden, tags, scale=0.2), "bias": np.zeros(tags, np.float32),
            "move": np.zeros((tags, tags), np.float32),
        }
        self.p["symbol"][:, :, hidden:2 * hidden] += 1.0  # remember at first

    def _read(self, x: np.ndarray, keep: bool = False):
        """Hidden states of both directions, (steps, 2, windows, hidden); the second runs back."""
        n, steps, h = len(x), x.shape[1], self.hidden
        both = np.stack([x, x[:, ::-1]])
        state = cell = np.zeros((2, n, h), np.float32)
        out, seen = np.empty((steps, 2, n, h), np.float32), []
        for t in range(steps):
            z = state @ self.p["state"]
            z[0] += self.p["symbol"][0][both[0, :, t]]
            z[1] += self.p["symbol"][1][both[1, :, t]]
            gates = _sigmoid(z[..., :3 * h])
            i, f, o, g = (gates[..., :h], gates[..., h:2 * h], gates[..., 2 * h:],
                          np.tanh(z[..., 3 * h:]))
            last, cell = cell, f * cell + i * g
            squashed = np.tanh(cell)
            if keep:
                seen.append((state, last, i, f, o, g, squashed))
            state = out[t] = o * squashed
        return out, both, seen

    def _scores(self, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joined = np.concatenate([out[:, 0], out[::-1, 1]], axis=-1)
        return joined, joined @ self.p["emit"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        _, emit = self._scores(self._read(x)[0])
        best, back = emit[0], []
        for e in emit[1:]:
            paths = best[:, :, None] + self.p["move"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + e
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(back) - 1, -1, -1):
            tags[:, t] = np.take_along_axis(back[t], tags[:, t + 1, None].astype(np.int64), 1)[:, 0]
        return tags

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of the tags ``y``, per window."""
        h, n, steps = self.hidden, *x.shape
        out, both, seen = self._read(x, keep=True)
        joined, emit = self._scores(out)
        emit, move = emit.astype(np.float64), self.p["move"].astype(np.float64)
        total = lambda a, axis: np.logaddexp.reduce(a, axis=axis)
        ahead, behind = [emit[0]], [np.zeros_like(emit[0])]
        for t in range(1, steps):
            ahead.append(total(ahead[-1][:, :, None] + move, 1) + emit[t])
            behind.append(total(move + (emit[steps - t] + behind[-1])[:, None, :], 2))
        behind = behind[::-1]
        norm = total(ahead[-1], 1)
        d_emit = np.exp(np.stack(ahead) + np.stack(behind) - norm[:, None])
        d_emit[np.arange(steps)[:, None], np.arange(n), y.T] -= 1.0
        d_move = np.zeros_like(move)
        for t in range(1, steps):
            pair = (ahead[t - 1][:, :, None] + move + (emit[t] + behind[t])[:, None, :]
                    - norm[:, None, None])
            d_move += np.exp(pair).sum(axis=0)
        np.add.at(d_move, (y[:, :-1], y[:, 1:]), -1.0)

        d_emit = (d_emit / n).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        grad["move"] += (d_move / n).astype(np.float32)
        grad["bias"] += d_emit.sum(axis=(0, 1))
        grad["emit"] += np.einsum("tnh,tnk->hk", joined, d_emit)
        d_joined = d_emit @ self.p["emit"].T
        d_out = np.stack([d_joined[..., :h], d_joined[::-1, :, h:]], axis=1)
        d_state = d_cell = np.zeros((2, n, h), np.float32)
        for t in range(steps - 1, -1, -1):
            state, last, i, f, o, g, squashed = seen[t]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * o * (1 - squashed ** 2)
            dz = np.concatenate([d_cell * g * i * (1 - i), d_cell * last * f * (1 - f),
                                 d_state * squashed * o * (1 - o), d_cell * i * (1 - g ** 2)], -1)
            grad["state"] += state.transpose(0, 2, 1) @ dz
            for side in (0, 1):
                np.add.at(grad["symbol"][side], both[side, :, t], dz[side])
            d_state, d_cell = dz @ self.p["state"].transpose(0, 2, 1), d_cell * f
        return grad

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 350, batch: int = 64,
            rate: float = 0.02) -> "Tagger":
        """Train on windows ``x`` and their tags ``y`` with Adam, at a falling rate."""
        draw = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(x), batch)
            for k, g in self._gradient(x[rows], y[rows]).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                a, b = first[k] / (1 - 0.9 ** step), second[k] / (1 - 0.99 ** step)
                self.p[k] -= rate * (1 - step / (steps + 1)) * a / (np.sqrt(b) + 1e-6)
        return self

    def tag(self, texts: Sequence[str], places: Sequence[np.ndarray],
            at_once: int = 4096) -> list[np.ndarray]:
        """Tags of each text's characters; ``places`` are the characters that need reading.

        Characters in a stretch without such places get tag 0.
        """
        tags = [np.zeros(len(t), np.int8) for t in texts]
        cells = [np.unique(np.concatenate([p // STRIDE + k for k in (-1, 0, 1)]))
                 for p in places]
        cells = [c[(c >= 0) & (c * STRIDE < len(t))] for c, t in zip(cells, texts, strict=True)]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in cells])
        if not len(owner):
            return tags
        starts = np.concatenate(cells) * STRIDE
        x = np.concatenate([windows(encode(t), c * STRIDE)
                            for t, c in zip(texts, cells, strict=True) if len(c)])
        for k in range(0, len(x), at_once):
            middle = self.decode(x[k:k + at_once])[:, MARGIN:MARGIN + STRIDE]
            for i, start, part in zip(owner[k:], starts[k:], middle, strict=False):
                tags[i][start:start + STRIDE] = part[:len(tags[i]) - start]
        return tags
