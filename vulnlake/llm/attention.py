"""A small causal self-attention model in numpy, over classes of subwords.

The model sees windows: ``CONTEXT`` earlier subwords, then ``SCORED`` subwords that it
predicts, each from what stands before it. Windows overlap by the context, so every
subword of a text is predicted exactly once. Counts of neighbouring classes over the whole
corpus are the starting point of each prediction, attention adds what the rest of the
window says.
"""

from __future__ import annotations

import numpy as np

CONTEXT, SCORED = 16, 48
WIDTH, HIDDEN, BATCH = 24, 48, 16
SHAPES = {"own": (-1, WIDTH), "before": (-1, WIDTH), "place": (CONTEXT + SCORED, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "inner": (WIDTH, HIDDEN), "outer": (HIDDEN, WIDTH), "output": (WIDTH, -1)}
VISIBLE = (np.arange(CONTEXT + SCORED) <= np.arange(CONTEXT, CONTEXT + SCORED)[:, None]).astype(np.float32)


def first_weights(classes: int) -> dict[str, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(11))
    shapes = {name: tuple(classes if s < 0 else s for s in shape) for name, shape in SHAPES.items()}
    scale = {"own": 0.1, "before": 0.1, "place": 0.1, "query": 1 / WIDTH, "output": 0.1, "outer": 0.5 * HIDDEN**-0.5}
    return {name: (random.normal(size=shape) * scale.get(name, WIDTH**-0.5)).astype(np.float32) for name, shape in shapes.items()}


def _row_sums(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    out = np.zeros((rows, values.shape[1]), np.float32)
    out[index[first]] = np.add.reduceat(values[order], first)
    return out


class Attention:
    """The weights with the log-odds of each class after each other one, ``neighbours``."""

    def __init__(self, weights: dict[str, np.ndarray], neighbours: np.ndarray):
        self.weights, self.neighbours = weights, neighbours

    def log_chances(self, inputs: np.ndarray, targets: np.ndarray, opening: np.ndarray, slopes: np.ndarray | None = None):
        """Natural log of the chance of every target; with ``slopes`` (a weight for each target) also the gradients.

        ``inputs`` holds the class before each place of a window. Where a text is ``opening``,
        its context is empty and hidden from attention.
        """
        w = self.weights
        before = np.zeros_like(inputs)
        before[:, 1:] = inputs[:, :-1]
        state = w["own"][inputs]
        state += w["before"][before]
        state += w["place"]
        late = state[:, CONTEXT:]
        query, key, value = late @ w["query"], state @ w["key"], state @ w["value"]
        look = query @ key.transpose(0, 2, 1)
        np.exp(look, out=look)
        look *= VISIBLE
        look[opening, :, :CONTEXT] = 0
        look /= look.sum(-1, keepdims=True)
        seen = late + look @ value
        hidden = np.maximum(seen @ w["inner"], 0)
        final = (seen + hidden @ w["outer"]).reshape(-1, WIDTH)
        chance = final @ w["output"]
        chance += self.neighbours[inputs[:, CONTEXT:].ravel()]
        target = targets.ravel()
        logs = chance[np.arange(len(target)), target]
        np.exp(chance, out=chance)
        total = chance @ np.ones(chance.shape[1], np.float32)
        logs = (logs - np.log(total)).reshape(targets.shape)
        if slopes is None:
            return logs

        chance /= total[:, None]
        chance[np.arange(len(target)), target] -= 1
        chance *= slopes.reshape(-1, 1)
        flat = lambda x: x.reshape(-1, x.shape[-1])
        back = {"output": final.T @ chance}
        d_final = (chance @ w["output"].T).reshape(seen.shape)
        back["outer"] = flat(hidden).T @ flat(d_final)
        d_hidden = (d_final @ w["outer"].T) * (hidden > 0)
        back["inner"] = flat(seen).T @ flat(d_hidden)
        d_seen = d_final + d_hidden @ w["inner"].T
        d_look = d_seen @ value.transpose(0, 2, 1)
        d_value = look.transpose(0, 2, 1) @ d_seen
        d_look = look * (d_look - (d_look * look).sum(-1, keepdims=True))
        d_query, d_key = d_look @ key, d_look.transpose(0, 2, 1) @ query
        back["query"], back["key"], back["value"] = flat(late).T @ flat(d_query), flat(state).T @ flat(d_key), flat(state).T @ flat(d_value)
        d_state = d_key @ w["key"].T + d_value @ w["value"].T
        d_state[:, CONTEXT:] += d_seen + d_query @ w["query"].T
        back["place"] = d_state.sum(0)
        back["own"] = _row_sums(inputs.ravel(), flat(d_state), len(w["own"]))
        back["before"] = _row_sums(before.ravel(), flat(d_state), len(w["before"]))
        return logs, back

    def train(self, windows: np.ndarray, steps: int, rate: float) -> None:
        """Adam steps over ``windows`` in turn, with a rate that falls to zero.

        A window is a row of CONTEXT + SCORED + 1 classes and a 1 if it opens a text. Places
        after the end of a text hold 255 and count for nothing.
        """
        first, second = ({name: np.zeros_like(x) for name, x in self.weights.items()} for _ in range(2))
        for step in range(steps):
            batch = windows[np.arange(step * BATCH, (step + 1) * BATCH) % len(windows)].astype(np.int64)
            opening, classes = batch[:, -1] == 1, batch[:, :-1]
            counts = (classes[:, CONTEXT + 1:] != 255).astype(np.float32)
            classes[classes == 255] = 0
            _, back = self.log_chances(classes[:, :-1], classes[:, CONTEXT + 1:], opening, counts / max(counts.sum(), 1))
            now = rate * min(1, (step + 1) / 50) * (1 - step / steps)
            for name, slope in back.items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.02 * (slope * slope - second[name])
                even = first[name] / (1 - 0.9**(step + 1)), second[name] / (1 - 0.98**(step + 1))
                self.weights[name] = (self.weights[name] - now * even[0] / (np.sqrt(even[1]) + 1e-8)).astype(np.float32)
