"""A character tagger in numpy: a bidirectional LSTM with CRF transitions.

Characters are read in windows of fixed length. Two LSTMs, one from each end,
turn every character into a state; a linear layer gives scores for its tag, and a
table of transitions scores neighbouring tags. Training maximises the likelihood
of whole tag sequences; decoding finds the best one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = 129  # ASCII characters, and one class for letters beyond


@dataclass(frozen=True)
class Tagger:
    """Weights; the first axis of the LSTM arrays is the direction."""

    inputs: np.ndarray  # (2, CLASSES, 4 * size): gate inputs of each character
    states: np.ndarray  # (2, size, 4 * size)
    tags: np.ndarray  # (2, size, tags)
    bias: np.ndarray  # (tags,)
    moves: np.ndarray  # (tags, tags)


def new_tagger(tags: int, size: int, rng: np.random.Generator) -> Tagger:
    inputs = rng.normal(0, 0.3, (2, CLASSES, 4 * size))
    inputs[..., size:2 * size] += 1.0  # forget gates start open
    draw = [inputs, rng.normal(0, size ** -0.5, (2, size, 4 * size)), rng.normal(0, size ** -0.5, (2, size, tags)),
            np.zeros(tags), np.zeros((tags, tags))]
    return Tagger(*[d.astype(np.float32) for d in draw])


def _both_ways(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[:, ::-1]])


def _run(model: Tagger, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States ``(2, windows, length, size)``, each direction in reading order; ``keep`` takes what training needs."""
    size = model.states.shape[1]
    read = _both_ways(windows)
    ways = np.arange(2)[:, None]
    state = np.zeros((2, len(windows), size), np.float32)
    cell = np.zeros_like(state)
    out = np.empty((2, len(windows), windows.shape[1], size), np.float32)
    for t in range(windows.shape[1]):
        gates = model.inputs[ways, read[:, :, t]] + state @ model.states
        gates[..., :3 * size] *= 0.5  # a sigmoid is a tanh of half its input
        np.tanh(gates, out=gates)
        gates[..., :3 * size] *= 0.5
        gates[..., :3 * size] += 0.5
        old = cell
        cell = gates[..., size:2 * size] * old + gates[..., :size] * gates[..., 3 * size:]
        bent = np.tanh(cell)
        if keep is not None:
            keep.append((gates, old, bent, state))
        state = gates[..., 2 * size:3 * size] * bent
        out[:, :, t] = state
    return out


def _scores(model: Tagger, states: np.ndarray) -> np.ndarray:
    """Tag scores ``(windows, length, tags)``."""
    return states[0] @ model.tags[0] + (states[1] @ model.tags[1])[:, ::-1] + model.bias


def decode(model: Tagger, windows: np.ndarray) -> np.ndarray:
    """The best tag sequence of each window."""
    scores = _scores(model, _run(model, windows))
    best = scores[:, 0]
    came = np.zeros((windows.shape[1], *best.shape), np.int8)
    for t in range(1, windows.shape[1]):
        tried = best[:, :, None] + model.moves
        came[t] = tried.argmax(1)
        best = tried.max(1) + scores[:, t]
    out = np.zeros(windows.shape, np.int8)
    out[:, -1] = best.argmax(1)
    rows = np.arange(len(windows))
    for t in range(windows.shape[1] - 1, 0, -1):
        out[:, t - 1] = came[t][rows, out[:, t]]
    return out


def _sequence_gradient(model: Tagger, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log likelihood by the scores and the transitions."""
    count, length, kinds = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    moves = np.exp(model.moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        step = (ahead[:, t - 1] @ moves) * local[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
        behind[:, t] = step / step.sum(1, keepdims=True)
    single = ahead * behind
    single /= single.sum(2, keepdims=True)
    right = local[:, 1:] * behind[:, 1:]
    total = np.einsum("nti,ij,ntj->nt", ahead[:, :-1], moves, right, optimize=True)
    pairs = moves * np.einsum("nti,ntj->ij", ahead[:, :-1] / total[..., None], right, optimize=True)
    np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
    single[np.arange(count)[:, None], np.arange(length), tags] -= 1
    return single / count, pairs / count


def gradient(model: Tagger, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Gradients in the order of the model's fields."""
    size = model.states.shape[1]
    kept: list = []
    states = _run(model, windows, kept)
    by_score, by_move = _sequence_gradient(model, _scores(model, states), tags)
    way_scores = _both_ways(by_score)
    by_tag = np.einsum("wnts,wntk->wsk", states, way_scores, optimize=True)
    by_state = way_scores @ model.tags.transpose(0, 2, 1)[:, None]
    by_gate = np.empty((*states.shape[:3], 4 * size), np.float32)
    back_state, back_cell = np.zeros_like(states[:, :, 0]), np.zeros_like(states[:, :, 0])
    by_states = np.zeros_like(model.states)
    for t in range(windows.shape[1] - 1, -1, -1):
        gates, old, bent, before = kept[t]
        enter, forget, leave, new = (gates[..., i * size:(i + 1) * size] for i in range(4))
        back_state = back_state + by_state[:, :, t]
        back_cell = back_cell + back_state * leave * (1 - bent * bent)
        part = by_gate[:, :, t]
        part[..., :size] = back_cell * new * enter * (1 - enter)
        part[..., size:2 * size] = back_cell * old * forget * (1 - forget)
        part[..., 2 * size:3 * size] = back_state * bent * leave * (1 - leave)
        part[..., 3 * size:] = back_cell * enter * (1 - new * new)
        by_states += before.transpose(0, 2, 1) @ part
        back_state = part @ model.states.transpose(0, 2, 1)
        back_cell = back_cell * forget
    by_input = np.zeros_like(model.inputs)
    for way, read in enumerate(_both_ways(windows)):
        order = np.argsort(read, axis=None, kind="stable")
        used, first = np.unique(read.ravel()[order], return_index=True)
        by_input[way, used] = np.add.reduceat(by_gate[way].reshape(-1, 4 * size)[order], first)
    return [by_input, by_states, by_tag, by_score.sum((0, 1)), by_move]


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, *, size: int = 16, epochs: int = 9,
          batch: int = 100, rate: float = 0.02, seed: int = 7) -> Tagger:
    """Fit a tagger on labelled windows (one tag per character) by adaptive gradient steps."""
    rng = np.random.default_rng(seed)
    model = new_tagger(kinds, size, rng)
    fields = [model.inputs, model.states, model.tags, model.bias, model.moves]
    mean, square = [np.zeros_like(f) for f in fields], [np.zeros_like(f) for f in fields]
    steps = epochs * -(-len(windows) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            step += 1
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for f, g, m, s in zip(fields, gradient(model, windows[some], tags[some]), mean, square):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                f -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model
