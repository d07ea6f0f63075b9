"""A bidirectional LSTM over characters with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

from tillroll.llm.adam import Adam

CHARACTERS = 130  # padding, ASCII from 1, all others
Weights = dict[str, np.ndarray]


def character_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (np.minimum(codes, CHARACTERS - 2) + 1).astype(np.int16)


def new_weights(tags: int, hidden: int = 12, seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    both = {f"{name}{way}": normal(size, 4 * hidden) for way in "<>" for name, size in (("enter", CHARACTERS), ("carry", hidden))}
    return both | {"leave": normal(2 * hidden, tags), "follow": np.zeros((tags, tags), np.float32)}


def _lstm(enter: np.ndarray, carry: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, list]:
    n = len(carry)
    out = np.empty((*seen.shape, n), carry.dtype)
    state = cell = np.zeros((seen.shape[1], n), carry.dtype)
    kept = []
    for t, now in enumerate(seen):
        raw = enter[now] + state @ carry
        gates = np.tanh(raw[:, : 3 * n] * 0.5) * 0.5 + 0.5
        new = np.tanh(raw[:, 3 * n :])
        before, old = state, cell
        cell = gates[:, n : 2 * n] * old + gates[:, :n] * new
        shown = np.tanh(cell)
        state = gates[:, 2 * n :] * shown
        kept.append((before, old, gates, new, shown))
        out[t] = state
    return out, kept


def _lstm_slopes(carry: np.ndarray, seen: np.ndarray, kept: list, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(carry)
    entering = np.empty((*seen.shape, 4 * n), carry.dtype)
    d_carry = np.zeros_like(carry)
    later, d_cell = np.zeros_like(back[0]), np.zeros_like(back[0])
    for t in range(len(seen) - 1, -1, -1):
        before, old, gates, new, shown = kept[t]
        take, keep, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        d = back[t] + later
        d_cell = d_cell + d * show * (1 - shown * shown)
        d_gates = np.concatenate([d_cell * new, d_cell * old, d * shown], axis=1) * gates * (1 - gates)
        entering[t] = np.concatenate([d_gates, d_cell * take * (1 - new * new)], axis=1)
        d_carry += before.T @ entering[t]
        later, d_cell = entering[t] @ carry.T, d_cell * keep
    d_enter = np.zeros((CHARACTERS, 4 * n), carry.dtype)
    np.add.at(d_enter, seen.ravel(), entering.reshape(-1, 4 * n))
    return d_enter, d_carry


def emissions(weights: Weights, seen: np.ndarray) -> np.ndarray:
    """Tag scores (time x lane x tag) for windows of character ids (time x lane)."""
    ahead, _ = _lstm(weights["enter>"], weights["carry>"], seen)
    behind, _ = _lstm(weights["enter<"], weights["carry<"], seen[::-1])
    return np.concatenate([ahead, behind[::-1]], axis=2) @ weights["leave"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def slopes(weights: Weights, seen: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the windows' tags under the CRF, and its slopes."""
    ahead, kept_ahead = _lstm(weights["enter>"], weights["carry>"], seen)
    behind, kept_behind = _lstm(weights["enter<"], weights["carry<"], seen[::-1])
    states, follow = np.concatenate([ahead, behind[::-1]], axis=2), weights["follow"]
    scores = states @ weights["leave"]
    steps, lanes, k = scores.shape
    past, rest = np.empty_like(scores), np.zeros_like(scores)
    past[0] = scores[0]
    for t in range(1, steps):
        past[t] = scores[t] + _log_sum(past[t - 1][:, :, None] + follow, 1)
    for t in range(steps - 2, -1, -1):
        rest[t] = _log_sum(follow + (scores[t + 1] + rest[t + 1])[:, None, :], 2)
    total = _log_sum(past[-1], 1)
    chances = np.exp(past + rest - total[:, None])
    pairs = np.exp(past[:-1, :, :, None] + follow + (scores[1:] + rest[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    true = np.take_along_axis(scores, tags[:, :, None], 2).sum() + follow[tags[:-1], tags[1:]].sum()
    d_scores = (chances - np.eye(k, dtype=scores.dtype)[tags]) / lanes
    back = d_scores @ weights["leave"].T
    n = back.shape[2] // 2
    out = {"leave": np.tensordot(states, d_scores, ((0, 1), (0, 1))), "follow": pairs / lanes}
    out["enter>"], out["carry>"] = _lstm_slopes(weights["carry>"], seen, kept_ahead, back[:, :, :n])
    out["enter<"], out["carry<"] = _lstm_slopes(weights["carry<"], seen[::-1], kept_behind, back[::-1, :, n:])
    return float(total.sum() - true) / lanes, out


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 400, lanes: int = 96, rate: float = 0.02, seed: int = 1) -> Weights:
    """Fit new weights to labelled windows (window x time)."""
    rng, weights = np.random.default_rng(seed), new_weights(kinds)
    adam = Adam(weights, rate, clip=5.0)
    for step in range(steps if len(windows) else 0):
        adam.rate = rate * (1 - step / steps)
        rows = rng.integers(0, len(windows), lanes)
        adam.update(slopes(weights, windows[rows].T, tags[rows].T)[1])
    return weights


def best_tags(weights: Weights, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The best tag sequence of each run ``starts[i]`` to ``starts[i + 1]`` of ``scores`` (place x tag)."""
    follow = weights["follow"]
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = starts[:-1][order], lengths[order]
    came_from = np.zeros(scores.shape, np.int8)
    best = scores.copy()
    for t in range(1, int(lengths[0]) if len(lengths) else 0):
        places = begins[: int(np.searchsorted(-lengths, -t, side="left"))] + t
        ways = best[places - 1][:, :, None] + follow
        came_from[places] = ways.argmax(axis=1)
        best[places] += ways.max(axis=1)
    tags = np.zeros(len(scores), np.int8)
    ends = begins + lengths - 1
    tags[ends] = best[ends].argmax(axis=1)
    for t in range(1, int(lengths[0]) if len(lengths) else 0):
        places = ends[: int(np.searchsorted(-lengths, -t, side="left"))] - t
        tags[places] = came_from[places + 1, tags[places + 1]]
    return tags
