"""A gated recurrent network over sequences of word classes, in numpy."""

from __future__ import annotations

import numpy as np

from tillroll.llm.adam import Adam

Weights = dict[str, np.ndarray]


def new_weights(classes: int, hidden: int = 32, seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    return {"enter": normal(classes, 3 * hidden), "carry": normal(hidden, 3 * hidden), "leave": normal(hidden, classes), "bias": np.zeros(classes, np.float32)}


def forward(weights: Weights, seen: np.ndarray, state: np.ndarray, goes_on: np.ndarray | None = None) -> tuple[np.ndarray, list]:
    """States (unit x time x lane) after each of ``seen`` (time x lane), and what ``slopes`` needs.

    ``state`` (unit x lane) is what was before. Where ``goes_on`` is 0, a new text
    begins and the lane's state is cleared first. Lanes lie side by side in memory.
    """
    n = len(state)
    halved = np.repeat(np.array([0.5, 1], state.dtype), [2 * n, n])[:, None]  # a gate is (1 + tanh(x / 2)) / 2
    enter, carry = (np.multiply(weights[k].T, halved, order="C") for k in ("enter", "carry"))
    states, kept = np.empty((n, *seen.shape), state.dtype), []
    for t, now in enumerate(seen):
        if goes_on is not None:
            state = state * goes_on[t]
        entering, carried = enter.take(now, axis=1), carry @ state
        gates = np.tanh(entering[: 2 * n] + carried[: 2 * n])
        gates += 1
        gates *= 0.5
        update, reset, carried = gates[:n], gates[n:], carried[2 * n :]
        new = np.tanh(entering[2 * n :] + reset * carried)
        kept.append((state, update, reset, new, carried))
        state = new + update * (state - new)
        states[:, t] = state
    return states, kept


def _scores(weights: Weights, states: np.ndarray) -> np.ndarray:
    """Scores of each class (class x time and lane), the highest of each place being 0."""
    scores = weights["leave"].T.copy() @ states.reshape(len(states), -1)
    scores += weights["bias"][:, None]
    scores -= scores.max(axis=0)
    return scores


def log_chances(weights: Weights, states: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Natural log of the chance that the network gives to each ``following`` class."""
    scores = _scores(weights, states)
    picked = scores[following.ravel(), np.arange(following.size)]
    return (picked - np.log(np.exp(scores, out=scores).sum(axis=0))).reshape(following.shape)


def slopes(weights: Weights, seen: np.ndarray, following: np.ndarray, state: np.ndarray, goes_on: np.ndarray) -> tuple[float, Weights, np.ndarray]:
    """Mean loss over a window, its slopes by back-propagation within the window, and the last state."""
    states, kept = forward(weights, seen, state, goes_on)
    n, flat = len(state), states.reshape(len(state), -1)
    chances = _scores(weights, states)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=0)
    wanted, places = following.ravel(), np.arange(following.size)
    loss = -float(np.log(chances[wanted, places] + 1e-30).mean())
    chances[wanted, places] -= 1
    chances /= following.size
    back = (weights["leave"] @ chances).reshape(states.shape)
    entering, carrying = np.empty((2, 3 * n, *seen.shape), state.dtype)
    later = np.zeros_like(state)
    for t in range(len(seen) - 1, -1, -1):
        before, update, reset, new, carried = kept[t]
        d = back[:, t] + later
        d_new = d * (1 - update) * (1 - new * new)
        d_reset = d_new * reset
        d_carried = np.concatenate([d * (before - new) * update * (1 - update), d_reset * carried * (1 - reset), d_reset])
        carrying[:, t] = d_carried
        entering[: 2 * n, t], entering[2 * n :, t] = d_carried[: 2 * n], d_new
        later = (d * update + weights["carry"] @ d_carried) * goes_on[t]
    befores = np.stack([k[0] for k in kept], axis=1).reshape(n, -1)
    out = {"leave": (chances @ flat.T).T, "bias": chances.sum(axis=1), "carry": (carrying.reshape(3 * n, -1) @ befores.T).T}
    out["enter"] = np.zeros_like(weights["enter"])
    order = np.argsort(seen, axis=None, kind="stable")
    classes, first = np.unique(seen.ravel()[order], return_index=True)
    out["enter"][classes] = np.add.reduceat(entering.reshape(3 * n, -1).take(order, axis=1), first, axis=1).T
    return loss, out, states[:, -1]


def train(adam: Adam, classes: np.ndarray, starts: np.ndarray, end: int, lanes: int = 128, window: int = 32) -> None:
    """One pass over texts laid end to end, each closed by class ``end``; ``starts`` says where they begin.

    The stream is cut into lanes that run side by side; a few of its first classes
    fill up the last lane. Back-propagation is truncated to a window, while the
    state goes on into the next one.
    """
    lanes = max(1, min(lanes, len(classes) // window))
    length = -(-len(classes) // lanes)
    before = np.concatenate([[end], classes[:-1]])
    goes_on = np.ones(len(classes), np.float32)
    goes_on[starts] = 0
    by_time = lambda x: np.ascontiguousarray(np.resize(x, (lanes, length)).T)
    seen, following, goes_on = by_time(before), by_time(classes), by_time(goes_on)
    state = np.zeros((len(adam.weights["carry"]), lanes), np.float32)
    for t in range(0, length, window):
        part = slice(t, t + window)
        _, found, state = slopes(adam.weights, seen[part], following[part], state, goes_on[part])
        adam.update(found)


def score(weights: Weights, classes: np.ndarray, starts: np.ndarray, end: int, cells: int = 8_000) -> np.ndarray:
    """Natural log of each text's chance: its classes in ``starts[i]`` to ``starts[i + 1]``.

    Texts run side by side, longest first, in windows that hand their state on.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    lengths, begins = lengths[order], starts[:-1][order]
    before = np.concatenate([[end], classes[:-1]])
    before[begins] = end
    total = np.zeros(len(order))
    state = np.zeros((len(weights["carry"]), len(order)), np.float32)
    t = 0
    while active := int(np.searchsorted(-lengths, -t, side="left")):
        steps = min(max(1, cells // active), int(lengths[0]) - t)
        places = begins[:active] + t + np.arange(steps)[:, None]
        inside = places < begins[:active] + lengths[:active]
        places = np.where(inside, places, 0)
        states, _ = forward(weights, before[places], state[:, :active])
        total[:active] += np.where(inside, log_chances(weights, states, classes[places]), 0).sum(axis=0)
        state = states[:, -1]
        t += steps
    out = np.empty(len(order))
    out[order] = total
    return out
