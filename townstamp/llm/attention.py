"""A small causal self-attention model of symbol sequences, in numpy.

One attention head and one hidden layer predict the class of the next symbol;
within a class, symbols have fixed shares.  Texts are read in overlapping
windows, so that every symbol is scored once, with context before it.
"""

from __future__ import annotations

import numpy as np

WINDOW, OVERLAP, WIDTH = 24, 4, 24
CAUSAL = np.tril(np.ones((WINDOW, WINDOW), np.float32))
ONES = np.ones(WINDOW, np.float32)
SCALE = np.float32(WIDTH**-0.5)
WINDOWS_AT_ONCE = 64


def neighbours(symbols: np.ndarray, kinds: int) -> np.ndarray:
    """How often each symbol of a stream follows, and comes before, each of the most frequent ones: a row per symbol, laid end to end."""
    common = min(kinds, 256)  # ids are by frequency
    before, after = symbols[:-1].astype(np.int64), symbols[1:].astype(np.int64)
    found = [own[other < common] * 2 * common + other[other < common] + at for own, other, at in ((after, before, 0), (before, after, common))]
    return np.bincount(np.concatenate(found), minlength=2 * common * kinds)


def classes_of(beside: np.ndarray, count: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """Groups symbols that stand beside the same neighbours; ``count``: how often each stands."""
    beside = beside.reshape(len(count), -1).astype(np.float32)
    beside = np.sqrt(beside / np.maximum(beside.sum(1, keepdims=True), 1))
    _, vectors = np.linalg.eigh(beside.T @ beside)
    points = beside @ vectors[:, -min(24, beside.shape[1]) :]
    weight = count.astype(np.float32) ** 0.5
    centres = points[:classes].copy()
    for _ in range(rounds):
        group = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        total = np.bincount(group, weight, len(centres))
        for k in np.flatnonzero(total):
            centres[k] = (points[group == k] * weight[group == k, None]).sum(0) / total[k]
    return group


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each window in a stream of texts of these lengths, and which of them it scores.

    A text's first window scores all its places, later ones those after the overlap.
    """
    ends = np.cumsum(lengths)
    step = WINDOW - OVERLAP
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    places = ((ends - lengths)[text] + nth * step)[:, None] + np.arange(WINDOW)
    scored = (places < ends[text][:, None]) & ((nth == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    return np.minimum(places, ends[text][:, None] - 1), scored


class Attention:
    """Weights by name: token and place vectors, query, key, value, out, hidden, back, guess."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def untrained(cls, kinds: int, classes: int, seed: int = 7) -> Attention:
        random = np.random.default_rng(seed)
        shapes = {
            "token": (kinds, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
            "out": (WIDTH, WIDTH), "hidden": (WIDTH, WIDTH), "back": (WIDTH, WIDTH), "guess": (WIDTH, classes),
        }
        return cls({n: (random.standard_normal(s) * (0.3 if n == "token" else WIDTH**-0.5 / 2)).astype(np.float32) for n, s in shapes.items()})

    def turn(self) -> np.ndarray:
        """What makes a vector into itself, its query, its key and what it adds where it is seen, side by side."""
        return np.hstack([np.eye(WIDTH, dtype=np.float32), self.w["query"] * SCALE, self.w["key"], self.w["value"] @ self.w["out"]])

    def gradients(self, symbols: np.ndarray, following: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of predicting the classes ``following``, and its gradient by weight; ``symbols``: a row per window."""
        w, g, turn, n = self.w, {}, self.turn(), symbols.size
        both = (w["token"] @ turn)[symbols]
        both += w["place"] @ turn
        x, q, k, v = (both[..., at : at + WIDTH] for at in range(0, 4 * WIDTH, WIDTH))
        look = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(look, -30, 30, out=look), out=look)
        look *= CAUSAL
        look /= (look.reshape(-1, WINDOW) @ ONES).reshape(-1, WINDOW, 1)
        h = (look @ v + x).reshape(n, WIDTH)
        up = np.maximum(h @ w["hidden"], 0)
        z = up @ w["back"] + h
        d = z @ w["guess"]
        np.exp(np.clip(d, -60, 60, out=d), out=d)
        d /= d.sum(1, keepdims=True)
        each, right = np.arange(n), following.ravel()
        loss = -np.log(np.maximum(d[each, right], 1e-30)).mean()
        d[each, right] -= 1
        d /= n

        g["guess"] = z.T @ d
        dh = d @ w["guess"].T
        g["back"] = up.T @ dh
        dup = dh @ w["back"].T
        dup *= up > 0
        g["hidden"] = h.T @ dup
        dh += dup @ w["hidden"].T
        seen = dh.reshape(x.shape)
        dlook = seen @ v.transpose(0, 2, 1)
        dlook *= look
        dlook -= look * (dlook.reshape(-1, WINDOW) @ ONES).reshape(-1, WINDOW, 1)
        parts = np.empty((*symbols.shape, 3 * WIDTH), both.dtype)
        parts[..., :WIDTH], parts[..., WIDTH : 2 * WIDTH], parts[..., 2 * WIDTH :] = dlook @ k, dlook.transpose(0, 2, 1) @ q, look.transpose(0, 2, 1) @ seen
        parts = parts.reshape(n, 3 * WIDTH)
        query, g["key"], added = np.split(x.reshape(n, WIDTH).T @ parts, 3, axis=1)
        g["query"], g["value"], g["out"] = query * SCALE, added @ w["out"].T, w["value"].T @ added
        dh += parts @ turn[:, WIDTH:].T
        g["place"] = dh.reshape(x.shape).sum(0)
        order = np.argsort(symbols, axis=None, kind="stable")
        sorted_symbols = symbols.ravel()[order]
        first = np.flatnonzero(np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]]))
        g["token"] = np.zeros_like(w["token"])
        g["token"][sorted_symbols[first]] = np.add.reduceat(dh[order], first)
        return float(loss), g

    def train(self, symbols: np.ndarray, following: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01, seed: int = 7) -> list[float]:
        """Learns from random windows of a stream; returns the loss of each step."""
        random, adam, losses = np.random.default_rng(seed), Adam(self.w), []
        for step in range(1, steps + 1):
            at = random.integers(0, max(1, len(symbols) - WINDOW), batch)[:, None] + np.arange(WINDOW)
            at = np.minimum(at, len(symbols) - 1)
            loss, g = self.gradients(symbols[at], following[at])
            losses.append(loss)
            adam.step(g, rate * (1 - step / (steps + 1)))
        return losses

    def score(self, symbols: np.ndarray, following: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each class in ``following``, in a stream of texts of these lengths."""
        w, out = self.w, np.zeros(len(symbols), np.float32)
        places, scored = windows(lengths)
        token, place = w["token"] @ self.turn(), w["place"] @ self.turn()
        for at in range(0, len(places), WINDOWS_AT_ONCE):
            here, own = places[at : at + WINDOWS_AT_ONCE], scored[at : at + WINDOWS_AT_ONCE]
            both = token.take(symbols[here], 0)
            both += place
            x, q, k, v = (both[..., i : i + WIDTH] for i in range(0, 4 * WIDTH, WIDTH))
            look = q @ k.transpose(0, 2, 1)
            np.exp(np.clip(look, -30, 30, out=look), out=look)
            look *= CAUSAL
            h = look @ v
            h /= (look.reshape(-1, WINDOW) @ ONES).reshape(-1, WINDOW, 1)
            h += x
            h = h[own]
            up = h @ w["hidden"]
            h += np.clip(up, 0, None, out=up) @ w["back"]
            odds = h @ w["guess"]
            np.exp(np.clip(odds, -60, 60, out=odds), out=odds)
            here = here[own]
            out[here] = odds[np.arange(len(here)), following[here]] / odds.sum(1)
        return out



class Adam:
    """Changes weights in place by their gradients, gently in the first steps."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w, self.steps = weights, 0
        self.first, self.second = ({n: np.zeros_like(v) for n, v in weights.items()} for _ in range(2))

    def step(self, g: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        now = rate * min(1, self.steps / 30) / (1 - 0.9**self.steps)
        for n, w in self.w.items():
            self.first[n] += 0.1 * (g[n] - self.first[n])
            self.second[n] += 0.01 * (g[n] ** 2 - self.second[n])
            w -= (now * self.first[n] / (np.sqrt(self.second[n] / (1 - 0.99**self.steps)) + 1e-8)).astype(w.dtype)
