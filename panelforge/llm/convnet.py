"""A small convolutional text classifier in numpy.

Texts are windows of symbol numbers, all of one length; number 0 is padding.
Each symbol has a trained vector.  Filters of several widths slide over a window
and the greatest response of each one is kept (max pooling).  A text of several
windows keeps the greatest over all of them.  One linear layer follows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BATCH = 64  # texts of a training step
_AT_ONCE = 256  # windows, so that the work stays in the processor's caches


class ConvNet:
    """``length`` must be a multiple of every width."""

    def __init__(self, symbols: int, size: int, widths: tuple[int, ...], filters: int, outputs: int, length: int):
        rng = np.random.default_rng(11)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.widths, self.filters, self.length, self.size = widths, filters, length, size
        self.vectors = draw(symbols + 1, size) * np.float32(0.1)
        self.vectors[0] = 0
        self.kernels = [draw(w * size, filters) / np.float32(np.sqrt(w * size)) for w in widths]
        self.shift = np.zeros(len(widths) * filters, np.float32)
        self.weights = draw(len(widths) * filters, outputs) * np.float32(0.1)
        self.bias = np.zeros(outputs, np.float32)

    def pool(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Greatest response of each filter in each window, at least 0; and where, if asked for."""
        values = np.empty((len(windows), len(self.shift)), np.float32)
        where = np.empty(values.shape, np.int32) if places else None
        for start in range(0, len(windows), _AT_ONCE):
            part = windows[start:start + _AT_ONCE]
            total = part.size
            flat = np.zeros((total + max(self.widths), self.size), np.float32)
            np.take(self.vectors, part.ravel(), axis=0, out=flat[:total])
            for number, (width, kernel) in enumerate(zip(self.widths, self.kernels, strict=True)):
                columns = slice(number * self.filters, (number + 1) * self.filters)
                best = None
                # Filter positions that don't overlap are rows of one matrix product.
                for phase in range(width):
                    rows = flat[phase:phase + total].reshape(-1, width * self.size) @ kernel
                    rows = rows.reshape(len(part), -1, self.filters)
                    rows = rows[:, :-1] if phase else rows  # the last one goes on into the next window
                    top = rows.max(1)
                    if places:
                        at = rows.argmax(1) * width + phase
                        where[start:start + len(part), columns] = at if best is None else np.where(
                            top > best, at, where[start:start + len(part), columns])
                    best = top if best is None else np.maximum(best, top)
                values[start:start + len(part), columns] = best
        return np.maximum(values + self.shift, 0), where

    def outputs(self, windows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Outputs of texts, each with the windows from ``first`` on to the next text's."""
        return np.maximum.reduceat(self.pool(windows)[0], first, axis=0) @ self.weights + self.bias

    def fit(self, windows: np.ndarray, first: np.ndarray, slope: Callable[[np.ndarray, np.ndarray], np.ndarray],
            epochs: int, batch: int = BATCH, rate: float = 0.05, caution: float = 1e-6) -> None:
        """Train by Adagrad; ``slope`` gives the loss's gradient from text numbers and their outputs.

        The greater ``caution``, the less a symbol's vector follows its first examples.
        """
        rng = np.random.default_rng(12)
        stop = np.append(first[1:], len(windows))
        own = [self.vectors, self.shift, self.weights, self.bias, *self.kernels]
        squares = [np.full(x.shape, 1e-6, np.float32) for x in own]
        squares[0] += caution
        for _ in range(epochs):
            order = rng.permutation(len(first))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                counts = (stop - first)[chosen]
                part = windows[np.concatenate([np.arange(first[i], stop[i]) for i in chosen])]
                begins = np.cumsum(counts) - counts
                values, where = self.pool(part, places=True)
                pooled = np.maximum.reduceat(values, begins, axis=0)
                equal = values == np.repeat(pooled, counts, axis=0)
                window = -np.maximum.reduceat(np.where(equal, -np.arange(len(part))[:, None], -len(part)), begins, axis=0)
                error = slope(chosen, pooled @ self.weights + self.bias).astype(np.float32) / len(chosen)
                back = (error @ self.weights.T) * (pooled > 0)
                steps = [np.zeros_like(self.vectors), back.sum(0), pooled.T @ error, error.sum(0)]
                for number, (width, kernel) in enumerate(zip(self.widths, self.kernels, strict=True)):
                    columns = np.arange(number * self.filters, (number + 1) * self.filters)
                    at, slopes = window[:, columns], back[:, columns]
                    place = where[at, columns]
                    symbols = part[at[..., None], place[..., None] + np.arange(width)]
                    patches = self.vectors[symbols].reshape(*at.shape, -1)
                    steps.append(np.einsum("tf,tfk->kf", slopes, patches))
                    shares = slopes[..., None] * kernel.T[None]
                    np.add.at(steps[0], symbols.ravel(), shares.reshape(-1, self.size))
                steps[0][0] = 0
                for value, square, step in zip(own, squares, steps, strict=True):
                    square += step * step
                    value -= rate * step / np.sqrt(square)


def cut_windows(symbols: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts' symbols, padded with 0, and where each text's windows begin.

    An empty text has one window of padding.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // length), 1)
    first = np.cumsum(counts) - counts
    windows = np.zeros(int(counts.sum()) * length, symbols.dtype)
    windows[np.arange(len(symbols)) + np.repeat(first * length - offsets[:-1], sizes)] = symbols
    return windows.reshape(-1, length), first
