"""Small learning tools for classifiers that are fitted on a bounded sample: hashed
subword features, sparse rows, logistic regression and calibration in numpy, and sampling by hash."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of a text that are hashed at a time, so long texts need no more memory.
CHUNK = 1 << 20


def drawn(key: Column, share: Column | float, seed: int) -> Column:
    """True for about ``share`` of the rows, chosen by a hash of ``key``, so reruns agree."""
    return (F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5) < share


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 3) -> DataFrame:
    """About ``most`` of the rows, or all of them if there are fewer."""
    return rows.where(drawn(F.col(key), most / max(1, rows.count()), seed))


def subword_shares(text: str | None, buckets: int, orders: tuple[int, ...] = (2, 3, 4)) -> np.ndarray:
    """How often each hashed byte n-gram occurs in the whole text, as shares that add up to 1.

    ``buckets`` is a power of two. ASCII letters are lower-cased; a text too short for
    any n-gram gives zeros.
    """
    total = np.zeros(buckets, dtype=np.float64)
    data = (text or "").encode("utf-8", "replace").lower()
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    for at in range(0, len(data), CHUNK):
        end = min(len(data), at + CHUNK + max(orders) - 1)
        piece = np.frombuffer(data, np.uint8, end - at, at).astype(np.uint32)
        for n in orders:
            starts = min(CHUNK, len(piece) - n + 1)
            if starts <= 0:
                continue
            grams = np.full(starts, n, dtype=np.uint32)
            for j in range(n):
                grams = grams * np.uint32(0x01000193) + piece[j : j + starts]
            grams ^= grams >> np.uint32(15)
            total += np.bincount((grams * np.uint32(0x9E3779B1)) >> shift, minlength=buckets)
    return (total / max(1.0, total.sum())).astype(np.float32)


def packed(row: np.ndarray) -> bytes:
    """The columns of a row that are not zero, followed by their values."""
    at = np.flatnonzero(row)
    return at.astype(np.int32).tobytes() + row[at].astype(np.float32).tobytes()


class SparseRows:
    """A matrix that is mostly zero, as the ``rows``, ``columns`` and ``values`` of its other cells."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.rows, self.columns, self.values, self.shape = rows, columns, values, shape

    @classmethod
    def unpacked(cls, cells: list[bytes], width: int) -> SparseRows:
        """The matrix whose rows were ``packed``."""
        counts = [len(c) // 8 for c in cells]
        columns = np.frombuffer(b"".join(c[: len(c) // 2] for c in cells), np.int32)
        values = np.frombuffer(b"".join(c[len(c) // 2 :] for c in cells), np.float32)
        return cls(np.repeat(np.arange(len(cells), dtype=np.int32), counts), columns, values, (len(cells), width))

    @property
    def T(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0]).astype(np.float32)

    def signs(self) -> SparseRows:
        """One wherever a cell is not zero."""
        return SparseRows(self.rows, self.columns, np.ones_like(self.values), self.shape)

    def with_ones(self) -> SparseRows:
        """The matrix with a last column of ones."""
        each = np.arange(len(self), dtype=np.int32)
        return SparseRows(
            np.append(self.rows, each),
            np.append(self.columns, np.full_like(each, self.shape[1])),
            np.append(self.values, np.ones(len(self), dtype=np.float32)),
            (self.shape[0], self.shape[1] + 1),
        )

    def dense(self, picked: np.ndarray) -> np.ndarray:
        """The ``picked`` rows in full, in that order; ``rows`` must be sorted."""
        picked = picked.astype(self.rows.dtype)  # else every search would convert all of ``rows``
        first, last = np.searchsorted(self.rows, picked), np.searchsorted(self.rows, picked, "right")
        block = np.zeros((len(picked), self.shape[1]), dtype=np.float32)
        for i, (a, b) in enumerate(zip(first, last)):
            block[i, self.columns[a:b]] = self.values[a:b]
        return block


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(
    x: np.ndarray | SparseRows,
    y: np.ndarray,
    weight: np.ndarray | None = None,
    ridge: float = 1e-3,
    steps: int = 400,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Weights of a logistic regression, the intercept last; ``y`` may hold probabilities.

    Accelerated gradient descent on the mean loss plus ``ridge`` / 2 times the squared
    weights, from ``start`` if given. Without rows the weights are zero.
    """
    if isinstance(x, SparseRows):
        x = x.with_ones()
    else:
        x = np.hstack([x.astype(np.float32, copy=False), np.ones((len(x), 1), dtype=np.float32)])
    w = np.zeros(x.shape[1], dtype=np.float32) if start is None else start.astype(np.float32)
    if not len(x):
        return w.astype(np.float64)
    weight = np.ones(len(x)) if weight is None else weight
    weight, y = (weight / weight.sum()).astype(np.float32), y.astype(np.float32)
    penalty = np.full(x.shape[1], ridge, dtype=np.float32)
    penalty[-1] = 1e-6
    # The largest curvature, by power iteration, gives the longest safe step.
    top = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(12):
        top = x.T @ (weight * (x @ (top / np.linalg.norm(top))))
    step = np.float32(1 / (0.3 * float(np.linalg.norm(top)) + ridge))
    ahead = w
    for i in range(steps):
        moved = ahead - step * (x.T @ (weight * (sigmoid(x @ ahead) - y)) + penalty * ahead)
        w, ahead = moved, moved + np.float32(i / (i + 3)) * (moved - w)
    return w.astype(np.float64)


def decision(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The log-odds that weights of ``fit_logistic`` give to rows."""
    return x @ w[:-1] + w[-1]


def calibration(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log-odds into calibrated ones (Platt's method)."""
    if len(scores) < 10 or len(np.unique(y)) < 2:
        return 1.0, 0.0
    spread = float(np.std(scores)) or 1.0
    ones = y.sum()
    soft = np.where(y > 0.5, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    slope, offset = fit_logistic(scores[:, None] / spread, soft, ridge=1e-4, steps=500)
    return max(float(slope) / spread, 1e-3), float(offset)
