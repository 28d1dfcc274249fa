"""NumPy kernels for vector scoring inside Arrow batches.

Sums run over the dimensions in order, left to right, in double, so that a
score does not depend on how rows were batched and equals the plain SQL
definition (sum of squared differences; dot product over norms).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Pairs that nearest_rows() compares at once, those that it finds before it picks the best, and the largest value it takes.
PAIRS_PER_STEP, FOUND_PER_STEP, LARGEST = 1 << 20, 1 << 14, 1e15


def to_matrix(values, dim: int | None = None, dtype=np.float64) -> np.ndarray:
    """Stack a sequence of equal-length vectors into a matrix."""
    rows = [np.asarray(v, dtype=dtype) for v in values]
    if not rows:
        return np.zeros((0, dim or 0), dtype=dtype)
    lengths = {len(r) for r in rows}
    if len(lengths) != 1 or (dim is not None and lengths != {dim}):
        raise ValueError(f"vectors of different dimensions: {sorted(lengths)}")
    return np.vstack(rows)


def squared_distances(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of q to every row of c.

    ``c`` may be stored as float32 (half the memory of a broadcast matrix);
    each column is widened to double before use, which is exact.
    """
    out = np.zeros((q.shape[0], c.shape[0]), dtype=np.float64)
    for t in range(q.shape[1]):
        diff = q[:, t, None] - c[None, :, t].astype(np.float64)
        out += diff * diff
    return out


def norms(m: np.ndarray) -> np.ndarray:
    """Euclidean norm of every row, summed over dimensions in order."""
    acc = np.zeros(m.shape[0], dtype=np.float64)
    for t in range(m.shape[1]):
        col = m[:, t].astype(np.float64)
        acc += col * col
    return np.sqrt(acc)


def cosine_similarities(q: np.ndarray, c: np.ndarray,
                        c_norms: np.ndarray | None = None) -> np.ndarray:
    """Cosine similarity of every row of q with every row of c."""
    dots = np.zeros((q.shape[0], c.shape[0]), dtype=np.float64)
    for t in range(q.shape[1]):
        dots += q[:, t, None] * c[None, :, t].astype(np.float64)
    cn = norms(c) if c_norms is None else c_norms
    with np.errstate(divide="ignore", invalid="ignore"):
        return dots / (norms(q)[:, None] * cn[None, :])


def top_k_rows(scores: np.ndarray, k: int, descending: bool) -> np.ndarray:
    """Column indexes of the k best scores per row, best first.

    Columns must already be in tie-break order: among equal scores the
    earlier column wins (a stable sort).
    """
    key = -scores if descending else scores
    n = scores.shape[1]
    k = min(k, n)
    if k == 0:
        return np.zeros((scores.shape[0], 0), dtype=np.int64)
    if n <= 4 * k or n <= 1024:
        return np.argsort(key, axis=1, kind="stable")[:, :k]
    # Partial selection: the k-th smallest key bounds the winners; every
    # column at or below it (ties included) is sorted stably, so ties still
    # go to the earlier column.  NaN keys sort last, as in argsort.
    key = np.where(np.isnan(key), np.inf, key)
    kth = np.partition(key, k - 1, axis=1)[:, k - 1:k]
    out = np.empty((key.shape[0], k), dtype=np.int64)
    for i in range(key.shape[0]):
        idx = np.nonzero(key[i] <= kth[i, 0])[0]
        out[i] = idx[np.argsort(key[i, idx], kind="stable")[:k]]
    return out


@dataclass(frozen=True)
class Cells:
    """Rows grouped into cells of rows that lie near each other; see ``group_rows``.

    ``places`` has each row's place in the original matrix and ``labels`` each
    cell's label. A cell's rows start at ``starts`` and are at most its radius
    away from its centre.
    """

    rows: np.ndarray
    places: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    def matrix(self) -> np.ndarray:
        """The rows in their original order."""
        out = np.empty_like(self.rows)
        out[self.places] = self.rows
        return out


def group_rows(c: np.ndarray, labels: np.ndarray | None = None) -> Cells:
    """Group the rows of c by their ``labels``, by default by the nearest of about sqrt(n) rows picked at random."""
    if labels is None:
        picked = c[np.random.default_rng(0).permutation(len(c))[:math.isqrt(len(c))]].astype(np.float32)
        squares, step = np.einsum("ij,ij->i", picked, picked), max(1, PAIRS_PER_STEP // max(1, len(picked)))
        parts = [(squares - 2 * (c[i:i + step].astype(np.float32) @ picked.T)).argmin(axis=1) for i in range(0, len(c), step)]
        labels = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    places = np.argsort(labels, kind="stable")
    rows = c[places]
    names, starts = np.unique(labels[places], return_index=True)
    starts = np.append(starts, len(c))
    centres, radii = np.zeros((len(names), c.shape[1])), np.zeros(len(names))
    for i in range(len(names)):
        members = rows[starts[i]:starts[i + 1]].astype(np.float64)
        centres[i] = members.mean(axis=0)
        radii[i] = np.sqrt(((members - centres[i]) ** 2).sum(axis=1).max())
    return Cells(rows, places, names, starts, centres, radii)


def nearest_rows(q: np.ndarray, c: np.ndarray | Cells, ks: np.ndarray, allowed: np.ndarray | None = None
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``ks[i]`` rows of c nearest to row i of q: ``(i, rank from 0, row of c, squared distance)``.

    Cells whose rows are all too far away are left out, by the triangle
    inequality. In the others, a product in single precision drops the rows that
    can't be near enough by more than its error; the distances of the rest are
    those of ``squared_distances``.  Ties go to the earlier row.  All values are
    finite and at most ``LARGEST``.  Row i is compared with the cells that
    ``allowed[i]`` marks only, if that is given.
    """
    cells = c if isinstance(c, Cells) else group_rows(c)
    empty = np.empty(0, dtype=np.int64)
    if not len(q) or not len(cells.rows):
        return empty, empty, empty, np.empty(0)
    single, q_single = cells.rows.astype(np.float32, copy=False), (-2 * q).astype(np.float32)
    q_squares, squares = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", cells.centres, cells.centres)
    scale = np.sqrt(q_squares) + (np.sqrt(squares) + cells.radii).max()
    slack, margin = 2.0 ** -20 * (q.shape[1] + 4) * scale ** 2, 2.0 ** -18 * scale
    # One line per cell: how far away its centre is from every row of q.
    apart = np.sqrt(np.maximum(squares[:, None] - 2 * (cells.centres @ q.T) + q_squares, 0))
    if allowed is not None:
        apart[~allowed.T] = np.inf
    most = int(ks.max())
    full = np.diff(cells.starts) >= most
    limit = ((apart[full] + cells.radii[full, None]).min(axis=0, initial=np.inf) + margin) ** 2
    limit[ks <= 0] = -np.inf
    home = apart.argmin(axis=0)
    apart -= cells.radii[:, None] + margin
    best, found, n_found = (empty, empty, np.empty(0)), [], 0

    def pick():
        nonlocal best, found, n_found
        rows, places, distances = (np.concatenate(x) for x in zip(best, *found))
        order = np.lexsort((places, distances, rows))
        rows, places, distances = rows[order], places[order], distances[order]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = ranks == ks[rows] - 1
        limit[rows[last]] = distances[last]
        keep = ranks < ks[rows]
        best, found, n_found = (rows[keep], places[keep], distances[keep]), [], 0
        return ranks[keep]

    def compare(cell: int, asked: np.ndarray, first: bool = False) -> None:
        nonlocal n_found
        width = max(1, PAIRS_PER_STEP // max(1, len(asked)))
        for start in range(cells.starts[cell], cells.starts[cell + 1] if len(asked) else 0, width):
            part = single[start:min(start + width, cells.starts[cell + 1])]
            near = q_single[asked] @ part.T
            near += np.einsum("ij,ij->i", part, part)
            if first and len(part) >= most:
                kth = np.sort(np.partition(near, most - 1, axis=1)[:, :most], axis=1)[np.arange(len(asked)), ks[asked] - 1]
                limit[asked] = np.minimum(limit[asked], kth + (q_squares + slack)[asked])
            r, j = np.divmod(np.flatnonzero(near <= (limit - q_squares + slack)[asked].astype(np.float32)[:, None]), len(part))
            r, j = asked[r], j + start
            exact = np.zeros(len(r))
            for t in range(q.shape[1]):
                diff = q[r, t] - cells.rows[j, t].astype(np.float64)
                exact += diff * diff
            keep = exact <= limit[r]
            found.append((r[keep], cells.places[j[keep]], exact[keep]))
            n_found += int(keep.sum())
            if n_found > len(best[0]) + FOUND_PER_STEP:
                pick()

    for cell in np.unique(home):
        compare(cell, np.flatnonzero((home == cell) & (ks > 0)), first=True)
    pick()
    for cell in range(len(cells.labels)):
        compare(cell, np.flatnonzero((apart[cell] <= np.sqrt(np.maximum(limit, 0))) & (home != cell) & (ks > 0)))
    ranks = pick()
    return best[0], ranks, best[1], best[2]
