"""Multiprobe cross-polytope LSH (Andoni et al., 2015), computed locally within a task."""

import math
from typing import NamedTuple

import numpy as np

from shelfprice.session import SEED

# With fewer dimensions, there are too few sign patterns to approximate a random rotation.
MIN_DIMENSION = 32
HADAMARD_ROUNDS = 3

_CALIBRATION_PAIRS = 4000


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column (length a power of two)."""
    width, stride = len(matrix), 1
    while stride < width:
        pairs = matrix.reshape(width // (2 * stride), 2, stride, -1)
        matrix = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return matrix.reshape(width, -1)


class CrossPolytopeHash(NamedTuple):
    """An LSH family of ``tables`` independent hash tables with ``2 ** bits`` buckets each.

    Each hash function rotates the vector and returns the nearest signed axis. A bucket id
    concatenates several such hashes, the last of which may use only a subset of the axes.
    """

    width: int
    bits: int
    probes: int
    tables: int

    @classmethod
    def for_recall(
        cls,
        dimensions: int,
        n_buckets: float,
        probes: int,
        threshold: float,
        miss_rate: float,
    ) -> "CrossPolytopeHash":
        """Build a family with enough tables to miss pairs at cosine ``threshold`` at ``miss_rate``.

        A pair's per-table collision probability depends only on its angle. It is estimated from
        random pairs and reduced by two standard errors.
        """
        width = max(MIN_DIMENSION, 1 << (dimensions - 1).bit_length())
        bits = max(width.bit_length(), math.ceil(math.log2(max(n_buckets, 1))))
        single_table = cls(width, bits, probes, tables=1)

        anchors, orthogonal = np.random.default_rng(SEED).standard_normal(
            (2, _CALIBRATION_PAIRS, width)
        )
        anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
        orthogonal -= anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        a = single_table.buckets(anchors, 0)
        b = single_table.buckets(neighbours, 0)
        p_collision = (probes_home_bucket(a, b) | probes_home_bucket(b, a)).sum() / (
            _CALIBRATION_PAIRS + 1
        )
        p_collision -= 2 * math.sqrt(
            p_collision * (1 - p_collision) / _CALIBRATION_PAIRS
        )
        if p_collision <= 0:
            raise ValueError(
                f"pairs at cosine {threshold} hardly ever share one of these buckets"
            )
        return single_table._replace(
            tables=math.ceil(math.log(miss_rate) / math.log(1 - p_collision))
        )

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return each row's probe sequence: its home bucket, then its neighbours' most likely buckets.

        The cost of probing a vertex other than the nearest is the squared difference between their
        coordinates. Only the lowest-cost combinations are carried from one hash to the next.
        """
        rng = np.random.default_rng([SEED, table_idx])
        codes = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            rotated = np.pad(vectors.T, ((0, self.width - vectors.shape[1]), (0, 0)))
            for signs in rng.choice([-1.0, 1.0], (HADAMARD_ROUNDS, self.width, 1)):
                rotated = hadamard_transform(rotated * signs)
            coords = rotated[: 1 << (remaining_bits - 1)].T
            vertex_costs = (
                np.abs(coords).max(axis=1, keepdims=True) - np.hstack([coords, -coords])
            ) ** 2
            vertices, vertex_costs = self._cheapest(
                np.arange(vertex_costs.shape[1])[None], vertex_costs
            )
            codes, costs = self._cheapest(
                (codes[:, :, None] * 2 * self.width + vertices[:, None]).reshape(
                    len(codes), -1
                ),
                (costs[:, :, None] + vertex_costs[:, None]).reshape(len(codes), -1),
            )
        return codes * self.tables + table_idx

    def _cheapest(
        self, candidates: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(candidates, best_idx, 1), np.take_along_axis(
            costs, best_idx, 1
        )


def probes_home_bucket(
    query_buckets: np.ndarray, target_buckets: np.ndarray
) -> np.ndarray:
    """Return, for each row, whether the query's probe sequence includes the target's home bucket."""
    return (query_buckets == target_buckets[:, :1]).any(axis=1)
