"""The NumPy arithmetic that tasks run on their share of the points.

The module travels with each task, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The points, distances and silhouette probes handled at once. Larger temporary matrices leave the
# CPU cache and are several times slower.
BLOCK_ROWS = 2048
MAX_MATRIX_CELLS = 2**15
SAMPLE_BLOCK_ROWS = 64


class Block:
    """Distinct ``points``, the ``weights`` that count their rows, and any stored ``labels``."""

    def __init__(
        self, points: np.ndarray, weights: np.ndarray, labels: np.ndarray | None = None
    ):
        self.points = points
        self.weights = weights
        self.labels = labels

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, dimension: int) -> "Block":
        """From columns that hold the coordinates, then the weight, then the labels."""
        matrix = np.array([column.to_numpy() for column in rows.columns]).T
        labels = matrix[:, dimension + 1 :].astype(np.int64)
        return cls(matrix[:, :dimension], matrix[:, dimension], labels)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _sum_to_record_batch(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})


def sum_blocks(
    kernel: Callable[[Block], np.ndarray],
    dimension: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """One row with the sum of ``kernel`` over a partition; none if the partition is empty."""
    return _sum_to_record_batch(
        kernel(Block.of(batch, dimension)) for batch in _split_batches(batches)
    )


def sum_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of several rows of :func:`sum_blocks`."""
    return _sum_to_record_batch(
        np.frombuffer(row.as_py()) for batch in batches for row in batch["total"]
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A row per point and a column per other point. Equal points are at exactly 0."""
    total = np.zeros((len(points), len(others)))
    for axis in range(points.shape[1]):
        offsets = np.subtract.outer(points[:, axis], others[:, axis])
        total += np.square(offsets, out=offsets)
    return total


def _chunk_points(points: np.ndarray, n_others: int) -> Iterator[np.ndarray]:
    height = max(1, MAX_MATRIX_CELLS // n_others)
    return (points[start : start + height] for start in range(0, len(points), height))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first in a tie, and the squared distance to it."""
    matrices = (
        squared_distances(centroids, strip)
        for strip in _chunk_points(points, len(centroids))
    )
    labels, distances = zip(
        *[(matrix.argmin(axis=0), matrix.min(axis=0)) for matrix in matrices]
    )
    return np.concatenate(labels), np.concatenate(distances)


def sum_by_label(
    labels: np.ndarray, columns: Sequence[np.ndarray], size: int
) -> np.ndarray:
    """A row per label from 0 to ``size - 1`` with the sum of each column."""
    return np.column_stack([np.bincount(labels, column, size) for column in columns])


def cluster_totals(centroid_sets: Sequence[np.ndarray], block: Block) -> np.ndarray:
    """A row per centroid of each set: its members' count, inertia and coordinate sums."""
    weighted = block.points.T * block.weights
    totals = []
    for centroids in centroid_sets:
        labels, distances = nearest(block.points, centroids)
        columns = [block.weights, block.weights * distances, *weighted]
        totals.append(sum_by_label(labels, columns, len(centroids)))
    return np.vstack(totals)


def newcomers(before: np.ndarray, after: np.ndarray, block: Block) -> np.ndarray:
    """Per centroid of ``after``, the members that ``before`` gives to another cluster."""
    old = nearest(block.points, before)[0]
    new = nearest(block.points, after)[0]
    return np.bincount(new, block.weights * (old != new), len(after))


def with_gaps(
    landmarks: np.ndarray, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The rows with ``gap``, their squared distance to the nearest landmark."""
    for batch in _split_batches(batches):
        _, gaps = nearest(Block.of(batch, dimension).points, landmarks)
        yield batch.append_column("gap", pa.array(gaps))


def stored_labels(block: Block) -> np.ndarray:
    """A row per point and a column per clustering, as stored with the points."""
    return block.labels


def nearest_labels(centroid_sets: Sequence[np.ndarray], block: Block) -> np.ndarray:
    """A row per point and a column per clustering, by nearest centroid."""
    return np.column_stack(
        [nearest(block.points, centroids)[0] for centroids in centroid_sets]
    )


def _build_membership_matrix(
    labels: np.ndarray, weights: np.ndarray, counts: Sequence[int]
) -> np.ndarray:
    """A row per point and a column per cluster of all clusterings, holding members' weights."""
    starts = np.cumsum([0, *counts[:-1]])
    matrix = np.zeros((len(labels), sum(counts)))
    matrix[np.arange(len(labels))[:, None], labels + starts] = weights[:, None]
    return matrix


def label_sizes(
    label: Callable[[Block], np.ndarray], counts: Sequence[int], block: Block
) -> np.ndarray:
    """The rows in each cluster of all clusterings."""
    columns = zip(label(block).T, counts)
    return np.concatenate(
        [np.bincount(own, block.weights, count) for own, count in columns]
    )


def drawn_probes(
    label: Callable[[Block], np.ndarray],
    rates: Sequence[np.ndarray],
    dimension: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The points whose ``lot`` is drawn, weighted to stand for those that are not.

    ``rates`` has the chance per row that each cluster of each clustering calls for.
    """
    for batch in _split_batches(batches):
        rows = batch.drop_columns("lot")
        block = Block.of(rows, dimension)
        rate = np.max(
            [wanted[own] for wanted, own in zip(rates, label(block).T)], axis=0
        )
        chance = np.minimum(1, rate * block.weights)
        weighted = rows.set_column(
            dimension, "weight", pa.array(block.weights / chance)
        )
        yield weighted.filter(batch["lot"].to_numpy() < chance)


def with_nearest(
    centroid_sets: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The rows with ``clusters``, each set's nearest centroid, for their leading coordinates."""
    dimension = centroid_sets[0].shape[1]
    for batch in _split_batches(batches):
        points = np.column_stack(
            [column.to_numpy() for column in batch.columns[:dimension]]
        )
        labels = np.column_stack(
            [nearest(points, centroids)[0] for centroids in centroid_sets]
        )
        offsets = np.arange(0, labels.size + 1, len(centroid_sets))
        clusters = pa.ListArray.from_arrays(offsets, labels.ravel().astype(np.int32))
        yield batch.select(batch.schema.names[dimension:]).append_column(
            "clusters", clusters
        )


def label_moments(counts: Sequence[int], block: Block) -> np.ndarray:
    """A row per stored cluster: its members' count, summed squared length and coordinate sums."""
    moments = np.column_stack(
        [np.ones(len(block.points)), (block.points**2).sum(1), block.points]
    )
    return _build_membership_matrix(block.labels, block.weights, counts).T @ moments


def distance_totals(
    probes: np.ndarray,
    label: Callable[[Block], np.ndarray],
    counts: Sequence[int],
    block: Block,
) -> np.ndarray:
    """A row per probe with its summed distance to each cluster, then a row of cluster sizes."""
    members = _build_membership_matrix(label(block), block.weights, counts)
    # One product gives |p|^2 + |x|^2 - 2 p.x. Taking its rounding error off the lengths, and then
    # cutting at 0, leaves equal points at exactly 0.
    lengths = [
        (1 - 2e-15) * (points**2).sum(axis=1) for points in (probes, block.points)
    ]
    left = np.column_stack([probes, lengths[0], np.ones(len(probes))])
    right = np.vstack([-2 * block.points.T, np.ones(len(block.points)), lengths[1]])
    buffer = np.empty((SAMPLE_BLOCK_ROWS, len(block.points)))
    sums = []
    for start in range(0, len(left), SAMPLE_BLOCK_ROWS):
        strip = left[start : start + SAMPLE_BLOCK_ROWS]
        squares = np.matmul(strip, right, out=buffer[: len(strip)])
        sums.append(np.sqrt(np.maximum(squares, 0, out=squares), out=squares) @ members)
    return np.vstack([*sums, members.sum(axis=0)])


def point_silhouettes(
    sums: np.ndarray, sizes: np.ndarray, own: np.ndarray
) -> np.ndarray:
    """The silhouettes of points, from their ``own`` clusters and their summed distances to each."""
    point = np.arange(len(own))
    inside = sums[point, own] / np.maximum(sizes[own] - 1, 1)
    means = np.divide(sums, sizes, out=np.full(sums.shape, np.inf), where=sizes > 0)
    means[point, own] = np.inf
    outside = means.min(axis=1)
    larger = np.maximum(inside, outside)
    defined = (larger > 0) & (larger < np.inf) & (sizes[own] > 1)
    return np.divide(outside - inside, larger, out=np.zeros(len(own)), where=defined)


def squared_silhouette_sums(clusterings: Sequence[tuple], block: Block) -> np.ndarray:
    """Per stored clustering, the summed silhouettes by squared distance.

    A clustering is given as its clusters' sizes, means and squared errors, from which a point's
    summed squared distance to all the members of a cluster follows exactly.
    """
    totals = []
    for (sizes, means, errors), own in zip(clusterings, block.labels.T):
        sums = sizes * squared_distances(block.points, means) + errors
        totals.append(block.weights @ point_silhouettes(sums, sizes, own))
    return np.array(totals)
