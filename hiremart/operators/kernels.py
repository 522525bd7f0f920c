"""NumPy kernels that tasks run on one size-bounded block of a graph or incidence matrix.

Spark partitions the data into blocks and combines the results; see ``components`` and ``baskets``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Find the component roots of nodes 0 to ``num_nodes - 1``, given edges ``(src[i], dst[i])``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def build_incidence_matrix(
    baskets: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct items and a boolean item-by-basket incidence matrix."""
    item_ids, row_indices = np.unique(items, return_inverse=True)
    basket_ids, column_indices = np.unique(baskets, return_inverse=True)
    matrix = np.zeros((len(item_ids), len(basket_ids)), dtype=bool)
    matrix[row_indices, column_indices] = True
    return item_ids, matrix


def pack_bitmaps(matrix: np.ndarray) -> bytes:
    """Pack each row of a boolean matrix into a bitmap, padded to a multiple of 64 bits."""
    return np.packbits(
        np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 64))), axis=1
    ).tobytes()


def unpack_bitmaps(packed: bytes, num_rows: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.uint64).reshape(num_rows, -1)


def find_frequent_itemsets(
    items: np.ndarray,
    bitmaps: np.ndarray,
    min_count: int,
    max_size: int,
    prefix: tuple = (),
) -> Iterator[tuple]:
    """Yield itemsets of two or more items found in at least ``min_count`` baskets, depth first."""
    is_frequent = np.bitwise_count(bitmaps).sum(axis=1) >= min_count
    items = items[is_frequent]
    bitmaps = bitmaps[is_frequent]
    for index, item in enumerate(items.tolist()):
        itemset = (*prefix, item)
        if prefix:
            yield itemset
        if len(itemset) < max_size and index + 1 < len(items):
            tail = slice(index + 1, None)
            intersections = bitmaps[tail] & bitmaps[index]
            yield from find_frequent_itemsets(
                items[tail], intersections, min_count, max_size, itemset
            )


def count_itemsets(
    items: np.ndarray, bitmaps: np.ndarray, itemsets: np.ndarray
) -> np.ndarray:
    """Return the support count (baskets containing every item) for each row of ``itemsets``."""
    item_indices = np.searchsorted(items, itemsets).clip(max=len(items) - 1)
    intersections = bitmaps[item_indices[:, 0]]
    for indices in item_indices.T[1:]:
        intersections &= bitmaps[indices]
    all_items_present = (items[item_indices] == itemsets).all(axis=1)
    return (
        np.bitwise_count(intersections).sum(axis=1, dtype=np.int64) * all_items_present
    )
