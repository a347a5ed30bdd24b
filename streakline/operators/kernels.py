"""Python kernels that run inside Spark tasks, each on a bounded number of rows."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest one reachable via edges ``a``-``b``."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def label_components(edges: pd.DataFrame, hubs: list[int], seed: int) -> pd.DataFrame:
    """Label each ``node`` with its connected ``component`` within the given edges ``a``-``b``.

    The component ID is the member with the lowest ``priority``, a hash that ranks ``hubs`` first.
    """
    ids = edges[["a", "b"]].to_numpy().ravel()
    nodes = np.unique(ids)
    priority = pd.util.hash_array(nodes ^ seed) / 2**64 - np.isin(nodes, hubs)
    nodes = nodes[np.argsort(priority, kind="stable")]
    priority = np.sort(priority)
    endpoints = pd.Index(nodes).get_indexer(ids)
    root = find_roots(endpoints[::2], endpoints[1::2], len(nodes))
    return pd.DataFrame(
        {"node": nodes, "component": nodes[root], "priority": priority[root]}
    )


def admit_late_trips(
    batches: Iterator[pa.RecordBatch], gap_ms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``msg_offset`` of late trips at most one gap before their streak's running start.

    Rows must be sorted by streak and offset, with ``is_first`` set on each streak's first row. Rows
    marked ``is_opener`` already belong to the streak: they update its start but are not emitted.
    """
    carried_start = np.inf
    for batch in batches:
        # Carry the streak start over from the previous batch by prepending it as an opener row.
        event_times = np.append(carried_start, batch["first_ms"])
        streak_ids = np.cumsum(np.append(True, batch["is_first"]))
        is_admitted = is_opener = np.append(True, batch["is_opener"])
        while True:
            starts = (
                pd.Series(np.where(is_admitted, event_times, np.inf))
                .groupby(streak_ids)
                .cummin()
                .to_numpy()
            )
            is_eligible = is_opener | (event_times + gap_ms >= starts)
            if (is_eligible == is_admitted).all():
                break
            is_admitted = is_eligible
        carried_start = starts[-1]
        yield batch.select(["msg_offset"]).filter((is_admitted & ~is_opener)[1:])
