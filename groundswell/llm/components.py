"""Connected components of a graph whose nodes are 64-bit integers."""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from groundswell.llm.salting import salted_join
from groundswell.llm.staging import store, materialize_and_count
from groundswell.llm.words import mix64
from groundswell.storage.folders import Folder


def connected_components(
    edges: DataFrame, scratch: Folder, edges_at_once: int = 1_000_000
) -> DataFrame:
    """Assign each ``node`` in ``edges`` (node, other) a ``label``: a representative node of its component.

    Self-loops are ignored. In each iteration, tasks find local components in chunks of about
    ``edges_at_once`` edges, and every node is contracted into the node with the lowest seeded hash that
    any chunk connects it to. This shrinks any graph by a constant fraction, so the number of iterations
    is logarithmic, and no task has to hold all edges of a high-degree node.
    """
    label_maps = []
    for seed in count(1):
        edges, num_edges = materialize_and_count(
            edges.where("node != other").select("node", "other"), scratch
        )
        label_partition = partial(
            _label_edge_batches, seed=seed, edges_at_once=edges_at_once
        )
        coalesced = edges.coalesce(max(1, math.ceil(num_edges / edges_at_once)))
        local_labels = coalesced.mapInArrow(
            label_partition, "node long, label long, draw long"
        )
        label_maps.append(
            store(
                local_labels.groupBy("node").agg(
                    min_by("label", "draw").alias("label")
                ),
                scratch,
            )
        )
        if num_edges <= edges_at_once:
            break
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", label_maps[-1], scratch),
            "other",
            label_maps[-1],
            scratch,
        )
        edges = contracted.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        ).distinct()
    return reduce(
        lambda acc, label_map: _relabel_nodes(label_map, "label", acc, scratch),
        reversed(label_maps),
    )


def with_component_min(
    labelled: DataFrame, value_col: str, output_col: str, scratch: Folder
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` per ``label``, to an already materialized DataFrame."""
    minimums = labelled.groupBy("label").agg(
        F.min(value_col).alias(output_col), F.count("*").alias("labelled")
    )
    return salted_join(labelled, minimums, "label", "labelled", scratch=scratch).drop(
        "labelled"
    )


def min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _label_edge_batches(
    batches: Iterator[pa.RecordBatch], seed: int, edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()], axis=1)
        )
        if sum(map(len, buffer)) >= edges_at_once:
            yield _label_local_components(np.concatenate(buffer), seed)
            buffer = []
    if buffer:
        yield _label_local_components(np.concatenate(buffer), seed)


def _label_local_components(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    endpoints = edges.ravel()
    endpoint_hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    hashes, first_idx, inverse = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    roots = min_component_labels(len(hashes), inverse[0::2], inverse[1::2])
    return pa.record_batch(
        {
            "node": endpoints[first_idx],
            "label": endpoints[first_idx[roots]],
            "draw": hashes[roots],
        }
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, label_map: DataFrame, scratch: Folder
) -> DataFrame:
    """Replace each node in ``node_col`` with its label, if it has one, and materialize the result."""
    lookup = (
        df.groupBy(node_col)
        .count()
        .join(label_map.selectExpr(f"node AS {node_col}", "label AS target"), node_col)
    )
    joined = salted_join(df, lookup, node_col, "count", "left", scratch)
    return store(
        joined.withColumn(node_col, coalesce("target", node_col)).select(df.columns),
        scratch,
    )
