"""Distributed connected components.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Alternating large-star and
small-star steps redirect edges to smaller nodes until every component is a star around its smallest node. The edge
count never grows, and a chain of n nodes takes about log n iterations. Minima are aggregated before the shuffle,
lookups cover only nodes whose edges can change, and joins on high-degree nodes are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from foilwake.operators.lookup import Lookup
from foilwake.session import write_out


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given integer edges (``left``, ``right``).

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = write_out(edges.filter(col("node") != col("root")).distinct())
    while (inner_nodes := _find_inner_nodes(edges)).size_bytes:
        edges = write_out(_small_star(_large_star(edges, inner_nodes)))
    return edges


def _find_inner_nodes(edges: DataFrame) -> Lookup:
    """Find nodes with a smaller neighbour and degree above one, keyed by ``root``. Empty after convergence."""
    larger_end = struct(col("node").alias("root"), col("root").alias("smaller"))
    smaller_end = struct("root", lit(None).alias("smaller"))
    endpoints = edges.select(inline(array(larger_end, smaller_end)))
    nodes = endpoints.groupBy("root").agg(
        F.min("smaller").alias("smallest"), count("*").alias("edges")
    )
    return Lookup(
        nodes.filter(isnotnull("smallest") & (col("edges") > 1)),
        ["root"],
        uses="edges",
        light_rows=True,
    )


def _large_star(edges: DataFrame, inner_nodes: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. Resulting duplicates differ in ``former_root``."""
    joined = inner_nodes.attach(edges, spread_by="node", how="left")
    return joined.select(
        "node",
        coalesce("smallest", "root").alias("root"),
        col("root").alias("former_root"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    nodes = edges.groupBy("node").agg(
        F.min("root").alias("smallest"), count("*").alias("edges")
    )
    multi_edge_nodes = Lookup(
        nodes.filter(col("edges") > 1), ["node"], uses="edges", light_rows=True
    )
    joined = multi_edge_nodes.attach(edges, spread_by="former_root", how="left")
    source_node = when(col("root") > col("smallest"), col("root")).otherwise(
        col("node")
    )
    return joined.select(
        source_node.alias("node"), coalesce("smallest", "root").alias("root")
    ).distinct()
