"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settled


def contract(batches: Iterator[pd.DataFrame], block: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Replace the links of a block by a star for each of its components."""
    held: list[pd.DataFrame] = []

    def stars() -> pd.DataFrame:
        links = pd.concat(held)
        nodes, at = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
        left, right = at.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root[left], root[right])
            new = root.copy()
            np.minimum.at(new, root[left], low)
            np.minimum.at(new, root[right], low)
            while (new[new] != new).any():
                new = new[new]
            if (new == root).all():
                break
            root = new
        leaf = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[leaf], "b": nodes[root[leaf]]})

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= block:
            yield stars()
            held = []
    if held:
        yield stars()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a link.

    ``links`` has long columns ``a`` and ``b``.  Blocks of links shrink to
    stars inside their tasks; alternating star steps then join what lies in
    several blocks, until nothing changes.  No task ever holds a component.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = settled(edges.mapInPandas(contract, "a bigint, b bigint").distinct(), "components")
    state = None
    while True:
        # every neighbour above a node moves to the node's smallest neighbour
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("m"))
        large = both.join(low, both.a == low.u).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # then every smaller neighbour of a node moves to the smallest
        large = large.where("a <> b").distinct()
        low = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(low, large.a == low.u).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = settled(small.select("e.a", "e.b").where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now
