"""Random forests that grow in many tasks at once and stay in files.

Every feature is cut into up to 32 ranges, so a row is a short text with one
letter per feature, its cell.  A tree draws its sample from all rows.  While a
node holds many of them, its split is chosen from counts that are summed up
over all tasks; the rows of a smaller node meet in one task, which grows the
rest of the branch.  Nodes are written by the tasks that made them, so neither
a fit nor a prediction brings a forest to the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.sources.sinks import kept_table

RANGES = 32
CODES = RANGES + 1  # missing values have a range of their own
# Ranges are taken from about so many rows.
EDGE_ROWS = 10_000
# Cells that are kept in one block while trees draw from them.
BLOCK_CELLS = 1 << 14
# Sampled rows of a node from which one task grows the whole branch.
BRANCH_ROWS = 1 << 19
# Cells that one task predicts, each with one of so many parts of the forest.
SCORED_CELLS = 1 << 19
PARTS = 8

TREE = "Feature array<int>, Cut array<int>, Child array<int>, Chance array<double>, Gains array<double>"
# A tree is arrays by node: the feature and range that it is cut at and its left child (0: none), whose neighbour is the right one.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def range_edges(rows: DataFrame, features: list[str], n_rows: int) -> list[list[float]]:
    """Up to 31 values per feature that part its rows evenly, or all its distinct values."""
    some = rows.select(*features).sample(min(1.0, EDGE_ROWS / max(n_rows, 1)), seed=42).toPandas()
    edges = []
    for c in features:
        values, counts = np.unique(some[c].dropna().to_numpy(float), return_counts=True)
        between = np.arange(len(values) - 1)
        if len(values) > RANGES:
            wanted = np.arange(1, RANGES) / RANGES * counts.sum()
            between = np.unique(np.minimum(np.searchsorted(counts.cumsum(), wanted), len(values) - 2))
        edges.append(np.unique((values[between] + values[between + 1]) / 2).tolist() or [0.0])
    return edges


def unpacked(cells: str, n_features: int) -> np.ndarray:
    """The range numbers of cells written one after the other, a row per cell."""
    return np.frombuffer(cells.encode(), np.uint8).reshape(-1, n_features) - 65


def node_reached(tree: Tree, ranges: np.ndarray) -> np.ndarray:
    """The node at which each row ends."""
    feature, cut, child = tree
    at, rows = np.zeros(len(ranges), np.int64), np.arange(len(ranges))
    while len(rows):
        inner = child[at[rows]] > 0
        rows = rows[inner]
        here = at[rows]
        at[rows] = child[here] + (ranges[rows, feature[here]] > cut[here])
    return at


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times rows, of counts by class."""
    return 2 * counts[0] * counts[1] / np.maximum(counts.sum(axis=0), 1)


def best_splits(by_range: Iterator[np.ndarray], own: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and range of each node's best split; a gain of 0 means none.

    ``by_range`` gives, for each feature, counts by class, node and range;
    ``own`` has counts by class and node.
    """
    nodes = np.arange(own.shape[1])
    gain, feature, cut = np.zeros(len(nodes)), np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    for j, counts in enumerate(by_range):
        low = counts.cumsum(axis=2)[:, :, :-1]
        high = own[:, :, None] - low
        fits = np.minimum(low.sum(axis=0), high.sum(axis=0)) >= min_rows
        gains = np.where(fits, _impurity(own)[:, None] - _impurity(low) - _impurity(high), 0)
        at = gains.argmax(axis=1)
        better = gains[nodes, at] > gain + 1e-9
        gain[better], feature[better], cut[better] = gains[nodes, at][better], j, at[better]
    return gain, feature, cut


def _tried(rng: np.random.Generator, nodes: int, n_features: int) -> np.ndarray:
    """For each node, which features may split it: a random choice of the root of their number."""
    return rng.random((nodes, n_features)).argsort(axis=1) < math.ceil(math.sqrt(n_features))


def grow_branch(ranges: np.ndarray, counts: np.ndarray, rng: np.random.Generator, min_rows: int, max_depth: int) -> dict[str, np.ndarray]:
    """The nodes below one node, level by level, from its rows and their counts by class."""
    n_features, node, size, first, levels = ranges.shape[1], np.zeros(len(ranges), np.int64), 1, 0, []
    for depth in range(max_depth + 1):
        own = np.stack([np.bincount(node, c, size) for c in counts])
        gain, feature, cut = np.zeros(size), np.zeros(size, np.int64), np.zeros(size, np.int64)
        if depth < max_depth:
            tried = _tried(rng, size, n_features)

            def by_range(j: int) -> np.ndarray:
                rows = tried[node, j]
                key = node[rows] * CODES + ranges[rows, j]
                return np.stack([np.bincount(key, c[rows], size * CODES).reshape(size, CODES) for c in counts])

            gain, feature, cut = best_splits(map(by_range, range(n_features)), own, min_rows)
        split = gain > 0
        left = 2 * (split.cumsum() - 1)
        levels.append((first, first + size))
        part = {"Feature": feature, "Cut": cut, "Child": np.where(split, first + size + left, 0), "Gain": gain, "Own": own.T}
        nodes = part if depth == 0 else {k: np.concatenate([nodes[k], v]) for k, v in part.items()}
        if not split.any():
            break
        inner = split[node]
        ranges, counts, node = ranges[inner], counts[:, inner], node[inner]
        node = left[node] + (ranges[np.arange(len(node)), feature[node]] > cut[node])
        first, size = first + size, 2 * int(split.sum())
    return _pruned(nodes, levels)


def _pruned(nodes: dict[str, np.ndarray], levels: list[tuple[int, int]]) -> dict[str, np.ndarray]:
    """The nodes without splits between two ends that predict the same outcome."""
    child, wins = nodes["Child"], nodes["Own"][:, 1] > nodes["Own"][:, 0]
    for start, end in reversed(levels):
        left = child[start:end]
        same = (left > 0) & (child[left] == 0) & (child[left + (left > 0)] == 0) & (wins[left] == wins[left + (left > 0)])
        child[start:end][same] = 0
    kept = np.zeros(len(child), bool)
    kept[0] = True
    for start, end in levels:
        left = child[start:end][kept[start:end] & (child[start:end] > 0)]
        kept[left] = kept[left + 1] = True
    place = kept.cumsum() - 1
    child = np.where(child > 0, place[child], 0)[kept]
    own = nodes["Own"][kept]
    return {"Feature": nodes["Feature"][kept], "Cut": nodes["Cut"][kept], "Child": child, "Chance": own[:, 1] / own.sum(axis=1),
            "Gains": np.where(child > 0, nodes["Gain"][kept], 0)}


@dataclass
class GrownForest:
    """A fitted forest: the edges of each feature's ranges and a table with one row per tree."""

    features: list[str]
    edges: list[list[float]]
    trees: DataFrame

    def chances(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with P(Result = 1) as ``name``, the mean over all trees."""
        kept = kept_table(with_cell(rows, self.features, self.edges), "scored")
        chunks, n_features = 1 + kept.count() // SCORED_CELLS, len(self.features)

        def predict(cells: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            ranges, total = unpacked("".join(cells["_cell"]), n_features), np.zeros(len(cells))
            for t in trees.sort_values("Tree").itertuples():
                total += t.Chance[node_reached((t.Feature, t.Cut, t.Child), ranges)]
            return pd.DataFrame({"_cell": cells["_cell"], "part": trees["Part"].max() if len(trees) else 0, "sum": total, "n": len(trees)})

        by, tasks = ["Chunk", "Part"], 2 * PARTS * chunks
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        cells = kept.select("_cell").distinct().select("_cell", F.pmod(F.xxhash64("_cell"), F.lit(chunks)).cast("int").alias("Chunk"), every(PARTS).alias("Part"))
        trees = self.trees.select("Tree", "Feature", "Cut", "Child", "Chance", (F.col("Tree") % PARTS).alias("Part"), every(chunks).alias("Chunk"))
        sums = cells.repartition(tasks, *by).groupBy(*by).cogroup(trees.repartition(tasks, *by).groupBy(*by)).applyInPandas(
            predict, "_cell string, part int, sum double, n int")
        # added up in the order of the parts, so that equal rows get equal chances in every run
        ordered = F.array_sort(F.collect_list(F.struct("part", "sum")))
        mean = sums.groupBy("_cell").agg((F.aggregate(ordered, F.lit(0.0), lambda a, x: a + x["sum"]) / F.sum("n")).alias(name))
        return kept.join(mean, "_cell").select(*rows.columns, name)

    def importances(self) -> list[float]:
        """Each feature's share of the impurity that splits remove, averaged over the trees."""
        gains = self.trees.select("Tree", F.inline(F.arrays_zip("Feature", "Gains"))).filter("Gains > 0").groupBy("Tree").pivot(
            "Feature", list(range(len(self.features)))).sum("Gains").drop("Tree").fillna(0.0)
        total = sum(F.col(c) for c in gains.columns)
        return [v or 0.0 for v in gains.agg(*[F.avg(F.col(c) / total) for c in gains.columns]).first()]


def with_cell(rows: DataFrame, features: list[str], edges: list[list[float]]) -> DataFrame:
    """``rows`` with ``_cell``: a letter per feature for the range that its value is in."""
    names = [f"_x{i}" for i in range(len(features))]
    ready = rows.withColumns({n: F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for n, c in zip(names, features)})
    ranged = Bucketizer(splitsArray=[[-math.inf, *e, math.inf] for e in edges], inputCols=names, outputCols=[f"{n}_range" for n in names],
                        handleInvalid="keep").transform(ready)

    letters = [F.char(65 + F.when(F.isnan(n), RANGES).otherwise(F.col(f"{n}_range").cast("int"))) for n in names]
    return ranged.select(*rows.columns, F.concat(*letters).alias("_cell"))


def _blocks(rows: DataFrame, features: list[str], edges: list[list[float]], n_rows: int) -> DataFrame:
    """Cells in blocks, in a fixed order, with their rows by class."""
    cells = with_cell(rows.select(*features, "Result"), features, edges).groupBy("_cell").agg(
        F.count_if(F.col("Result") == 0).alias("n0"), F.count_if(F.col("Result") == 1).alias("n1"))
    block = F.pmod(F.xxhash64("_cell"), F.lit(1 + n_rows // BLOCK_CELLS)).cast("int")
    packed = cells.groupBy(block.alias("Block")).agg(F.array_sort(F.collect_list(F.struct("_cell", "n0", "n1"))).alias("c"))
    return kept_table(packed.select("Block", F.array_join("c._cell", "").alias("Cells"), F.col("c.n0").alias("N0"), F.col("c.n1").alias("N1")), "cells")


def fit_forest(rows: DataFrame, features: list[str], n_rows: int, num_trees: int = 100, max_depth: int = 30, min_instances: int = 1,
               seed: int = 42) -> GrownForest:
    """A forest of bootstrapped trees that tells Result 1 from 0.

    Every tree sees each row as often as a Poisson draw says.  A split leaves
    ``min_instances`` sampled rows on both sides.
    """
    edges = range_edges(rows, features, n_rows)
    blocks, n_features = _blocks(rows, features, edges, n_rows), len(features)
    blocks = blocks.repartition(1 + n_rows // BLOCK_CELLS, "Block")
    # the first splits of each tree: feature, range and child by node, and the nodes' depths
    trunks = {t: ([0], [0], [0], [0]) for t in range(num_trees)}

    def sampled(parts: Iterator[pd.DataFrame], wanted: dict[int, set[int]] | None) -> Iterator[tuple]:
        """Ranges and drawn counts of a block's rows, for each tree and each (wanted) end of its trunk."""
        tops = {t: tuple(np.array(a) for a in trunk[:3]) for t, trunk in trunks.items() if wanted is None or wanted.get(t)}
        for part in parts:
            for b in part.itertuples():
                ranges, rows_by_class = unpacked(b.Cells, n_features), np.stack([b.N0, b.N1])
                for t, top in tops.items():
                    counts = np.random.default_rng([seed, t, b.Block]).poisson(rows_by_class)
                    at = np.where(counts.any(axis=0), node_reached(top, ranges), -1)
                    for node in np.unique(at[at >= 0]):
                        if wanted is None or node in wanted[t]:
                            own = at == node
                            yield b.Block, t, int(node), ranges[own], counts[:, own]

    def split_nodes(wanted: dict[int, set[int]]) -> list:
        """The best split of each wanted node and the sampled rows on both sides."""
        def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, t, node, ranges, counts in sampled(parts, wanted):
                found = [[np.bincount(x, c, CODES) for x in ranges.T] for c in counts]
                yield pd.DataFrame({"Tree": [t], "Node": [node], "Counts": [np.array(found).ravel()]})

        def choose(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            counts = np.sum(part["Counts"].to_list(), axis=0).reshape(2, n_features, 1, CODES)
            tried = _tried(np.random.default_rng([seed, *key, 0, 0]), 1, n_features)[0]
            gain, feature, cut = best_splits((counts[:, j] * tried[j] for j in range(n_features)), counts[:, 0].sum(axis=2), min_instances)
            by_range = counts[:, feature[0], 0].sum(axis=0)
            low = by_range[:cut[0] + 1].sum()
            return pd.DataFrame([(*key, gain[0], feature[0], cut[0], low, by_range.sum() - low)], columns=["Tree", "Node", "Gain", "Feature", "Cut", "Low", "High"])

        return blocks.mapInPandas(count, "Tree int, Node int, Counts array<double>").groupBy("Tree", "Node").applyInPandas(
            choose, "Tree int, Node int, Gain double, Feature int, Cut int, Low double, High double").collect()

    gains: dict[int, dict[int, float]] = {t: {} for t in trunks}
    large = {t: {0} for t in trunks} if n_rows > BRANCH_ROWS else {}
    while large:
        found, large = split_nodes(large), {}
        for r in found:
            feature, cut, child, depth = trunks[r.Tree]
            if r.Gain > 0:
                feature[r.Node], cut[r.Node], child[r.Node], gains[r.Tree][r.Node] = r.Feature, r.Cut, len(child), r.Gain
                for size in (r.Low, r.High):
                    if size > BRANCH_ROWS and depth[r.Node] + 1 < max_depth:
                        large.setdefault(r.Tree, set()).add(len(child))
                    for values, new in ((feature, 0), (cut, 0), (child, 0), (depth, depth[r.Node] + 1)):
                        values.append(new)

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, t, node, ranges, counts in sampled(parts, None):
            yield pd.DataFrame({"Block": [block], "Tree": [t], "Node": [node], "Ranges": [ranges.tobytes()], "Counts": [counts.astype(np.int32).tobytes()]})

    def branch(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("Block")
        ranges = np.frombuffer(b"".join(part["Ranges"]), np.uint8).reshape(-1, n_features)
        counts = np.concatenate([np.frombuffer(c, np.int32).reshape(2, -1) for c in part["Counts"]], axis=1)
        nodes = grow_branch(ranges, counts, np.random.default_rng([seed, *key, 0]), min_instances, max_depth - trunks[key[0]][3][key[1]])
        return pd.DataFrame([{"Tree": key[0], "Node": key[1]} | nodes])

    def whole(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        """A tree's trunk with each branch in the place of the end that it grew from."""
        own = trunks[key[0]]
        nodes = {"Feature": np.array(own[0]), "Cut": np.array(own[1]), "Child": np.array(own[2]), "Chance": np.zeros(len(own[0])),
                 "Gains": np.array([gains[key[0]].get(i, 0.0) for i in range(len(own[0]))])}
        for b in part.sort_values("Node").to_dict("records"):
            b["Child"] = np.where(b["Child"] > 0, b["Child"] + len(nodes["Child"]) - 1, 0)
            for name in nodes:
                nodes[name][b["Node"]] = b[name][0]
                nodes[name] = np.concatenate([nodes[name], b[name][1:]])
        return pd.DataFrame([{"Tree": key[0]} | nodes])

    drawn = blocks.mapInPandas(draw, "Block int, Tree int, Node int, Ranges binary, Counts binary")
    trees = drawn.repartition(num_trees, "Tree", "Node").groupBy("Tree", "Node").applyInPandas(branch, f"Tree int, Node int, {TREE}")
    if any(gains.values()):
        trees = trees.groupBy("Tree").applyInPandas(whole, f"Tree int, {TREE}")
    return GrownForest(features, edges, kept_table(trees.select("Tree", "Feature", "Cut", "Child", "Chance", "Gains"), "forest"))
