"""Hard negatives: for an anchor and one of its positives, the best rows of other labels within a score window.

Scores are inner products.  Each vector gets one more component, which makes all of them equally long; a score then
falls with the angle between anchor and row.  Cover trees over these vectors give every node a centre and the angle
that covers all rows below it, and so bounds for their scores.  An anchor goes down a tree, leaves out nodes
that lie outside its window, and reads the remaining leaves in the order of their upper bounds until no other can
hold a better row.  Rows in a leaf are scored exactly, with integers.

Rows are dealt into blocks of bounded size with a tree each.  Blocks of anchors search every tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.text import map_batches
from ledgerline.workspace import saved

SCALE = 256
TREE_ROWS = 8192
LEAF_ROWS = 128
FANOUT = 8
ANCHOR_BLOCK = 1024
# Longest vector, after scaling, whose scores are exact.
MAX_NORM = 2.0**24
NODE = np.dtype([("centre", "<i4"), ("parent", "<i4"), ("first", "<i4"), ("end", "<i4"), ("leaf", "?"), ("angle", "<f8")])
_none = -(2**62)


def on_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more component, as directions of equal length, and that length."""
    squares = (vectors * vectors).sum(axis=1)
    radius = float(np.sqrt(squares.max(initial=1.0)))
    return np.column_stack([vectors, np.sqrt(np.maximum(radius * radius - squares, 0))]) / radius, radius


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors and the tree's nodes, parents first; a node covers a range of that order.

    A node's children are centred on vectors chosen farthest first, until half its angle covers all or it has
    FANOUT children.  Each vector goes to the nearest centre.
    """
    points, _ = on_sphere(vectors)
    order, nodes, at = np.arange(len(points)), [(0, -1, 0, len(points), False, np.pi)], 0
    while at < len(nodes):
        centre, parent, first, end, _, _ = nodes[at]
        own = order[first:end]
        nearness = points[own] @ points[centre]
        angle = float(np.arccos(np.clip(nearness.min(), -1, 1)))
        leaf = len(own) <= LEAF_ROWS or angle < 1e-6
        nodes[at] = (centre, parent, first, end, leaf, angle)
        if not leaf:
            centres, nearest = [centre], np.zeros(len(own), int)
            while len(centres) < FANOUT and (far := int(nearness.argmin()), nearness[far] < np.cos(angle / 2))[1]:
                near = points[own] @ points[own[far]]
                nearest[near > nearness] = len(centres)
                nearest[far] = len(centres)
                nearness = np.maximum(near, nearness)
                centres.append(int(own[far]))
            order[first:end] = own[np.argsort(nearest, kind="stable")]
            ends = first + np.cumsum(np.bincount(nearest, minlength=len(centres)))
            nodes += [(c, at, a, b, False, 0.0) for c, a, b in zip(centres, [first, *ends], ends, strict=False) if a < b]
        at += 1
    return order, np.array(nodes, NODE)


class TreeSearch:
    """Finds the best rows of one tree for many anchors at once.  ``rows_read`` counts the scores computed."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        points, self.radius = on_sphere(vectors)
        self.centres, self.nodes = points[nodes["centre"]], nodes
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.by_id = np.sort(ids)
        # Among equal scores the smaller id comes first: a key holds the score, then the place of the id from the end.
        self.span = 1 << len(ids).bit_length()
        self.tie = self.span - 1 - np.searchsorted(self.by_id, self.ids)
        self.rows_read = 0

    def leaf_bounds(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest score that each leaf may hold for each anchor; -inf where none can lie in the window."""
        length = np.linalg.norm(anchors, axis=1)
        reach, slack = length * self.radius, 1 + 1e-6 * length * self.radius
        unit = anchors / np.maximum(length, 1)[:, None]
        bounds = np.full((len(self.nodes), len(anchors)), -np.inf)
        for k, node in enumerate(self.nodes):
            open_ = np.arange(len(anchors)) if k == 0 else np.flatnonzero(bounds[node["parent"]] > -np.inf)
            angle = np.arccos(np.clip(unit[open_] @ self.centres[k][:-1] * (length[open_] / np.maximum(length[open_], 1e-9)), -1, 1))
            most = reach[open_] * np.cos(np.maximum(angle - node["angle"], 0)) + slack[open_]
            least = reach[open_] * np.cos(np.minimum(angle + node["angle"], np.pi)) - slack[open_]
            inside = (most >= low[open_]) & (least <= high[open_])
            bounds[k, open_[inside]] = most[inside]
        return bounds[self.nodes["leaf"]].T

    def best(self, k: int, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, same_label: bool,
             low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``k`` rows for each anchor with a score from ``low`` to ``high``: anchor's place, id, score."""
        bounds, leaves = self.leaf_bounds(anchors, low, high), self.nodes[self.nodes["leaf"]]
        order = np.argsort(-bounds, axis=1)
        keys = np.full((len(anchors), k), _none, np.int64)
        # Each turn takes twice as many of an anchor's next leaves as the one before, and those of all anchors together.
        turn, step = 0, 1
        while turn < len(leaves):
            leaf = order[:, turn : turn + step]
            worst = np.maximum(keys.min(axis=1) // self.span, _none // self.span + 1)
            anchor, column = np.nonzero(np.take_along_axis(bounds, leaf, axis=1) >= worst[:, None])
            if not len(anchor):
                break
            leaf = leaf[anchor, column]
            by_leaf = np.argsort(leaf, kind="stable")
            for own in np.split(anchor[by_leaf], np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                one = leaves[leaf[by_leaf[0]]]
                by_leaf = by_leaf[len(own) :]
                rows = slice(one["first"], one["end"])
                scores = (anchors[own] @ self.vectors[rows].T).astype(np.int64)
                fits = (labels[own, None] == self.labels[rows]) == same_label
                fits &= (ids[own, None] != self.ids[rows]) & (scores >= low[own, None]) & (scores <= high[own, None])
                found = np.where(fits, scores * self.span + self.tie[rows], _none)
                keys[own] = -np.partition(-np.hstack([keys[own], found]), k - 1, axis=1)[:, :k]
                self.rows_read += scores.size
            turn, step = turn + step, 2 * step
        place, column = np.nonzero(keys != _none)
        key = keys[place, column]
        return place, self.by_id[self.span - 1 - key % self.span], key // self.span


def scaled_rows(rows: DataFrame, anchor: Column, scale: int) -> DataFrame:
    """Id, label, whether the row is an anchor, and the vector as whole numbers; one row for each id."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), anchor.alias("anchor"), whole.alias("v"))
            .where(length < MAX_NORM).groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
            .select("id", "row.*", F.size("row.v").alias("width")))


def build_trees(rows: DataFrame, trees: int) -> DataFrame:
    """One row per cover tree, its arrays as binary columns."""
    schema = "width int, tree int, ids binary, labels binary, vectors binary, tree_order binary, nodes binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        vectors = rows["v"].combine_chunks().values.to_numpy().reshape(len(rows), -1)
        order, nodes = cover_tree(vectors)
        arrays = [rows["id"].to_numpy(), rows["label"].to_numpy(), vectors.astype("<f4"), order, nodes]
        return pa.Table.from_arrays([*(pa.array([k.as_py()], pa.int32()) for k in key), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], schema=arrow)

    return (rows.select("width", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int").alias("tree"), "id", "label", "v")
            .groupBy("width", "tree").applyInArrow(build, schema))


def search_trees(trees: DataFrame, tree_count: int, anchors: DataFrame, blocks: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    """The first ``k`` rows for each anchor: of its own label, or of others within ``window`` per cent of ``positive_score``."""
    block = F.pmod(F.xxhash64("id", "positive_id"), F.lit(blocks)).alias("block")
    packed = anchors.groupBy("width", block).agg(F.collect_list(F.struct("id", "label", "positive_id", "positive_score", "v")).alias("anchors"))
    pairs = (packed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(tree_count - 1))))
             .join(trees.hint("merge"), ["width", "tree"]).drop("tree", "block"))

    def search(batch):
        for row in range(len(batch)):
            width = batch["width"][row].as_py()
            ids, labels, vectors, order, nodes = (
                np.frombuffer(batch[c][row].as_py(), t) for c, t in
                (("ids", "<i8"), ("labels", "<i8"), ("vectors", "<f4"), ("tree_order", "<i8"), ("nodes", NODE)))
            tree = TreeSearch(ids, labels, vectors.reshape(-1, width).astype(float), order, nodes)
            queries = batch["anchors"][row].values
            own = {c: queries.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "positive_id", "positive_score")}
            score = own["positive_score"]
            low, high = (np.full(len(score), -np.inf), np.full(len(score), np.inf)) if window is None else (
                -(-window[0] * score // 100), window[1] * score // 100)
            place, found, scores = tree.best(k, own["id"], own["label"], queries.field("v").flatten().to_numpy().reshape(-1, width),
                                             window is None, low, high)
            yield [own["id"][place], own["positive_id"][place], score[place], found, scores]

    found = map_batches(pairs, search, "anchor_id long, positive_id long, positive_score long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = SCALE) -> DataFrame:
    """The hard negatives of each anchor and positive, best first.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says which rows are anchors.  Components are
    multiplied by ``scale`` and rounded down; a score is the inner product of two such vectors, equal scores are
    ordered by id.  An anchor's positives are its best ``positives`` rows of the same label.  Its negatives for one of them
    have another label and a score within ``window`` per cent of the positive's.

    Rows without id, label or vector, with a missing or infinite component, an empty vector or one of MAX_NORM and more
    after scaling take no part.  Of several rows with one id, the smallest by label and vector counts.  Vectors are
    compared with those of their own width only.  Anchors without positives, and positives without negatives, have no rows.
    """
    ready = saved(scaled_rows(rows, anchor, scale), "scaled-vectors")
    total, anchors = ready.agg(F.count("*"), F.count_if("anchor")).first()
    tree_count, blocks = -(-max(total, 1) // TREE_ROWS), -(-max(anchors, 1) // ANCHOR_BLOCK)
    trees = saved(build_trees(ready, tree_count), "cover-trees")
    own = ready.where("anchor").drop("anchor")
    unknown = F.lit(0).cast("long")
    best = search_trees(trees, tree_count, own.withColumns({"positive_id": unknown, "positive_score": unknown}), blocks, positives, None)
    pairs = saved(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Both sides grow with the rows, and packed ones look smaller than they are: neither belongs in the driver.
    queries = own.join(pairs.hint("merge"), own["id"] == pairs["anchor_id"]).drop("anchor_id")
    found = search_trees(trees, tree_count, queries, blocks * positives, negatives, window)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
