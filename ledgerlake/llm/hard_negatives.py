"""Hard negatives for contrastive training, found through R-trees over the vectors.

Hard negatives are vectors of another label that are nearly as close to an anchor as its true neighbours. The
vectors of a task are packed into a tree by sort-tile-recursive: sorted and cut along one coordinate
after another, so that neighbours share a leaf. A node's bounding box gives an interval for the inner product
with an anchor, coordinate by coordinate. The search takes the most promising node first, and leaves out nodes
whose interval lies outside the wanted scores or strictly below the worst one that would still be returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.staging import saved

#: Vectors are cut to whole numbers at this scale, which makes scores exact and repeatable.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
SCORE_WINDOW = (30, 90)
#: Anchors in one pass over the vectors, and those that go down a tree together.
ANCHORS_PER_PASS, ANCHORS_TOGETHER = 20_000, 256
#: Vectors in one tree and in one leaf, and the children of a node.
TREE_VECTORS, LEAF_VECTORS, CHILDREN = 1 << 16, 256, 8


@dataclass
class Node:
    """A bounding box with either children or rows of vectors."""

    low: np.ndarray
    high: np.ndarray
    children: list[Node]
    rows: np.ndarray | None = None


def _tiles(vectors: np.ndarray, rows: np.ndarray, size: int, coordinates: list[int]) -> Iterator[np.ndarray]:
    """Cut rows into tiles of at most ``size``, sorting along one coordinate after another."""
    tiles = -(-len(rows) // size)
    if tiles <= 1:
        yield rows
        return
    slabs = tiles if len(coordinates) == 1 else int(np.ceil(tiles ** (1 / len(coordinates))))
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    length = -(-tiles // slabs) * size
    for start in range(0, len(rows), length):
        yield from _tiles(vectors, rows[start:start + length], size, coordinates[1:] or coordinates)


def pack(vectors: np.ndarray) -> Node:
    """An R-tree over the rows of a matrix."""
    # Cutting each coordinate in two at least, there is use for as many as the tiles can be halved.
    halvings = max(1, int(np.ceil(np.log2(max(1, len(vectors) / LEAF_VECTORS)))))
    widest = np.argsort(-vectors.var(axis=0), kind="stable")[:halvings].tolist()
    nodes = [Node(vectors[rows].min(axis=0), vectors[rows].max(axis=0), [], rows)
             for rows in _tiles(vectors, np.arange(len(vectors)), LEAF_VECTORS, widest)]
    while len(nodes) > 1:
        middles = np.array([(node.low + node.high) / 2 for node in nodes])
        grouped = [[nodes[i] for i in rows] for rows in _tiles(middles, np.arange(len(nodes)), CHILDREN, widest)]
        nodes = [Node(np.min([n.low for n in group], axis=0), np.max([n.high for n in group], axis=0), group)
                 for group in grouped]
    return nodes[0]


@dataclass
class Wanted:
    """What a group of anchors looks for: for each anchor, the best rows within each of its score windows.

    ``low`` and ``high`` have one row per anchor and one column per window.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def _best(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, equal scores by ascending id; groups ascend."""
    order = np.lexsort((ids, -scores, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < most]


def search_tree(tree: Node, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray,
                wanted: Wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window number (anchor * windows + window), id and score of the rows found."""
    windows = wanted.low.shape[1]
    group, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    floor = wanted.low.copy()  # rises to the worst score that is still among the best
    positive, negative = np.maximum(wanted.vectors, 0), np.minimum(wanted.vectors, 0)

    def open_for(anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return ((most[:, None] >= floor[anchors]) & (least[:, None] <= wanted.high[anchors])).any(axis=1)

    tie = count()
    everyone = np.arange(len(wanted.vectors))
    queue = [(0.0, next(tie), tree, everyone, np.full(len(everyone), -np.inf), np.full(len(everyone), np.inf))]
    while queue:
        _, _, node, anchors, least, most = heapq.heappop(queue)
        still = open_for(anchors, least, most)
        anchors = anchors[still]
        if not len(anchors):
            continue
        if node.rows is None:
            low, high = (np.array([getattr(child, side) for child in node.children]).T for side in ("low", "high"))
            least = positive[anchors] @ low + negative[anchors] @ high
            most = positive[anchors] @ high + negative[anchors] @ low
            for i, child in enumerate(node.children):
                own = open_for(anchors, least[:, i], most[:, i])
                if own.any():
                    heapq.heappush(queue, (-most[own, i].max(), next(tie), child, anchors[own], least[own, i], most[own, i]))
            continue
        products = wanted.vectors[anchors] @ vectors[node.rows].T
        allowed = (labels[node.rows] == wanted.labels[anchors, None]) == wanted.same_label
        allowed &= ids[node.rows] != wanted.ids[anchors, None]
        for window in range(windows):
            fits = allowed & (products >= floor[anchors, window, None]) & (products <= wanted.high[anchors, window, None])
            at, row = np.nonzero(fits)
            if len(at):
                group = np.append(group, anchors[at] * windows + window)
                found, scores = np.append(found, ids[node.rows[row]]), np.append(scores, products[at, row])
        kept = _best(group, scores, found, wanted.most)
        group, found, scores = group[kept], found[kept], scores[kept]
        full = np.flatnonzero(np.bincount(group, minlength=floor.size) == wanted.most)
        last = np.searchsorted(group, full, side="right") - 1
        floor.reshape(-1)[full] = scores[last]
    return group, found, scores


def _search(rows: DataFrame, anchors: pa.Table, windows: np.ndarray | None, most: int) -> DataFrame:
    """The best rows of each anchor and window: anchor (its place), window, id, score and rank.

    Without ``windows`` (low and high per anchor and window) the anchor's own label is searched, else all others.
    """
    own_ids, own_labels = (anchors.column(name).to_numpy() for name in ("id", "label"))
    matrix = _matrix(anchors.column("vector").combine_chunks())
    same_label = windows is None
    if same_label:
        windows = np.full((len(anchors), 1, 2), [-np.inf, np.inf])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), TREE_VECTORS):
                part = batch.slice(start, TREE_VECTORS)
                if n and n + len(part) > TREE_VECTORS:
                    yield from answer(pa.Table.from_batches(held))
                    held, n = [], 0
                held.append(part)
                n += len(part)
        if n:
            yield from answer(pa.Table.from_batches(held))

    def answer(part: pa.Table) -> Iterator[pa.RecordBatch]:
        vectors = _matrix(part.column("vector").combine_chunks(), matrix.shape[1])
        ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
        tree = pack(vectors)
        for start in range(0, len(own_ids), ANCHORS_TOGETHER):
            some = slice(start, start + ANCHORS_TOGETHER)
            own = np.pad(matrix[some], ((0, 0), (0, vectors.shape[1] - matrix.shape[1])))
            group, found, scores = search_tree(tree, vectors, ids, labels, Wanted(
                own, own_ids[some], own_labels[some], windows[some, :, 0], windows[some, :, 1], same_label, most))
            anchor, window = np.divmod(group, windows.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(anchor + start), pa.array(window), pa.array(found),
                                              pa.array(scores.astype(np.int64))], names=["anchor", "window", "id", "score"])

    order = W.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(scan, "anchor bigint, window bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; those with fewer components than others get zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), max(width, int(lengths.max(initial=0)))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = SCORE_WINDOW) -> DataFrame:
    """Positives and hard negatives of the anchors among embeddings (vec_id, embedding, label).

    A score is the inner product of two vectors with components cut to whole 1/256ths; higher scores come
    first, equal ones by vec_id. An anchor's positives are its best other rows with its label. For
    each of them, the negatives are the best rows of other labels with scores within ``window`` percent of the
    positive's. Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score and negative_score; anchors without positives and positives without negatives give no rows.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no part. Vectors that
    are shorter than others count as if filled up with zeros. Rows that repeat an anchor's id are never its
    positives or negatives; other repeated rows count each. Scores are exact below 2**53.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    chosen = saved(rows.where("is_anchor").drop("is_anchor"))
    passes = 1 + chosen.count() // ANCHORS_PER_PASS
    found = None
    for i in range(passes):
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow()
        if not len(anchors):
            continue
        best = saved(_search(rows.drop("is_anchor"), anchors, None, positives))
        low, high = (F.lit(percent) * F.col("score") / 100 for percent in window)
        local = best.select("anchor", F.col("rank"), F.ceil(low).alias("low"), F.floor(high).alias("high")).toArrow()
        windows = np.full((len(anchors), positives, 2), [np.inf, -np.inf])  # nothing fits where a positive is lacking
        at = local.column("anchor").to_numpy(), local.column("rank").to_numpy() - 1
        windows[at] = np.stack([local.column(side).to_numpy() for side in ("low", "high")], axis=-1)
        opposite = _search(rows.drop("is_anchor"), anchors, windows, negatives)
        names = embeddings.sparkSession.createDataFrame(pa.table(
            [pa.array(range(len(anchors)), pa.int64()), anchors.column("id")], names=["anchor", "anchor_id"]))
        positive = best.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")).join(F.broadcast(names), "anchor")
        mined = opposite.join(F.broadcast(positive), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        found = mined if found is None else found.unionByName(mined)
    if found is None:
        number = F.lit(0).cast("long")
        found = chosen.select(*[number.alias(c) for c in ("anchor_id", "positive_id")], F.lit(0).alias("rank"),
                              *[number.alias(c) for c in ("negative_id", "positive_score", "negative_score")])
    return found
