"""Hard negatives: for an anchor and a positive, rows of other labels that are nearly as similar as the positive.

The vectors are packed into an R-tree by sort-tile-recursion: sorted along one coordinate and cut in half, each half along
the next one, and so on, down to boxes of a few hundred vectors. Between an anchor and a box, the products of each
coordinate have a least and a largest value, so their sums bound all scores inside. A search takes the most promising box
first and leaves out those that lie outside its window of scores or strictly below the worst result that it has. What it
returns is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.top_rows import keep_best
from vitrine.session import stored

TREE_ROWS = 16384  # vectors of one tree, the unit that tasks work on
BOX_ROWS = 256
ANCHORS = 1024  # anchors that search a tree together
SAMPLE = 4096  # vectors that decide where trees are cut; every vector is in a tree

_POINT = "id long, label long, vector array<double>, is_anchor boolean, tree int"
_TREE = "tree int, ids binary, labels binary, vectors binary, starts binary, least binary, most binary"
_ANCHORS = "anchor_ids binary, anchor_labels binary, anchor_vectors binary, slots binary, slot_scores binary"
_FOUND = "anchor_id long, slot long, slot_score double, id long, score double"


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
    most_percent: int = 95, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` picks.

    A row's score is its inner product with the anchor; higher ones come first, then smaller ids. An anchor's positives are
    its first ``positives`` other rows with its label. For each, the first ``negatives`` rows of other labels are returned
    whose score is ``least_percent`` to ``most_percent`` percent of the positive's. There may be fewer or none.

    Ids, labels and components are whole numbers; scores are exact below 2**53. Rows with a null id, label or vector, or
    with a null or non-finite component, take no part. A shorter vector counts as followed by zeros. Ids should be unique:
    rows that repeat one count one by one, but never as a positive or negative of their own id, and only the smallest of
    repeated anchors counts.
    """
    components = F.col(vector_column).cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.where(usable & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        components.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows, length = points.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(length or 0, 1)
    points = points.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    cuts = _cuts(points, rows, width)
    per_cell = -(-rows // (TREE_ROWS * len(cuts))) or 1
    placed = points.mapInArrow(lambda batches: _placed(batches, cuts, per_cell, width), _POINT)
    trees = stored(placed.groupBy("tree").applyInArrow(lambda group: _packed(group, width), _TREE), "vector_trees")
    anchors = placed.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "tree")).alias("row"))
    anchors = stored(anchors.select("id", "row.*"), "anchors")

    number_of_trees = len(cuts) * per_cell
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0.0).alias("score")))
    similar = _searched(anchors.withColumn("slots", any_score), trees, number_of_trees, width, positives, None)
    with_positives = anchors.hint("merge").join(
        similar.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("slots")),
        F.col("id") == F.col("anchor_id"),
    ).drop("anchor_id")
    found = _searched(with_positives, trees, number_of_trees, width, negatives, (least_percent, most_percent))
    return found.select(
        "anchor_id", F.col("slot").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("slot_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )


def _cuts(points: DataFrame, rows: int, width: int) -> np.ndarray:
    """For each cell of space where it begins: a row per cell of (axis, cut) along its path; one cell for few rows.

    Coordinates with the largest spread are cut first. Equal values are spread over both sides by :func:`_jitter`.
    """
    levels = min(max(rows - 1, 0) // TREE_ROWS, SAMPLE // 32).bit_length()
    if not levels:
        return np.zeros((1, 0, 2))
    some = points.sample(min(1.0, 2 * SAMPLE / rows), seed=1).select("id", "vector").limit(SAMPLE).toArrow()
    ids = some.column(0).to_numpy()
    values = _matrix(some.column(1).combine_chunks(), width) + _jitter(ids)[:, None]
    axes = np.argsort(-values.var(axis=0), kind="stable")
    cells, paths = [np.arange(len(ids))], [[]]
    for level in range(levels):
        axis = axes[level % width]
        middles = [float(np.median(values[cell, axis])) if len(cell) else 0.0 for cell in cells]
        paths = [path + [(axis, middle)] for path, middle in zip(paths, middles, strict=True) for _ in range(2)]
        cells = [
            half for cell, middle in zip(cells, middles, strict=True)
            for half in (cell[values[cell, axis] <= middle], cell[values[cell, axis] > middle])
        ]
    return np.array(paths)


def _jitter(ids: np.ndarray) -> np.ndarray:
    """A fixed fraction for each id, so that the rows of a very frequent vector fall on both sides of a cut through it."""
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) / 2.0**24


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _placed(batches: Iterator[pa.RecordBatch], cuts: np.ndarray, per_cell: int, width: int) -> Iterator[pa.RecordBatch]:
    levels = cuts.shape[1]
    for batch in batches:
        ids, values = batch.column(0).to_numpy(), _matrix(batch.column(2), width)
        cell, jitter = np.zeros(len(ids), np.int64), _jitter(ids)
        for level in range(levels):
            axis, middle = cuts[cell << (levels - level), level].T  # any cell below a node has the node's cut on its path
            cell = 2 * cell + (values[np.arange(len(ids)), axis.astype(np.int64)] + jitter > middle)
        part = (jitter * 2.0**24).astype(np.int64) % per_cell
        tree = pa.array((cell * per_cell + part).astype(np.int32))
        yield pa.record_batch([*batch.columns, tree], (*batch.schema.names, "tree"))


def _packed(group: pa.Table, width: int) -> pa.Table:
    """One row for a tree: its vectors box by box, by id within each, and the range of each box in every coordinate."""
    ids, values = group["id"].to_numpy(), _matrix(group["vector"].combine_chunks(), width)
    boxes, axes, level = [np.argsort(ids, kind="stable")], np.argsort(-values.var(axis=0), kind="stable"), 0
    while len(boxes[0]) > BOX_ROWS:
        axis = axes[level % width]
        boxes = [half for box in boxes for half in np.array_split(box[np.argsort(values[box, axis], kind="stable")], 2)]
        level += 1
    boxes = [box[np.argsort(ids[box], kind="stable")] for box in boxes]
    order, starts = np.concatenate(boxes), np.cumsum([0, *map(len, boxes)])
    least, most = (np.stack([edge(values[box], axis=0) for box in boxes]) for edge in (np.min, np.max))
    found = (ids[order], group["label"].to_numpy()[order], values[order], starts, least, most)
    return pa.table([group["tree"][:1], *([array.tobytes()] for array in found)], pa.schema(_names(_TREE)))


def _names(schema: str) -> list[tuple[str, pa.DataType]]:
    types = {"int": pa.int32(), "binary": pa.binary()}
    return [(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))]


def _searched(
    anchors: DataFrame, trees: DataFrame, number_of_trees: int, width: int, count: int, percents: tuple[int, int] | None,
) -> DataFrame:
    """For each anchor and each of its slots the first ``count`` rows of all trees, with their ``rank``.

    Without ``percents`` these are rows with the anchor's label, else rows of other labels in a window below the slot's
    score. Anchors that are close to each other search together.
    """
    def blocks(group: pa.Table) -> pa.Table:
        slots = group["slots"].to_pylist()
        most = max(map(len, slots))
        ids = np.zeros((len(slots), most), np.int64)
        scores = np.full((len(slots), most), np.nan)
        for row, own in enumerate(slots):
            ids[row, :len(own)], scores[row, :len(own)] = [slot["id"] for slot in own], [slot["score"] for slot in own]
        columns = (group["id"].to_numpy(), group["label"].to_numpy(), _matrix(group["vector"].combine_chunks(), width), ids, scores)
        cut = [[column[at:at + ANCHORS].tobytes() for at in range(0, len(slots), ANCHORS)] for column in columns]
        return pa.table(cut, pa.schema(_names(_ANCHORS)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                bytes_of = {name: batch.column(name)[pair].as_buffer() for name in batch.schema.names}
                yield _best(bytes_of, width, count, percents)

    packed = anchors.groupBy("tree").applyInArrow(blocks, _ANCHORS)
    everywhere = packed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(number_of_trees - 1))))
    # Spark takes the anchors for a small table, as it doesn't count that each tree gets them all. A broadcast would put
    # these copies into the driver and into every executor at once.
    found = everywhere.hint("merge").join(trees, "tree").drop("tree").mapInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _best(pair: dict[str, pa.Buffer], width: int, count: int, percents: tuple[int, int] | None) -> pa.RecordBatch:
    """The first ``count`` rows of one tree for every slot of one block of anchors."""
    anchor_ids, anchor_labels, ids, labels, starts = (
        np.frombuffer(pair[name], np.int64) for name in ("anchor_ids", "anchor_labels", "ids", "labels", "starts")
    )
    anchors, vectors, least, most = (
        np.frombuffer(pair[name]).reshape(-1, width) for name in ("anchor_vectors", "vectors", "least", "most")
    )
    slots = np.frombuffer(pair["slots"], np.int64).reshape(len(anchors), -1)
    slot_scores = np.frombuffer(pair["slot_scores"]).reshape(slots.shape)
    low, high = np.full(slots.shape, -np.inf), np.full(slots.shape, np.inf)
    if percents:  # an empty slot has no score, and no row is inside its window
        low, high = np.ceil(slot_scores * percents[0] / 100), np.floor(slot_scores * percents[1] / 100)
    best = np.full((*slots.shape, count), -np.inf)
    best_ids = np.zeros(best.shape, np.int64)

    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    at_most, at_least = up @ most.T + down @ least.T, up @ least.T + down @ most.T
    reach = np.minimum(at_most[:, :, None], high[:, None])
    reach[~((at_most[:, :, None] >= low[:, None]) & (at_least[:, :, None] <= high[:, None]))] = -np.inf
    for box in np.argsort(-reach.max(axis=(0, 2)), kind="stable"):
        # An equal score may still win by a smaller id, so only boxes strictly below the worst result are left out.
        open_slots = (reach[:, box] > -np.inf) & (reach[:, box] >= best[:, :, -1])
        searching = np.flatnonzero(open_slots.any(axis=1))
        if not len(searching):
            continue
        inside = slice(starts[box], starts[box + 1])
        scores = anchors[searching] @ vectors[inside].T
        same_label = anchor_labels[searching, None] == labels[None, inside]
        scores[(same_label == bool(percents)) | (anchor_ids[searching, None] == ids[None, inside])] = -np.inf
        for slot in range(slots.shape[1]):
            rows = np.flatnonzero(open_slots[searching, slot])
            own, lows, highs = scores[rows], low[searching[rows], slot, None], high[searching[rows], slot, None]
            own[(own < lows) | (own > highs)] = -np.inf
            into = searching[rows]
            best[into, slot], best_ids[into, slot] = keep_best(best[into, slot], best_ids[into, slot], own, ids[inside])

    anchor, slot, _ = there = np.nonzero(best > -np.inf)
    columns = (anchor_ids[anchor], slots[anchor, slot], slot_scores[anchor, slot], best_ids[there], best[there])
    return pa.record_batch(list(map(pa.array, columns)), ("anchor_id", "slot", "slot_score", "id", "score"))
