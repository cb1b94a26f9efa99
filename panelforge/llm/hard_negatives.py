"""Mine hard negatives for contrastive training: rows of another label that come close to an anchor.

For each of an anchor's positives, negatives may score from one share to another of
what the positive scores.  These windows overlap, but their upper limits cut the
scores into disjoint slots.  So all rows are scored once, the best few of each slot
are kept, and the best few of any window are the first ones of its slot and those
below it.

Anchors and rows are packed into blocks.  Rows are dealt into lanes, the anchors
visit every lane, and a task multiplies the blocks that meet in its lane.  Only the
best few of each anchor, slot and lane leave a task.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .stages import store, use_small_batches

# Components become whole numbers of this fraction, so that scores are exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Per cent of a positive's score that a negative may have, at least and at most.
SHARES = (30, 90)

# Rows in a block, and numbers in its vectors, at most.
_ANCHOR_BLOCK, _ROW_BLOCK, _BLOCK_NUMBERS = 1024, 2048, 1 << 19
# Anchor blocks whose best rows a task holds at once.
_HELD = 8
_INT64 = np.iinfo(np.int64)


def _pack(size: int, fields: list[str]):
    """Arrow function that packs rows into blocks: each column becomes a list."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            columns = [pa.concat_arrays([x.column(f) for x in parts]) for f in fields]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], fields)

        parts, rows, numbers = [], 0, 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                longest = max(1, int(pc.max(pc.list_value_length(batch.column("vector"))).as_py()))
                room = max(1, min(size - rows, (_BLOCK_NUMBERS - numbers) // longest))
                part = batch.slice(at, room)
                parts.append(part)
                at += part.num_rows
                rows += part.num_rows
                numbers += part.num_rows * longest
                if rows >= size or numbers + longest > _BLOCK_NUMBERS:
                    yield block(parts)
                    parts, rows, numbers = [], 0, 0
        if parts:
            yield block(parts)

    return pack


def whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Scaled and floored vectors as the rows of a matrix; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    with np.errstate(over="ignore"):
        values = np.nan_to_num(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale))
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers; beyond 64 bits they stop at the limit."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width], other[:, :width]
    most = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * width
    if most < 2**24:
        return one.astype(np.float32) @ other.astype(np.float32).T
    if most < 2**53:
        return one @ other.T
    exact = [[int(x) for x in row] for row in one], [[int(x) for x in row] for row in other]
    return np.array([[min(max(sum(map(int.__mul__, a, b)), _INT64.min), _INT64.max) for b in exact[1]] for a in exact[0]],
                    np.int64).reshape(len(one), len(other))


class BestOfSlots:
    """The ``keep`` best rows of each slot of each anchor of a block, so far.

    ``limits`` are each anchor's upper limits in descending order and, last, the
    score below which nothing counts.  A slot reaches from its limit down to above the next one.
    """

    def __init__(self, ids: np.ndarray, limits: list[list[int]], keep: int):
        slots = max(map(len, limits)) - 1
        self.ids, self.keep, self.rows = ids, keep, 0
        self.top = np.full((len(ids), slots), _INT64.min)
        self.least = np.full((len(ids), slots), _INT64.max)
        for i, own in enumerate(limits):
            count = len(own) - 1
            self.top[i, :count] = own[:-1]
            self.least[i, :count] = [*(x + 1 for x in own[1:-1]), own[-1]][:count]
        self.found = np.zeros((4, 0), np.int64)  # anchor, slot, score, id

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the ``scores`` of rows with ``ids``, where ``allowed``."""
        at = 0
        while at < len(ids):  # growing strips: the first ones raise the bar for the others
            stop = min(len(ids), at + max(64, self.rows))
            self._add(scores[:, at:stop], ids[at:stop], allowed[:, at:stop])
            self.rows += stop - at
            at = stop

    def _add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        new = [self.found]
        for slot in range(self.top.shape[1]):
            top, least = (x[:, slot, None] for x in (self.top, self.least))
            if scores.dtype != np.int64:  # these scores are whole and exact, and rounding a limit keeps its side
                top, least = top.astype(scores.dtype), least.astype(scores.dtype)
            anchor, row = np.nonzero((scores >= least) & (scores <= top) & allowed)
            new.append(np.stack([anchor, np.full(len(anchor), slot), scores[anchor, row].astype(np.int64), ids[row]]))
        if sum(x.shape[1] for x in new[1:]):
            self._cut(np.concatenate(new, axis=1))

    def _cut(self, found: np.ndarray) -> None:
        anchor, slot, score, row = found
        found = found[:, np.lexsort((row, ~score, slot, anchor))]
        fresh = np.ones(found.shape[1], bool)
        fresh[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
        found = found[:, fresh]
        group = found[0] * self.top.shape[1] + found[1]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        self.found = found[:, place < self.keep]
        last = found[:, place == self.keep - 1]
        self.least[last[0], last[1]] = np.maximum(self.least[last[0], last[1]], last[2])

    def batch(self) -> pa.RecordBatch:
        anchor, slot, score, row = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(row)], ["anchor", "slot", "score", "id"])


def _search(keep: int, same_label: bool, scale: int):
    """Arrow function from meeting blocks of anchors and rows to the best rows of each anchor and slot."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: OrderedDict[int, tuple[BestOfSlots, np.ndarray, np.ndarray]] = OrderedDict()
        for batch in batches:
            for i in range(batch.num_rows):
                column = lambda name: batch.column(name)[i].values
                numbers = lambda name: column(name).to_numpy(zero_copy_only=False)
                anchors = numbers("anchor_ids")
                if (key := int(anchors[0])) not in held:
                    if len(held) == _HELD:
                        yield held.popitem(last=False)[1][0].batch()
                    held[key] = (BestOfSlots(anchors, column("anchor_limits").to_pylist(), keep),
                                 whole_numbers(column("anchor_vectors"), scale), numbers("anchor_labels"))
                best, vectors, labels = held[key]
                ids = numbers("ids")
                allowed = (labels[:, None] == numbers("labels")) == same_label
                best.add(products(vectors, whole_numbers(column("vectors"), scale)), ids, allowed & (anchors[:, None] != ids))
        for best, _, _ in held.values():
            yield best.batch()

    return search


def _best(anchors: DataFrame, blocks: DataFrame, keep: int, same_label: bool, scale: int) -> DataFrame:
    """The ``keep`` best rows of each anchor and slot: ``anchor``, ``slot``, ``score``, ``id``."""
    lanes = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = ["id", "label", "vector", "limits"]
    kind = dict(anchors.dtypes)["vector"]
    packed = anchors.select(*fields).mapInArrow(
        _pack(_ANCHOR_BLOCK, fields), f"id array<bigint>, label array<bigint>, vector array<{kind}>, limits array<array<bigint>>")
    packed = packed.toDF("anchor_ids", "anchor_labels", "anchor_vectors", "anchor_limits").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(lanes)).cast("int")).repartition(lanes, "lane")
    # Each lane gets a copy of all anchors, which Spark leaves out when it estimates their size; they must never be broadcast.
    found = packed.hint("merge").join(dealt, "lane").mapInArrow(
        _search(keep, same_label, scale), "anchor bigint, slot int, score bigint, id bigint")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= keep).drop("place")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "id", label: str = "label", vector: str = "vector",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, shares: tuple[int, int] = SHARES,
                        scale: int = SCALE) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Scores are inner products of vectors whose components became ``floor(scale * x)``;
    equal scores go by the smaller id.  An anchor's positives are the best
    ``positives`` other rows of its label.  Its negatives for one of them are the
    best ``negatives`` rows of other labels that score from ``shares[0]`` to
    ``shares[1]`` per cent of what the positive scores.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, or with
    a vector that is null or has a null or infinite component or one that isn't a
    number, take no part.  A shorter vector counts as filled up with zeros.  Ids
    tell rows apart, so a repeated row counts once.
    """
    spark = rows.sparkSession
    use_small_batches(spark)
    kind = "float" if dict(rows.dtypes)[vector] == "array<float>" else "double"
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.col(vector).cast(f"array<{kind}>").alias("vector"), is_anchor.alias("is_anchor"))
    fields = ["id", "label", "vector"]
    blocks = usable.select(*fields).mapInArrow(
        _pack(_ROW_BLOCK, fields), f"id array<bigint>, label array<bigint>, vector array<array<{kind}>>").toDF("ids", "labels", "vectors")
    anchors = store(usable.where("is_anchor").dropDuplicates(["id"]).drop("is_anchor"), "anchors")

    anything = F.array(F.lit(int(_INT64.max)), F.lit(int(_INT64.min)))
    share = lambda per_cent: F.col("score").cast("decimal(20,0)") * per_cent / 100
    positive = F.struct("id", "score", F.ceil(share(shares[0])).cast("bigint").alias("least"), F.floor(share(shares[1])).cast("bigint").alias("most"))
    chosen = store(_best(anchors.withColumn("limits", anything), blocks, positives, True, scale)
                   .groupBy("anchor").agg(F.collect_set(positive).alias("positives"))
                   .withColumn("positives", F.filter("positives", lambda x: x["least"] <= x["most"])).where(F.size("positives") > 0), "positives")

    of = lambda name: F.transform("positives", lambda x: x[name])
    limits = F.concat(F.sort_array(F.array_distinct(of("most")), asc=False), F.array(F.array_min(of("least"))))
    slots = anchors.join(chosen.select(F.col("anchor").alias("id"), limits.alias("limits")), "id")
    # Sorted by falling score: the complement of a whole number falls as the number grows.
    ranked = (_best(slots, blocks, negatives, False, scale).groupBy("anchor")
              .agg(F.sort_array(F.collect_set(F.struct(F.bitwise_not("score").alias("order"), "id"))).alias("ranked")))
    below = F.slice(F.filter("ranked", lambda x: x["order"] >= F.bitwise_not(F.col("positive.most"))), 1, negatives)
    return (chosen.withColumn("positive", F.explode("positives")).join(ranked, "anchor")
            .select("anchor", "positive", F.posexplode(F.filter(below, lambda x: x["order"] <= F.bitwise_not(F.col("positive.least")))))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("pos") + 1).alias("rank"),
                    F.col("col.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.bitwise_not("col.order").alias("negative_score")))
