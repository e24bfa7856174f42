"""Hard negatives: vectors with another label that score almost as high as an anchor's positives.

Vectors are stored in blocks, one array for each dimension. An anchor reads the dimensions
of a block from its largest component to its smallest. What the unread ones can still add
lies between bounds known for the block, so after every few dimensions the vectors that
can no longer be among the results drop out, and few are read to the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbora.session import reliable_checkpoint

#: Scaled components count as this at most, so that scores of up to 4,096 dimensions fit 64 bits.
LARGEST = 1 << 25
#: Dimensions read between two rounds of dropping candidates.
_READ = 8
_ANY_SCORE = (-(1 << 62), 1 << 62)


def scaled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of whole numbers, for rows where nothing is null or not finite.

    Of rows with one id, that with the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    valid = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    return valid.select("vec_id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the ``k`` highest scores of any window, and their scores.

    ``columns`` has one row for each dimension; a window is a lowest and a highest score.
    Every candidate with one of the ``k`` best scores is returned, ties included.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor * np.stack([columns.min(axis=1), columns.max(axis=1)]), axis=0)[:, order]
    rest = np.concatenate([ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
    scores = np.zeros(len(candidates), np.int64)
    for start in range(0, len(order), _READ):
        read = order[start : start + _READ]
        scores = scores + anchor[read] @ columns[np.ix_(read, candidates)]
        unread = rest[:, min(start + _READ, len(order))]
        least, most = scores + unread[0], scores + unread[1]
        kept = np.zeros(len(candidates), bool)
        for lowest, highest in windows:
            certain = least[(least >= lowest) & (most <= highest)]
            bar = np.partition(certain, -k)[-k] if len(certain) >= k else lowest
            kept |= (most >= bar) & (least <= highest)
        candidates, scores = candidates[kept], scores[kept]
    return candidates, scores


def _pack(part: pd.DataFrame) -> pd.DataFrame:
    columns = np.ascontiguousarray(np.stack(part.vector.to_numpy()).T.astype(np.int32))
    names = ["length", "block", "ids", "labels", "columns"]
    return pd.DataFrame([[int(part.length.iloc[0]), int(part.block.iloc[0]), part.vec_id.to_numpy(np.int64).tobytes(), part.label.to_numpy(np.int64).tobytes(), columns.tobytes()]], columns=names)


def _scored(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int, chunk: int) -> DataFrame:
    """``anchor_id``, ``vec_id`` and ``score`` of what each block holds for each anchor's ``windows``."""
    numbers = blocks.groupBy("length").agg(F.count("*").cast("int").alias("blocks"))
    sizes = anchors.groupBy("length").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks")).join(numbers, "length")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = blocks.join(sizes.select("length", "chunks"), "length").withColumn("chunk", each("chunks")).drop("chunks")
    asked = anchors.join(sizes, "length").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int")).withColumn("block", each("blocks")).drop("chunks", "blocks")

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = {"anchor_id": [], "vec_id": [], "score": []}
        if len(block) and len(asking):
            ids, labels = (np.frombuffer(block[c].iloc[0], np.int64) for c in ("ids", "labels"))
            columns = np.frombuffer(block["columns"].iloc[0], np.int32).reshape(-1, len(ids)).astype(np.int64)
            for anchor, label, vector, windows in zip(asking.vec_id, asking.label, asking.vector, asking.windows):
                candidates = np.flatnonzero(((labels == label) & (ids != anchor)) if same_label else labels != label)
                found, scores = vertical_scan(columns, vector.astype(np.int64), candidates, windows, k)
                out["anchor_id"].append(np.full(len(found), anchor))
                out["vec_id"].append(ids[found])
                out["score"].append(scores)
        return pd.DataFrame({c: np.concatenate([np.zeros(0, np.int64), *x]) for c, x in out.items()})

    key = ["length", "block", "chunk"]
    return held.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(search, "anchor_id long, vec_id long, score long")


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, block_vectors: int = 8192, anchor_chunk: int = 4096
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that score clearly lower.

    ``rows`` holds ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A
    score is the inner product with the anchor after each component times 256 is rounded
    down. An anchor's positives are its ``positives`` highest scores of the same label. A
    negative scores between ``least_percent`` and ``most_percent`` of its positive, so none
    goes with a negative score. Higher scores come first, ties by smaller id. Returns
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.

    Rows with a null or a component that is not finite take no part, and vectors are only
    compared with those of their own length. Components beyond 131,072 count as that. An
    empty table gives an empty one. Every anchor meets every vector; tasks take blocks of
    ``block_vectors`` rows and up to about ``anchor_chunk`` anchors. Larger ones need more
    memory and send fewer copies of the vectors.
    """
    vectors = reliable_checkpoint(scaled_vectors(rows).withColumn("length", F.size("vector")).where("length > 0"))
    sizes = vectors.groupBy("length").agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"))
    dealt = vectors.join(sizes, "length").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    blocks = reliable_checkpoint(dealt.groupBy("length", "block").applyInPandas(_pack, "length int, block int, ids binary, labels binary, columns binary"))

    anchors = vectors.where(is_anchor)
    window = lambda low, high: F.array(low.cast("long"), high.cast("long"))
    near = _scored(blocks, anchors.withColumn("windows", F.array(window(*map(F.lit, _ANY_SCORE)))), True, positives, anchor_chunk)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    chosen = reliable_checkpoint(chosen.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    low, high = (F.expr(e) for e in (f"ceil({least_percent} * positive_score / 100BD)", f"floor({most_percent} * positive_score / 100BD)"))
    windows = chosen.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window(low, high)).alias("windows"))
    far = _scored(blocks, anchors.join(windows, "vec_id"), False, negatives, anchor_chunk).toDF("anchor_id", "negative_id", "negative_score")
    fits = f"{least_percent} * positive_score <= 100 * negative_score and 100 * negative_score <= {most_percent} * positive_score"
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = chosen.join(far, "anchor_id").where(fits).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
