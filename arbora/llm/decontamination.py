"""Benchmark passages inside documents, by MinHash containment search and exact checks.

Short items inside long texts have a tiny Jaccard similarity with the whole text, so
items are partitioned by size and texts are cut, for each size, into overlapping windows
of about twice that size. An item and a window that holds it then agree in many of their
minimum hashes. Agreeing pairs are verified on their exact shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.set_links import in_filter, membership_filter
from arbora.llm.shingles import mix, shingles, signed, slices, words
from arbora.session import read_table, reliable_checkpoint

#: Hash functions of a signature. At a containment of 0.8 an item goes unseen in under 1 of 100,000 windows.
HASHES = 64
_FACTORS = mix(np.arange(HASHES, dtype=np.uint64), 31) | np.uint64(1)


#: Ways to look an item up: by minimum hashes, by some of its shingles, or by its whole word sequence.
BY_HASHES, BY_SHINGLES, BY_WORDS = range(3)


def size_partition(n: np.ndarray) -> np.ndarray:
    """Exponent of the smallest power of two that is ``n`` or more."""
    return np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64)


def _keys(least: np.ndarray, size: int) -> np.ndarray:
    """Join keys of minimum hashes ``[function, set]`` in one size partition."""
    return np.stack([mix(row, 1000 * size + k) for k, row in enumerate(least)])


def _shingle_keys(found: np.ndarray, size: int) -> np.ndarray:
    return mix(found, 1000 * size + HASHES)


def _word_keys(found: np.ndarray, length: int) -> np.ndarray:
    return mix(found, 500 + length)


def item_keys(items: DataFrame, width: int, containment: float) -> DataFrame:
    """``item``, ``way``, ``size`` and ``key`` for everything that items with words are looked up by.

    ``size`` is the size partition, or the number of words of an item of fewer than ``width``.
    """

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, word_offsets, _, _ = words(batch.column("text"))
            found, offsets = shingles(hashes, word_offsets, width)
            lengths = np.diff(word_offsets)
            out: list[tuple[np.ndarray, int, int, np.ndarray]] = []
            for length in range(1, width):
                rows = np.flatnonzero(lengths == length)
                if len(rows):
                    runs, at = shingles(hashes, word_offsets, length)
                    out.append((rows, BY_WORDS, length, _word_keys(runs[at[rows]], length)))
            rows = np.flatnonzero(lengths >= width)
            sizes = size_partition(np.diff(offsets)[rows])
            plain = np.zeros(len(rows), bool)
            for k, (row, size) in enumerate(zip(rows, sizes.tolist())):
                distinct, counts = np.unique(found[offsets[row] : offsets[row + 1]], return_counts=True)
                plain[k] = size_partition(np.array(len(distinct))) == size
                if not plain[k]:  # the least repeated ones are the most telling
                    enough = int((1 - containment) * len(distinct) + 1e-9) + 1
                    chosen = distinct[np.argsort(counts, kind="stable")[:enough]]
                    out.append((np.full(len(chosen), row), BY_SHINGLES, size, _shingle_keys(chosen, size)))
            for size in np.unique(sizes[plain]).tolist():
                at = rows[plain & (sizes == size)]
                least = np.stack([[(found[offsets[r] : offsets[r + 1]] * f).min() for r in at] for f in _FACTORS])
                out.append((np.tile(at, HASHES), BY_HASHES, size, _keys(least, size).ravel()))
            for at, way, size, keys in out:
                ids = batch.column("item").take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.full(len(at), way)), pa.array(np.full(len(at), size)), pa.array(signed(keys))], ["item", "way", "size", "key"]
                )

    return items.mapInArrow(signatures, "item long, way long, size long, key long")


def _runs_of_equals(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts rows by ``columns``, and where in it each group of equal rows starts."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[order][1:] != column[order][:-1]
    return order, np.flatnonzero(new)


def matching_windows(docs: DataFrame, lookups: list[tuple[int, int]], bits: np.ndarray, width: int) -> DataFrame:
    """Windows of the texts with a key that some item may have: ``doc``, ``passage``, ``keys``.

    ``lookups`` has each ``way`` and ``size`` that occurs among the items' keys.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, word_offsets, starts, ends = words(batch.column("text"))
            found, offsets = shingles(hashes, word_offsets, width)
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                continue
            texts = batch.column("text")
            first_byte = np.searchsorted(starts, starts[word_offsets[full]])  # number of the row's first word
            rows: list[tuple] = []
            for way, size in lookups:
                if way == BY_WORDS:
                    runs, run_offsets = shingles(hashes, word_offsets, size)
                    run_keys = _word_keys(runs, size)
                    at = np.flatnonzero(in_filter(shared.value, run_keys))
                    row = np.searchsorted(run_offsets, at, side="right") - 1
                    order, firsts = _runs_of_equals(row, run_keys[at])
                    for k in order[firsts]:
                        begin = word_offsets[row[k]] + at[k] - run_offsets[row[k]]
                        rows.append((row[k], begin, min(begin + size, word_offsets[row[k] + 1]), signed(run_keys[at[k : k + 1]])))
                    continue
                step = 1 << size
                if way == BY_SHINGLES:
                    found_keys = _shingle_keys(found, size)
                    at = np.flatnonzero(in_filter(shared.value, found_keys))
                    row = np.searchsorted(offsets, at, side="right") - 1
                    block = (at - offsets[row]) // step
                    later = block > 0  # a shingle stands in the window of its block and in the one before
                    at, row, block = np.append(at, at[later]), np.append(row, row[later]), np.append(block, block[later] - 1)
                    order, firsts = _runs_of_equals(row, block)
                    for members in np.split(order, firsts[1:]) if len(order) else ():
                        r, begin = row[members[0]], word_offsets[row[members[0]]] + block[members[0]] * step
                        rows.append((r, begin, min(begin + 2 * step + width - 1, word_offsets[r + 1]), signed(np.unique(found_keys[at[members]]))))
                    continue
                blocks = -(-np.diff(offsets)[full] // step)
                doc = np.repeat(np.arange(len(full)), blocks)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                at = offsets[full][doc] + number * step
                last = np.append(doc[1:] != doc[:-1], True)
                hit = np.zeros((HASHES, len(doc)), bool)
                keys = np.zeros((HASHES, len(doc)), np.uint64)
                for k, f in enumerate(_FACTORS):
                    least = np.minimum.reduceat(found * f, at)
                    least[:-1] = np.where(last[:-1], least[:-1], np.minimum(least[:-1], least[1:]))  # a window is two blocks
                    keys[k] = mix(least, 1000 * size + k)
                    hit[k] = in_filter(shared.value, keys[k])
                for w in np.flatnonzero(hit.any(axis=0)):
                    row = full[doc[w]]
                    begin = first_byte[doc[w]] + number[w] * step
                    end = min(begin + 2 * step + width - 1, word_offsets[row + 1])
                    rows.append((row, begin, end, signed(keys[hit[:, w], w].copy())))
            if not rows:
                continue
            data = pa.array(texts).fill_null("").cast(pa.large_binary())
            whole = np.cumsum([0, *(len(x.as_buffer()) if x.as_buffer() else 0 for x in data)])
            cut = [data[int(r)].as_buffer().to_pybytes()[starts[b] - whole[r] : ends[e - 1] - whole[r]].decode() for r, b, e, _ in rows]
            ids = batch.column("doc").take(pa.array([int(r) for r, *_ in rows]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cut), pa.array([k for *_, k in rows], pa.list_(pa.int64()))], ["doc", "passage", "keys"])

    return docs.mapInArrow(windows, "doc long, passage string, keys array<long>")


def exact_shingles(text: Column, width: int) -> Column:
    """Distinct runs of ``width`` words, or the whole sequence of a shorter text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1))), lambda k: F.array_join(F.slice(tokens, k, width), " "))
    return F.array_distinct(runs)


def find_contained(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """Items that stand in documents: ``text_key``, ``item_id``, ``containment``, ``passage``.

    An item stands in a text when a stretch of it, about twice as long as the item at
    least, holds ``containment`` or more of the item's distinct runs of ``width`` words. An
    item of fewer words stands wherever its words follow each other. ``text_key`` is ``xxhash64`` of the
    text, so copies of a text have one result. Null and wordless items and texts match
    nothing; repeated items with one id count by their best match.
    """
    items = items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    keys = reliable_checkpoint(item_keys(items.select("item", "text"), width, containment))
    lookups = sorted(map(tuple, keys.select("way", "size").distinct().collect()))
    texts = docs.select(F.xxhash64("text").alias("doc"), "text")
    found = reliable_checkpoint(matching_windows(texts, lookups, membership_filter(keys, "key"), width).withColumn("window", F.xxhash64("doc", "passage")))
    pairs = found.select("window", F.explode("keys").alias("key")).join(keys, "key").select("window", "item").distinct()
    runs = items.select("item", "item_id", exact_shingles(F.col("text"), width).alias("_item"))
    checked = (
        found.select("doc", "window", "passage").distinct().join(pairs, "window").join(runs, "item")
        .withColumn("containment", F.size(F.array_intersect("_item", exact_shingles(F.col("passage"), width))) / F.size("_item"))
        .where(F.col("containment") >= containment)
    )
    best = F.max(F.struct("containment", "passage"))
    return checked.groupBy(F.col("doc").alias("text_key"), "item_id").agg(best.alias("_best")).select("text_key", "item_id", "_best.*")


def decontaminate(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents in which no item stands; their columns and repeated rows stay as they are."""
    leaks = find_contained(docs, items, width, containment).select(F.col("text_key").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it stands there."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contained(docs, read_table(spark, tables_dir, "benchmark"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(found, "text_key").select("doc_id", "item_id", "containment", "passage")
