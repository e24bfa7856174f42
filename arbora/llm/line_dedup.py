"""Removal of repeated and near-repeated lines across documents, by an exact similarity join.

A line's tokens are its distinct runs of five words. Tokens are ordered from rare to
frequent; two similar lines share a token among the first few of each (prefix filter), so
frequent phrases bring no lines together. Lines of very different sizes (length filter)
and pairs whose remaining tokens cannot reach the overlap (positional filter) are passed
over, and the rest are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.components import components
from arbora.llm.set_links import (
    blocks_of,
    by_rarity,
    in_filter,
    key_rows,
    links_within_blocks,
    membership_filter,
    parity_sketch,
    possible_blocks,
    prefix_length,
    shingle_order,
    set_ids,
)
from arbora.llm.shingles import distinct, shingles, slices, words
from arbora.session import read_table, reliable_checkpoint


class LineSets:
    """Token sets of all lines of a batch of texts, as flat arrays."""

    def __init__(self, texts: pa.Array, width: int, order: np.ndarray | None = None):
        lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        self.text = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
        firsts = np.searchsorted(self.text, np.arange(len(texts)))
        self.number = np.arange(len(self.text)) - firsts[self.text]
        hashes, offsets, _, _ = words(pc.list_flatten(lines))
        tokens, offsets = shingles(hashes, offsets, width)
        self.tokens, offsets = distinct(tokens if order is None else by_rarity(tokens, order), offsets)
        self.starts, self.sizes = offsets[:-1], np.diff(offsets)
        self.line = np.repeat(np.arange(len(self.text)), self.sizes)
        self.ids = set_ids(self.tokens, offsets)


class PrefixLists:
    """Similarity search with prefix, length and positional filters over sets sorted from rare to frequent."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        lengths = prefix_length(self.sizes, percent)
        tokens = np.concatenate([s[:n] for s, n in zip(sets, lengths)])
        owner = np.repeat(np.arange(len(sets)), lengths)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], owner[order]
        self.place = (np.arange(len(tokens)) - (np.cumsum(lengths) - lengths)[owner])[order]

    def search(self, found: np.ndarray) -> np.ndarray:
        """Numbers of the sets linked to ``found``."""
        n, percent = len(found), self.percent
        first = found[: prefix_length(n, percent)]
        starts, ends = (np.searchsorted(self.tokens, first, side) for side in ("left", "right"))
        at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)] or [np.zeros(0, np.int64)])
        place = np.repeat(np.arange(len(first)), ends - starts)
        # The first shared token decides: its places bound the overlap.
        others, once = np.unique(self.owner[at], return_index=True)
        sizes = self.sizes[others]
        most = 1 + np.minimum(n - place[once] - 1, sizes - self.place[at[once]] - 1)
        fits = (sizes * 100 >= n * percent) & (n * 100 >= sizes * percent) & (most * (100 + percent) >= percent * (n + sizes))
        shared = ((k, len(np.intersect1d(found, self.sets[k], assume_unique=True))) for k in others[fits].tolist())
        return np.array([k for k, both in shared if 100 * both >= percent * (n + len(self.sets[k]) - both)], np.int64)


def repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Lines to remove: ``document`` (``xxhash64`` of id and text), ``line_no`` (from 0).

    Lines linked by a similarity of ``percent`` or more, directly or through others, form a
    group, of which the first line by document id, then place, stays. Lines without words
    are in no group. Wholly identical rows are one document.
    """
    order = docs.sparkSession.sparkContext.broadcast(shingle_order(docs, width))

    def keyed(test: Callable | None) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = LineSets(batch.column("text"), width, order.value)
                lengths = prefix_length(found.sizes, percent)
                _, first = np.unique(found.ids, return_index=True)
                once = np.zeros(len(found.ids), bool)
                once[first] = True
                taken = once[found.line] & (np.arange(len(found.line)) - found.starts[found.line] < lengths[found.line])
                ids, sketches = [], []
                if test:
                    taken[taken] = test(found.tokens[taken])
                    for k in np.unique(found.line[taken]).tolist():
                        ids.append(int(found.ids[k]))
                        sketches.append(parity_sketch(found.tokens[found.starts[k] : found.starts[k] + found.sizes[k]]).tobytes())
                yield key_rows(found.tokens[taken], found.ids[found.line[taken]], ids, sketches)

        return docs.select("text").mapInArrow(rows, "key long, id long, found binary")

    blocks, sketches = blocks_of(keyed)
    blocks = possible_blocks(sketches, blocks, percent)
    bits = docs.sparkSession.sparkContext.broadcast(membership_filter(blocks, "id"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            found = LineSets(batch.column("text"), width, order.value)
            rows = np.flatnonzero(found.sizes)
            held = in_filter(bits.value, found.ids)
            sets = []
            for k in rows.tolist():
                new = held[k] and (key := int(found.ids[k])) not in seen
                if new:
                    seen.add(key)
                sets.append(found.tokens[found.starts[k] : found.starts[k] + found.sizes[k]].tobytes() if new else None)
            text = pa.array(found.text[rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(text), batch.column("document").take(text), pa.array(found.number[rows].astype(np.int32)), pa.array(found.ids[rows]), pa.array(sets, pa.binary())],
                ["doc_id", "document", "line_no", "id", "found"],
            )

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), "text")
    every = reliable_checkpoint(keyed.mapInArrow(lines, "doc_id long, document long, line_no int, id long, found binary"))
    links = links_within_blocks(every.where("found is not null").select("id", "found"), blocks, percent, PrefixLists)
    groups = components(links)
    placed = every.drop("found").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "document", "line_no")
    first = placed.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1").select("group", "first")
    later = placed.join(first, "group").where((F.col("document") != F.col("first.document")) | (F.col("line_no") != F.col("first.line_no")))
    return later.select("document", "line_no").distinct()


def remove_repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without lines that repeat an earlier one, and ``removed_lines``, their number.

    All rows and columns stay; a text may become empty, and a null text stays null. A
    column named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    later = repeated_lines(docs, width, percent).groupBy("document").agg(F.collect_set("line_no").alias("_later"))
    joined = docs.withColumn("document_", F.xxhash64("doc_id", "text")).join(later.withColumnRenamed("document", "document_"), "document_", "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_later", k)), "\n")
    text = F.when(F.col("_later").isNull(), F.col("text")).otherwise(kept)
    number = F.coalesce(F.array_size("_later"), F.lit(0))
    return joined.withColumns({"text": text, "removed_lines": number}).select(*docs.columns, "removed_lines")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with each repeated or near-repeated line left only where it stands first."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
