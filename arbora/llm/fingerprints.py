"""Near-equal documents by 64-bit text fingerprints (SimHash).

Texts that share most of their three-word runs have fingerprints that differ in few bits.
Fingerprints are cut into six blocks of bits. Two of them that differ in two bits or fewer
agree in at least four blocks, so they meet in one of the 15 choices of four blocks, where
their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbora.llm.components import components
from arbora.llm.shingles import signed
from arbora.session import read_table, reliable_checkpoint

#: Words of a text that are hashed at once.
_CHUNK = 1 << 16
#: First bit of each block, and the end.
_BLOCKS = (0, 11, 22, 33, 44, 54, 64)
#: Fingerprints that are compared with each other where they agree in four blocks; larger groups meet by halves.
_COMPARED = 32


def fingerprint(text: bytes | None) -> int:
    """Bits that over half of the hashes of the text's three-word runs have set.

    Words are separated by ASCII white space, with A-Z lower-cased; runs count as often as
    they occur. A shorter text is one run, and a text without words has no bit set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - 2)
    counts = np.zeros(64, np.int64)
    for start in range(0, runs, _CHUNK):
        part = words[start : start + _CHUNK + 2]
        joined = map(b" ".join, zip(part, part[1:], part[2:]) if len(words) > 2 else [words])
        hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in joined], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def text_fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``fingerprint`` of a binary column, as a signed number."""
    for texts in batches:
        yield pa.array(signed(np.array([fingerprint(text.as_py()) for text in texts], np.uint64)))


def near_fingerprints(found: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the distinct numbers in ``found(print)`` that differ in two bits or fewer.

    They connect all such numbers, if not each pair directly. Groups that agree in four
    blocks and hold many numbers are not compared pair by pair: each number is listed under
    itself and under every number that is one bit away. Those on one list differ in two
    bits at most, and all that do share a list.
    """
    free = [sum(((1 << _BLOCKS[k + 1]) - (1 << _BLOCKS[k])) for k in two) for two in combinations(range(6), 2)]
    masks = F.array(*(F.lit(int(m)) for m in signed(np.array(free, np.uint64))))
    placed = found.select("print", F.explode(masks).alias("free")).withColumn("rest", F.expr("print & ~free"))
    placed = reliable_checkpoint(placed.selectExpr("*", "count(*) over (partition by free, rest) as n").where("n > 1"))

    few = placed.where(F.col("n") <= _COMPARED)
    pairs = few.alias("x").join(few.alias("y"), ["free", "rest"]).where("x.print < y.print and bit_count(x.print ^ y.print) <= 2")
    compared = pairs.selectExpr("x.print as a", "y.print as b")

    many = placed.where(F.col("n") > _COMPARED).groupBy("print").agg(F.bit_or("free").alias("free"))
    near = F.expr("array_append(transform(filter(sequence(0, 63), k -> getbit(free, k) = 1), k -> print ^ shiftleft(1L, k)), print)")
    listed = many.select("print", F.explode(near).alias("list"))
    firsts = listed.groupBy("list").agg(F.min("print").alias("b"))
    return compared.union(listed.join(firsts, "list").where("print != b").select("print", "b")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest document id that links of near fingerprints reach, the
    document's own included. Null texts and texts without words share fingerprint zero.
    Repeated rows stay; a null id gets the smallest id of its group, null if there is none.
    Other columns are ignored, and an empty table gives an empty one.
    """
    prints = reliable_checkpoint(docs.select("doc_id", text_fingerprint(F.col("text").cast("binary")).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = components(near_fingerprints(distinct.select("print"))).withColumnRenamed("id", "print")
    firsts = groups.join(distinct, "print").groupBy("component").agg(F.min("first").alias("least"))
    reached = distinct.join(groups.join(firsts, "component"), "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return prints.join(reached, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and the groups that near ones form."""
    return near_copies(read_table(spark, tables_dir, "documents"))
