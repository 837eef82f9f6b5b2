"""Near-duplicate texts by SimHash fingerprints.

Fingerprints within a small Hamming distance are found in two steps. First
each fingerprint is embedded as the bit counts of its three-bit segments. The Manhattan distance of two such points never exceeds the
Hamming distance of their fingerprints, so only fingerprints that meet
another one on this integer grid can have a link. Those are then verified
exactly on the fingerprints themselves.

Both steps join on meeting points: two points at distance two or less have a
point in common that is at most one step from either. A fingerprint
therefore names its neighbours instead of being paired with every other
member of a dense group, and the work stays linear in such groups.

The tables joined here grow with the documents, so none is broadcast: the
driver would have to hold them.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.components import connected_components
from konbini.llm.lineage import settled

#: The greatest Hamming distance that one meeting point between two fingerprints covers.
MAX_DISTANCE = 2
_SEED = 42
_BLOCK = 1 << 16
_SEGMENTS = 21
_SEGMENT_ENDS = sum(1 << 3 * i for i in range(_SEGMENTS))


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    A to Z are lower-cased and words are split at ASCII white space. Each
    run of ``shingle_words`` words, repeats included, votes with its XXH64
    hash; a bit is set when over half the hashes have it. A text with fewer
    words votes as a whole; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, votes = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at : min(at + _BLOCK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` of a text column, as a bigint; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return prints(F.encode(text, "UTF-8"))


def _segment_counts(fp: Column) -> Column:
    """The bit counts of the 21 lowest three-bit segments, each in its own three bits."""
    shifted = [fp, F.shiftrightunsigned(fp, 1), F.shiftrightunsigned(fp, 2)]
    first, second, third = (bits.bitwiseAND(F.lit(_SEGMENT_ENDS)) for bits in shifted)
    return first + second + third


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``MAX_DISTANCE`` bits.

    Every link joins two fingerprints within that distance. Where several
    meet at one point, each is linked with the smallest of them.
    """
    counts = _segment_counts(F.col("fp"))
    steps = [counts] + [counts + F.lit(sign * (1 << 3 * i)) for i in range(_SEGMENTS) for sign in (1, -1)]
    grid = prints.select("fp", F.explode(F.array(*steps)).alias("point"))
    # Few points are shared, so each task can keep its part of them in a hash table and need not sort the grid.
    shared = settled(grid.groupBy("point").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high").select("point"))
    close = settled(grid.join(shared.hint("shuffle_hash"), "point", "left_semi").select("fp").distinct())

    flips = [F.col("fp")] + [F.col("fp").bitwiseXOR(F.shiftleft(F.lit(1).cast("bigint"), i)) for i in range(64)]
    near = close.select("fp", F.explode(F.array(*flips)).alias("point"))
    met = near.groupBy("point").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    return near.join(met.hint("merge"), "point").where("fp <> low").select(F.col("low").alias("a"), F.col("fp").alias("b")).distinct()


def simhash_groups(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """``(id, fp, component)`` for every row of ``docs``.

    Fingerprints link at ``MAX_DISTANCE`` or fewer differing bits, and
    ``component`` is the smallest id reachable over links, the row's own
    included. Null and wordless texts have fingerprint zero and link like
    any other. Repeated rows come back repeated; a null id gets the smallest
    id of its group. Other columns of ``docs`` are not read.
    """
    rows = settled(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")))
    prints = settled(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    found = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fp")
    grouped = settled(prints.join(found.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp")))
    smallest = settled(grouped.groupBy("component").agg(F.min("first_id").alias("smallest")))
    names = settled(grouped.join(smallest.hint("merge"), "component").select("fp", F.col("smallest").alias("component")))
    return rows.join(names.hint("merge"), "fp").select("id", "fp", "component")
