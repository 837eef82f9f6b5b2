"""Exact copies of texts, found by fingerprints that are put together from chunks.

A text is the number that its UTF-8 bytes spell in base 256, and its
fingerprint is that number modulo a prime: a polynomial in the bytes. Chunks
are hashed by themselves, each shifted by the bytes that follow it, and the
sum of these parts is the fingerprint of the whole. So the chunks of a huge
text are rows like any other, hashed by many tasks, and no later step holds
more than one chunk of it.

Texts with equal fingerprints are then compared chunk by chunk, so the result
is exact. The prime is drawn anew in each run. Should two different texts
ever share a fingerprint, the work starts over with another one.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from konbini.llm.lineage import settled

CHUNK_BYTES = 1 << 16
#: Parts are below 10**33, so decimals of 38 digits add up 100,000 of them: more than a text of 2 GB has.
_PART = "decimal(33,0)"


def _primes() -> Iterator[int]:
    """Random numbers of 33 digits that pass Fermat's test."""
    while True:
        number = 10**32 + 2 * secrets.randbelow(45 * 10**31) + 1
        if pow(3, number - 1, number) == 1:
            yield number


def chunk_part(chunk: bytes, after: int, prime: int) -> int:
    """What ``chunk`` adds to the fingerprint of a text that has ``after`` more bytes behind it."""
    return int.from_bytes(chunk) * pow(256, after, prime) % prime


def _parts(chunk: Column, after: Column, prime: int) -> Column:
    @F.arrow_udf(_PART)
    def parts(chunks: pa.Array, afters: pa.Array) -> pa.Array:
        found = (chunk_part(c.as_py(), a.as_py(), prime) for c, a in zip(chunks, afters))
        return pa.array([Decimal(part) for part in found], pa.decimal128(33))

    return parts(chunk, after)


def _text_chunks(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int) -> DataFrame:
    """``(row, id, sha256, n_bytes, place, chunk)``: every text cut into chunks, an empty one into a single empty chunk."""
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    last = F.greatest(F.octet_length("text") - 1, F.lit(0))
    cut = F.transform(
        F.sequence(F.lit(0), F.floor(last / chunk_bytes).cast("int")),
        lambda place: F.substring("text", place * chunk_bytes + 1, F.lit(chunk_bytes)),
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), text.alias("text"))
    digest, n_bytes = F.sha2("text", 256).alias("sha256"), F.octet_length("text").alias("n_bytes")
    return rows.select("row", "id", digest, n_bytes, F.posexplode(cut).alias("place", "chunk"))


def exact_copies(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Iterable[int] | None = None,
) -> DataFrame:
    """``(id, keep_id, group_size, kept, sha256)`` for every row of ``docs``.

    Rows with identical texts form a group, null counting as empty. The row
    with the largest id stays, and ``keep_id`` is its id. Of rows that repeat
    that id, or have none throughout the group, one stays. ``sha256`` is the
    digest of the text, for use outside. Other columns of ``docs`` are not read.

    Groups of any size are counted and compared by aggregates that Spark
    combines before it shuffles them; only texts that have a copy are compared.
    """
    chunks = settled(_text_chunks(docs, id_column, text_column, chunk_bytes))
    text = ["row", "id", "sha256", "n_bytes"]
    for prime in primes or _primes():
        after = F.greatest(F.col("n_bytes") - (F.col("place") + 1) * chunk_bytes, F.lit(0))
        parts = chunks.select(*text, _parts(F.col("chunk"), after, prime).alias("part"))
        whole = (F.sum("part") % F.lit(Decimal(prime)).cast(_PART)).cast(_PART)
        prints = settled(parts.groupBy(*text).agg(whole.alias("print")))
        groups = settled(
            prints.groupBy("n_bytes", "print").agg(
                F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
            )
        )
        copies = groups.where("group_size > 1").select("n_bytes", "print")
        copied = prints.join(copies, ["n_bytes", "print"]).select("row", "print")
        equal = (F.min("chunk") == F.max("chunk")).alias("equal")
        if chunks.join(copied, "row").groupBy("n_bytes", "print", "place").agg(equal).where("NOT equal").isEmpty():
            kept = (F.col("row") == F.col("keep.row")).alias("kept")
            found = prints.join(groups, ["n_bytes", "print"])
            return found.select("id", F.col("keep.id").alias("keep_id"), "group_size", kept, "sha256")
    raise ValueError("different texts share a fingerprint under each of the given primes")
