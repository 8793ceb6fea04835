"""Exact deduplication with a Grace hash table over complete texts.

Two texts are equal when they are identical after lower-casing A-Z only. Every task first drops
the copies within its own input, so a text that fills a third of the table reaches the shuffle
once per task. The distinct texts are then dealt over partitions by their digest. A partition
that doesn't fit in memory is split into spill files by further bits of the digest, again and
again, until each bucket fits an open-addressing table that compares complete contents. Spill
files belong to one running task and are gone when it ends; a lost task starts over.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

MEMORY_BYTES = 48_000_000
FAN_OUT = 16


def normalized(text: str | None) -> bytes:
    """UTF-8 bytes of ``text`` with A-Z in lower case; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


class ContentTable:
    """Open-addressing table from complete contents to numbers 0, 1, 2, ..."""

    def __init__(self, capacity: int):
        self.mask = (1 << max(4, (2 * capacity).bit_length())) - 1
        self.slots = [-1] * (self.mask + 1)
        self.contents: list[bytes] = []

    def number(self, digest: bytes, content: bytes) -> int:
        """The number of ``content``, a new one if it isn't there yet."""
        at = int.from_bytes(digest[-8:], "little") & self.mask
        while (found := self.slots[at]) >= 0:
            if self.contents[found] == content:
                return found
            at = (at + 1) & self.mask
        self.slots[at] = len(self.contents)
        self.contents.append(content)
        return self.slots[at]


def collapse(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each distinct text: the row with the largest ``id``, copies summed up."""
    table = pa.Table.from_batches(batches).combine_chunks()
    known = ContentTable(table.num_rows)
    winner: list[int] = []
    copies: list[int] = []
    ids = table["id"].to_pylist()
    for i, (digest, text, id_, n) in enumerate(zip(table["digest"].to_pylist(), table["text"].to_pylist(),
                                                   ids, table["copies"].to_pylist())):
        k = known.number(digest, normalized(text))
        if k == len(winner):
            winner.append(i)
            copies.append(n)
        else:
            copies[k] += n
            if id_ is not None and (ids[winner[k]] is None or id_ > ids[winner[k]]):
                winner[k] = i
    out = table.take(pa.array(winner, pa.int64()))
    out = out.set_column(out.schema.get_field_index("copies"), table.schema.field("copies"),
                         pa.array(copies, pa.int64()))
    return out.combine_chunks().to_batches()[0] if winner else batches[0].slice(0, 0)


def grace(batches: Iterator[pa.RecordBatch], memory: int = MEMORY_BYTES, depth: int = 0) -> Iterator[pa.RecordBatch]:
    """Collapse a stream of any length within ``memory`` bytes, spilling to files if needed."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > memory:
            held = [collapse(held)]
            size = held[0].nbytes
            if size > memory / 2 and held[0].num_rows > 1 and depth < 16:
                yield from _spilled(held[0], batches, memory, depth)
                return
    if held:
        yield collapse(held)


def _spilled(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch], memory: int, depth: int) -> Iterator[pa.RecordBatch]:
    with tempfile.TemporaryDirectory(prefix="buckets-") as folder:
        paths = [os.path.join(folder, str(b)) for b in range(FAN_OUT)]
        files = [pa.OSFile(p, "wb") for p in paths]
        writers = [pa.ipc.new_stream(f, first.schema) for f in files]
        for batch in _chain(first, rest):
            half = np.array([d[depth // 2] for d in batch["digest"].to_pylist()], dtype=np.uint8)
            bucket = (half >> 4) if depth % 2 == 0 else half & 15
            for b in np.unique(bucket):
                writers[b].write_batch(batch.filter(pa.array(bucket == b)))
        for writer, file in zip(writers, files):
            writer.close()
            file.close()
        for path in paths:
            with pa.OSFile(path, "rb") as file:
                yield from grace(iter(pa.ipc.open_stream(file)), memory, depth + 1)
            os.remove(path)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalized(t)).digest() for t in batch["text"].to_pylist()]
        yield batch.append_column("digest", pa.array(digests, pa.binary())).append_column(
            "copies", pa.array(np.ones(batch.num_rows, dtype=np.int64)))


def _digests_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _with_digests(batches):
        yield batch.select(["id", "digest"])


def _local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop copies within a task's input, a bounded stretch at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in _with_digests(batches):
        held.append(batch)
        size += batch.nbytes
        if size > MEMORY_BYTES / 2:
            yield collapse(held)
            held, size = [], 0
    if held:
        yield collapse(held)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``row`` (the input row with the largest ``doc_id``), ``id``,
    ``digest`` and ``copies``.

    Null and empty texts are equal. Of rows that also share the doc_id, one stays. Other columns
    pass through in ``row`` unchanged, whatever their names.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"),
                       F.struct(*rest, F.lit(1).alias("row_")).alias("row"))
    schema = StructType([*rows.schema.fields, StructField("digest", BinaryType()), StructField("copies", LongType())])
    return (rows.mapInArrow(_local, schema).repartition("digest").mapInArrow(grace, schema))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts: ``doc_id, keep_id, group_size, kept, text_digest``.

    The row with the largest doc_id stays. Rows without a copy skip the lookup of their group, and
    the lookup's hot keys are split by adaptive execution.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    each = rows.mapInArrow(_digests_only, "id bigint, digest binary")
    groups = (distinct_texts(docs.select("doc_id", "text")).where("copies > 1")
              .select("digest", F.col("id").alias("winner"), "copies"))
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("winner"))
    return (each.join(groups, "digest", "left")
            .select(F.col("id").alias("doc_id"), keep.alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_digest")))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The input's rows and columns with one row left of each distinct text."""
    kept = distinct_texts(docs)
    return kept.select(*[F.col("id").cast(docs.schema["doc_id"].dataType).alias(c) if c == "doc_id"
                         else F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
