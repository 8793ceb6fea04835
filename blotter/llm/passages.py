"""Remove passages that stand elsewhere in a collection, however many documents share them.

A window is ``k`` consecutive symbols (words or bytes). Each window is routed by the smallest hash
among the runs of ``gram`` symbols in it, which depends on its content alone, so equal windows
always take the same route. Neighbouring windows with the same route form one segment.

1. Routes are counted over all documents. Most lead nowhere else, and their segments end here.
2. Where all segments of a route are equal, all their windows are shared. Nothing is left to find.
3. Where they differ, the segments' contents are fetched, equal ones are combined, and a matcher
   compares what is left of each route: a suffix automaton over words or a suffix array over bytes.
   A route with more segments than one matcher can hold is dealt again, each window by a hash of its
   whole content. All that meets then is equal, so these windows are settled by counting, too.
4. Each document gets the ranges found in it and is trimmed.

A passage in a third of all documents is counted before the shuffle and reaches its matcher once
per different surrounding. Texts are only moved to meet their own ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import RunHashes, Slice, Words, mix, slices
from blotter.operators.lookup import checked_broadcast

# Texts of so many bytes are hashed at once.
SLICE_BYTES = 500_000
# A segment's place is one number: its start times this, plus its windows. Longer ones are cut.
PLACE = 1 << 22
# Hashes are moved without their last bits. Routes that meet by chance are told apart by content.
SPARE_BITS = np.uint64(16)
# Symbols of one route that a matcher holds at most.
MOST_SYMBOLS = 500_000


class Body(NamedTuple):
    """A segment's content, the first document that has it, and in how many places it stands."""

    content: bytes
    first: int
    places: int


class Cover(NamedTuple):
    """Symbols ``low`` to ``high`` of a segment are shared; with documents before ``after`` not."""

    low: int
    high: int
    after: int | None


@dataclass(frozen=True)
class Passages:
    """What counts as a shared passage.

    ``earlier`` asks for an equal window in a document with a smaller id; otherwise any other place
    will do, the same document included. ``match`` gets the differing segments of several routes
    and returns what is shared in each.
    """

    k: int
    gram: int
    unit: str
    earlier: bool
    match: Callable[[list[list[Body]], "Passages"], list[list[Cover]]]

    def symbols(self, texts: Slice) -> Words:
        return texts.words() if self.unit == "words" else texts.bytes()

    def flat(self, texts: Slice, symbols: Words) -> tuple[np.ndarray, np.ndarray]:
        """All symbols one after the other, each word with a space behind it, and where each starts."""
        if self.unit == "bytes":
            return texts.data, np.arange(len(texts.data) + 1)
        size = symbols.end - symbols.start
        start = np.concatenate([[0], np.cumsum(size + 1)])
        out = np.full(start[-1], 0x20, dtype=np.uint8)
        # Where the bytes of word i move by: from their place in the texts to the one here.
        at = np.arange(size.sum()) + np.repeat(symbols.start - np.cumsum(size) + size, size)
        out[at + np.repeat(start[:-1] - symbols.start, size)] = texts.data[at]
        return out, start

    @property
    def most_segments(self) -> int:
        """Segments of a route that go to one matcher; few are longer than two windows that share a run."""
        return max(MOST_SYMBOLS // (2 * self.k - self.gram), 1)

    @property
    def gap(self) -> int:
        """Bytes behind the last symbol of a stretch that don't belong to it."""
        return int(self.unit == "words")


@dataclass
class Segments:
    """For each segment: its route, text number, first window and number of windows, and whether
    the same window may start twice within it."""

    route: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    inner: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cut(grams: np.ndarray, text: np.ndarray, k: int, gram: int) -> Segments:
    """Segments of the symbols whose text numbers are ``text``; ``grams`` holds the hash of the run
    of ``gram`` symbols from each symbol on (what crosses into the next text is ignored)."""
    width = k - gram + 1
    n = len(text) - k + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return Segments(none.astype(np.uint64), none, none, none, none.astype(bool))
    least = sliding_min(grams[:len(text) - gram + 1], width)
    valid = text[:n] == text[k - 1:]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1]) | (text[1:n] != text[:n - 1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, n))
    if length.max() >= PLACE:
        new[np.concatenate([np.arange(a, a + b, PLACE - 1) for a, b in zip(first, length) if b >= PLACE])] = True
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, n))
    # A window can only start twice in a segment if the hash that routes it does too.
    places = np.arange(n)
    early = np.where(grams[:n] == least, places, n + k)
    late = np.where(grams[width - 1:width - 1 + n] == least, places + width - 1, -1)
    inner = np.maximum.reduceat(late, first) > np.minimum.reduceat(early, first)
    kept = valid[first]
    first = first[kept]
    return Segments(least[first], text[first], first, length[kept], inner[kept])


def _owners(batch: pa.RecordBatch, part: Slice, text: np.ndarray) -> list[pa.Array]:
    """``doc_id`` and ``version`` of the texts numbered ``text`` in ``part``."""
    return [batch[name].slice(part.first, part.n).take(pa.array(text)) for name in ("doc_id", "version")]


def _marks(wanted: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], SLICE_BYTES):
                symbols = wanted.symbols(part)
                hashes = RunHashes(symbols.hash)
                n = max(len(symbols.hash) - wanted.gram + 1, 0)
                grams = hashes.of(slice(0, n), slice(wanted.gram, wanted.gram + n))
                found = cut(grams, symbols.text, wanted.k, wanted.gram)
                begin = np.searchsorted(symbols.text, np.arange(part.n))
                keys = hashes.of(found.start, found.start + found.windows + wanted.k - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found.route >> SPARE_BITS).view(np.int64)), *_owners(batch, part, found.text),
                     pa.array((found.start - begin[found.text]) * PLACE + found.windows),
                     pa.array((keys >> SPARE_BITS).view(np.int64)), pa.array(found.inner)],
                    ["route", "doc_id", "version", "place", "key", "inner"])
    return run


def _bodies(wanted: Passages, batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Route, document, version, start and content of every segment that goes to a matcher."""
    for part in slices(batch["text"], SLICE_BYTES):
        symbols = wanted.symbols(part)
        begin = np.searchsorted(symbols.text, np.arange(part.n + 1))
        flat, at = wanted.flat(part, symbols)
        flat, at = flat.tobytes(), at.tolist()
        rows = batch.slice(part.first, part.n)
        for i, (doc_id, version, places) in enumerate(zip(*[rows[c].to_pylist() for c in ("doc_id", "version", "places")])):
            for place in places:
                if place["route"] is None:
                    continue
                start, windows = divmod(place["place"], PLACE)
                first = int(begin[i]) + start
                last = min(first + windows + wanted.k - 1, int(begin[i + 1]))
                yield place["route"], doc_id, version, start, flat[at[first]:at[last] - wanted.gap]


def _windows(wanted: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of the segments without a route, named by 128 bits of its content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], SLICE_BYTES):
                symbols = wanted.symbols(part)
                begin = np.searchsorted(symbols.text, np.arange(part.n))
                places = batch["places"].slice(part.first, part.n)
                owner = np.repeat(np.arange(part.n), np.asarray(places.value_lengths()))
                flat = places.flatten()
                crowded = np.asarray(flat.field("route").is_null())
                owner = owner[crowded]
                start, windows = np.divmod(np.asarray(flat.field("place"))[crowded], PLACE)
                owner = np.repeat(owner, windows)
                start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(len(owner))
                at = begin[owner] + start
                names = [RunHashes(h).of(at, at + wanted.k).view(np.int64)
                         for h in (symbols.hash, mix(symbols.hash ^ np.uint64(0x5851F42D4C957F2D)))]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, names), *_owners(batch, part, owner), pa.array(start)],
                    ["window", "check", "doc_id", "version", "start"])
    return run


def _name(content: bytes) -> int:
    """64 bits that tell the segments of one route apart."""
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _instances(wanted: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(route, _name(body), doc_id, version, start) for route, doc_id, version, start, body in _bodies(wanted, batch)]
            yield _table(rows, ["route", "name", "doc_id", "version", "start"], [pa.int64()] * 5)
    return run


def _contents(wanted: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Different segments of each batch, so that copies don't travel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple[int, bytes], tuple[int, int]] = {}
            for route, doc_id, _, _, body in _bodies(wanted, batch):
                first, places = known.get((route, body), (doc_id, 0))
                known[route, body] = (min(first, doc_id), places + 1)
            yield _table([(*key, *value) for key, value in known.items()], ["route", "body", "first", "places"],
                         [pa.int64(), pa.binary(), pa.int64(), pa.int64()])
    return run


def _matched(wanted: Passages, at_once: int = 200_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64()), ("after", pa.int64())]))

    def solve(held: list[tuple[int, list[Body]]]) -> pa.RecordBatch:
        covers = wanted.match([bodies for _, bodies in held], wanted)
        flat = [(route, body) for route, bodies in held for body in bodies]
        return _table([(route, _name(body.content), [c._asdict() for c in found])
                       for (route, body), found in zip(flat, covers) if found],
                      ["route", "name", "covers"], [pa.int64(), pa.int64(), kind])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("route", "body", "first", "places")]))
        held: list[tuple[int, list[Body]]] = []
        size = 0
        for route, group in groupby(rows, key=lambda row: row[0]):
            known: dict[bytes, Body] = {}
            for _, content, first, places in group:
                old = known.get(content, Body(content, first, 0))
                known[content] = Body(content, min(old.first, first), old.places + places)
            bodies = list(known.values())
            held.append((route, bodies))
            size += sum(len(b.content) for b in bodies)
            if size > at_once:
                yield solve(held)
                held, size = [], 0
        if held:
            yield solve(held)
    return run


def shared_ranges(rows: DataFrame, wanted: Passages) -> DataFrame:
    """``doc_id, version, ranges`` with the shared symbol ranges of every text that has any."""
    text = ["doc_id", "version"]
    marks = rows.mapInArrow(_marks(wanted), "route bigint, doc_id bigint, version bigint, place bigint, key bigint, inner boolean")
    routes = marks.groupBy("route").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"),
        F.min("key").alias("low"), F.max("key").alias("high"), F.max("inner").alias("inner"))
    if wanted.earlier:
        routes = routes.where("first < last").withColumn("differ", F.expr("low <> high"))
    else:
        routes = routes.where("n > 1 or inner").withColumn("differ", F.expr("low <> high or inner"))
    # Both branches below read the same columns, so that routes and marks are moved once.
    # Segments of crowded routes go on without their route.
    routes = routes.withColumn("how", F.expr(f"case when not differ then 'same' when n > {wanted.most_segments} then 'crowded' else 'matched' end"))
    placed = (marks.select("route", *text, "place").join(routes.select("route", "first", "how"), "route")
              .where("first <= doc_id"))
    start, windows = F.expr(f"place div {PLACE}"), F.col("place") % PLACE
    same = (placed.where((F.col("how") == "same") & ((F.col("first") < F.col("doc_id")) if wanted.earlier else F.lit(True)))
            .select(*text, start.alias("low"), (start + windows + wanted.k - 1).alias("high")))

    route = F.when(F.col("how") == "matched", F.col("route")).alias("route")
    open_ = placed.where("how <> 'same'").groupBy(*text).agg(F.collect_list(F.struct(route, "place")).alias("places"))
    asked = rows.join(open_, text)
    matched = (asked.mapInArrow(_contents(wanted), "route bigint, body binary, first bigint, places bigint")
               .repartition("route").sortWithinPartitions("route", "first")
               .mapInArrow(_matched(wanted), "route bigint, name bigint, covers array<struct<low:bigint,high:bigint,after:bigint>>"))
    partly = (asked.mapInArrow(_instances(wanted), "route bigint, name bigint, doc_id bigint, version bigint, start bigint")
              .join(matched, ["route", "name"]).select(*text, "start", F.explode("covers").alias("cover"))
              .where("cover.after is null or cover.after < doc_id")
              .select(*text, (F.col("start") + F.col("cover.low")).alias("low"), (F.col("start") + F.col("cover.high")).alias("high")))

    windows = (asked.where(F.exists("places", lambda p: p["route"].isNull()))
               .mapInArrow(_windows(wanted), "window bigint, check bigint, doc_id bigint, version bigint, start bigint"))
    known = (windows.groupBy("window", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
             .where("first < last" if wanted.earlier else "n > 1").select("window", "check", "first"))
    counted = (windows.join(known, ["window", "check"]).where("first < doc_id" if wanted.earlier else "true")
               .select(*text, F.col("start").alias("low"), (F.col("start") + wanted.k).alias("high")))
    return same.unionByName(partly).unionByName(counted).groupBy(*text).agg(F.collect_list(F.struct("low", "high")).alias("ranges"))


def _trimmed(wanted: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], SLICE_BYTES):
                symbols = wanted.symbols(part)
                begin = np.searchsorted(symbols.text, np.arange(part.n + 1))
                size = np.diff(begin)
                depth = np.zeros(len(symbols.text) + 1, dtype=np.int64)
                ranges = batch["ranges"].slice(part.first, part.n)
                owner = np.repeat(np.arange(part.n), np.asarray(ranges.value_lengths().fill_null(0)))
                flat = ranges.flatten()
                for name, step in (("low", 1), ("high", -1)):
                    at = np.minimum(flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64), size[owner])
                    np.add.at(depth, begin[owner] + at, step)
                gone = np.cumsum(depth[:-1]) > 0
                starts = gone.copy()
                starts[1:] &= ~gone[:-1] | (symbols.text[1:] != symbols.text[:-1])
                flat, at = wanted.flat(part, symbols)
                stays = np.repeat(~gone, np.diff(at))
                left = flat[stays].tobytes()
                ends = np.concatenate([[0], np.cumsum(stays)])[at[begin]].tolist()
                kept = [left[a:max(a, b - wanted.gap)] for a, b in zip(ends, ends[1:])]
                sums = [np.bincount(symbols.text[mask], minlength=part.n) for mask in (gone, starts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, part.n), pa.array(size), pa.array(sums[0]), pa.array(sums[1]), pa.array(kept, pa.binary())],
                    ["doc_id", "n_symbols", "n_removed", "n_spans", "kept"])
    return run


def trim(docs: DataFrame, wanted: Passages) -> DataFrame:
    """Every document without its shared passages.

    Returns ``doc_id, n_symbols, n_removed, n_spans, kept``: symbols before, symbols removed, the
    unbroken stretches they formed, and what is left as UTF-8 (words joined by one space). Windows
    are judged on the texts as they came in. Null counts as empty. Texts that share a doc_id, or have
    none, are trimmed each by what is found in it; none of them is earlier than the others.
    """
    # Without nulls in the key, both joins with the texts see the same rows, and move them once.
    no_id = F.lit(-(1 << 63))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), no_id).alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    # Few ids name several texts. Only those texts need a version; zeros take hardly any room when moved.
    digest = F.xxhash64("text")
    several = checked_broadcast(
        rows.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
        .where("low <> high").select("doc_id", F.lit(True).alias("several")), materialize=True)
    rows = (rows.join(several, "doc_id", "left")
            .select("doc_id", F.when(F.col("several"), digest).otherwise(0).alias("version"), "text"))
    left = (rows.join(shared_ranges(rows, wanted), ["doc_id", "version"], "left")
            .mapInArrow(_trimmed(wanted), "doc_id bigint, n_symbols bigint, n_removed bigint, n_spans bigint, kept binary"))
    return left.withColumn("doc_id", F.nullif(F.col("doc_id"), no_id))
