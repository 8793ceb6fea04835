"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact verification.

Documents are linked when their sets of word shingles have a Jaccard similarity of at least the
threshold; groups are the connected components of all links.

1. Each text gets the hashes of its signature's bands. Texts with equal sets are one from here on.
2. Texts that share a band with others are candidates. Chains of shared bands form clusters, and
   no link leaves a cluster, but for a chance of a few in a million.
3. Within a cluster, a text is compared with those not yet reached: signatures first, a batch of
   hashes at a time. A pair is given up once the probability that it is similar enough falls below
   the chosen miss probability; every pair that survives is verified on its full sets. A text that
   has been reached needs no further links, so a group of near copies takes far fewer comparisons
   than it has pairs, and pairs are never written out.

A cluster too large for one task is dealt by bands instead: a text goes only where it shares a band,
together with the band's first text. What doesn't fit one task there is dealt over slices that all
hold this first text, so a mass of near copies becomes one group without meeting each other. Only
bands in which several groups are left are looked at again, across slices, and never within the
largest group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.texts import Slice, mix, runs_of, slices
from blotter.operators.lookup import checked_broadcast, stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Rows per band and bands: a pair at the threshold shares none with probability 3 in a million.
BAND_ROWS = 5
BANDS = 32
MISS_PROBABILITY = 1e-6
BATCH = 20
# Shingles of a cluster, or of a slice of a band, that one task takes.
MOST_SHINGLES = 4_000_000

_RANDOM = np.random.default_rng(20)
_FLIPS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: Slice, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, in order of text, and where each text's begin.

    A shingle is ``k`` consecutive lower-cased words; a text with fewer words is one shingle.
    """
    words = texts.lowered().words()
    at, found = runs_of(words.hash, words.text, k)
    text = words.text[at]
    n_words = np.bincount(words.text, minlength=texts.n)
    first = np.concatenate([[0], np.cumsum(n_words)])
    for n in range(1, k):
        short = np.flatnonzero(n_words == n)
        if len(short):
            whole = np.zeros(len(short), dtype=np.uint64)
            for i in range(n):
                whole = mix(whole + words.hash[first[short] + i] + np.uint64(n))
            found, text = np.concatenate([found, whole]), np.concatenate([text, short])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(texts.n + 1))


def signatures(found: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """MinHash signature of every text that has shingles, one row each."""
    starts = edges[:-1][np.diff(edges) > 0]
    short = (found >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_FLIPS)), dtype=np.uint32)
    for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
        out[:, i] = np.minimum.reduceat((short ^ flip) * factor, starts) if len(starts) else 0
    return out


def _set_keys(found: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """128 bits per text that are equal for equal sets; empty sets give zeros."""
    sums = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)])[edges])
            for h in (found, mix(found ^ np.uint64(0x5851F42D4C957F2D)))]
    return np.stack(sums, axis=1)


def _sketch(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found, edges = shingles(part, k)
                filled = np.diff(edges) > 0
                marks = signatures(found, edges).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
                bands = np.zeros(marks.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands + marks[:, :, i] + np.uint64(1))
                offsets = np.concatenate([[0], np.cumsum(filled * BANDS)])
                keys = _set_keys(found, edges)
                rows = batch.slice(part.first, part.n)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_hash"], pa.array(np.diff(edges)),
                     pa.array([row.tobytes() for row in keys], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "text_hash", "n_shingles", "set_key", "bands"])
    return run


def _members(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found, edges = shingles(part, k)
                keys = pa.array([row.tobytes() for row in _set_keys(found, edges)], pa.binary())
                rows = batch.slice(part.first, part.n)
                sets = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found.view(np.int64)))
                whole = pa.RecordBatch.from_arrays([rows["node"], rows["task"], sets, keys, rows["set_key"]],
                                                   ["node", "task", "shingles", "own", "set_key"])
                same = np.array([a == b for a, b in zip(whole["own"].to_pylist(), whole["set_key"].to_pylist())], dtype=bool)
                yield whole.filter(pa.array(same)).select(["node", "task", "shingles"])
    return run


def least_matches(percent: int, miss: float, n: int) -> int:
    """Fewest of ``n`` equal signature values that leave a pair a chance of being similar enough.

    With every similarity equally likely beforehand, the probability of at least ``percent`` after
    ``m`` matches is that of at most ``m`` successes in ``n + 1`` trials.
    """
    t, total = percent / 100, 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if total >= miss:
            return m
    return n


def link(sets: list[np.ndarray], percent: int = THRESHOLD_PERCENT, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """For each set, the first one that it is connected with by links, itself included."""
    size = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    edges = np.concatenate([[0], np.cumsum(size)])
    marks = signatures(values.view(np.uint64), edges)
    _, values = np.unique(values, return_inverse=True)
    needed = {n: least_matches(percent, miss, n) for n in range(BATCH, marks.shape[1] + 1, BATCH)}
    group = np.arange(len(sets))
    rest = np.arange(1, len(sets))
    inside = np.zeros(int(values.max()) + 1, dtype=bool)
    reached = [0]
    while len(rest):
        if reached:
            at = reached.pop()
        else:
            at, rest = int(rest[0]), rest[1:]
        near = rest[(100 * np.minimum(size[rest], size[at]) >= percent * np.maximum(size[rest], size[at]))]
        equal = np.zeros(len(near), dtype=np.int64)
        for n, least in needed.items():
            if not len(near):
                break
            equal += (marks[near, n - BATCH:n] == marks[at, n - BATCH:n]).sum(axis=1)
            near, equal = near[equal >= least], equal[equal >= least]
        if not len(near):
            continue
        own = values[edges[at]:edges[at + 1]]
        inside[own] = True
        places = np.repeat(edges[near] - np.concatenate([[0], np.cumsum(size[near])[:-1]]), size[near]) + np.arange(size[near].sum())
        shared = np.add.reduceat(inside[values[places]].astype(np.int64), np.concatenate([[0], np.cumsum(size[near])[:-1]]))
        inside[own] = False
        linked = near[100 * shared >= percent * (size[near] + size[at] - shared)]
        group[linked] = group[at]
        reached += linked.tolist()
        rest = np.setdiff1d(rest, linked, assume_unique=True)
    return group


def _resolve(percent: int, miss: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        sets = table["shingles"].combine_chunks()
        group = link([sets[int(i)].values.to_numpy() for i in first], percent, miss)
        return pa.table({"a": pa.array(nodes), "b": pa.array(nodes[group])})
    return run


def _task(cluster: str, one: Column, other: Column) -> Column:
    return F.struct(F.col(cluster).alias("cluster"), F.least(one, other).cast("int").alias("low"),
                    F.greatest(one, other).cast("int").alias("high")).alias("task")


def _slices_of(size: Column) -> Column:
    """How many tasks ``size`` shingles are dealt over."""
    return F.ceil(size / MOST_SHINGLES).cast("int")


def _slice(slices: Column) -> Column:
    """The slice, from 0, in which a row's node lies."""
    return F.pmod(F.xxhash64("node"), slices).cast("int")


def _by_band(dealt: DataFrame) -> DataFrame:
    """``node, task`` for texts that share a band (``node, n_shingles, band, first``).

    Bands with the same first text are one task, or several that all hold this text.
    """
    members = dealt.select("node", "n_shingles", "first").distinct()
    slices = members.groupBy("first").agg(_slices_of(F.sum("n_shingles")).alias("slices"))
    at = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(_slice(F.col("slices"))))
    return (members.join(slices, "first").select("node", "first", F.explode(at).alias("at"))
            .select("node", _task("first", F.col("at"), F.col("at"))))


def _across_slices(dealt: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, task`` for texts that ``_by_band`` dealt to several slices and that aren't all in one group yet.

    Texts outside the largest group meet all others of their bands. Those within it only meet the former.
    """
    sliced = (dealt.select("node", "n_shingles", "first").distinct().groupBy("first").agg(F.sum("n_shingles").alias("size"))
              .where(F.col("size") > MOST_SHINGLES).select("first"))
    named = (dealt.join(sliced, "first").join(groups, "node", "left")
             .withColumn("group", F.coalesce("component", "node")).drop("component"))
    mixed = named.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    members = stored(named.join(mixed, "band").select("node", "n_shingles", "first", "group").distinct())
    sizes = (members.groupBy("first", "group").agg(F.sum("n_shingles").alias("size"))
             .groupBy("first").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("size"))
             .select("first", F.col("main.group").alias("main"), _slices_of(F.col("main.size")).alias("inner"),
                     _slices_of(F.col("size") - F.col("main.size")).alias("outer")))
    inside = F.col("group") == F.col("main")
    own = F.when(inside, F.col("outer") + _slice(F.col("inner"))).otherwise(_slice(F.col("outer")))
    last = F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner"))
    return (members.join(sizes, "first").select("node", "first", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .select("node", _task("first", F.col("own"), F.col("other"))))


def _grouped(docs: DataFrame, k: int, percent: int, miss: float) -> DataFrame:
    """``near_duplicates`` with ``text_hash``, which tells apart texts that share a doc_id."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _sketch(k), "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, bands array<bigint>"))
    # Equal sets are one node. Its number has no meaning; first_id may belong to several nodes.
    classes = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                     .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
                     .select("set_key", F.col("first.doc_id").alias("first_id"), "first.n_shingles", "first.bands",
                             F.monotonically_increasing_id().alias("node")))
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    clusters = stored(connected_components(bands.join(shared, "band").select(F.col("node").alias("a"), "b")))

    members = clusters.join(classes.select("node", "n_shingles"), "node")
    crowded = stored(members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
                     .where(F.col("size") > MOST_SHINGLES).select("component"))

    def links(tasks: DataFrame) -> DataFrame:
        placed = rows.join(tasks.join(classes.select("node", F.col("first_id").alias("doc_id"), "set_key"), "node"), "doc_id")
        return (placed.mapInArrow(_members(k), "node bigint, task struct<cluster:bigint,low:int,high:int>, shingles array<bigint>")
                .groupBy("task").applyInArrow(_resolve(percent, miss), "a bigint, b bigint"))

    if crowded.isEmpty():
        found = links(members.select("node", _task("component", F.lit(0), F.lit(0))))
    else:
        marked = checked_broadcast(crowded)
        whole = members.join(marked, "component", "left_anti")
        dealt = stored(members.join(marked, "component").join(bands, "node").join(shared, "band")
                       .select("node", "n_shingles", "band", F.col("b").alias("first")))
        found = stored(links(whole.select("node", _task("component", F.lit(0), F.lit(0))).unionByName(_by_band(dealt))))
        found = found.unionByName(links(_across_slices(dealt, connected_components(found))))
    groups = stored(connected_components(found))

    # A group is named by its smallest doc_id, and one set of that document stays.
    firsts = (groups.join(classes.select("node", "first_id", "set_key"), "node").groupBy("component")
              .agg(F.min(F.struct("first_id", "set_key")).alias("stays")))
    named = (classes.select("node", "set_key", "first_id").join(groups.join(firsts, "component"), "node", "left")
             .select("set_key", F.coalesce("stays.first_id", "first_id").alias("component_id"),
                     F.coalesce("stays.set_key", "set_key").alias("stays")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    kept = F.col("doc_id").eqNullSafe(component) & (F.coalesce("stays", "set_key") == F.col("set_key"))
    return (sketched.select("doc_id", "text_hash", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), kept.alias("kept")))


def near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT,
                    miss: float = MISS_PROBABILITY) -> DataFrame:
    """Each document's group: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id that links lead to, and that document is kept. A null
    text, or one without words, has no shingles and stays by itself. Different texts under one doc_id are
    grouped each for itself; if both fall into the group named by their doc_id, one of them is kept. A
    row without a doc_id can't be named by others: it is kept by itself, with a null ``component_id``.
    """
    return _grouped(docs, k, percent, miss).drop("text_hash")


def without_near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT,
                            miss: float = MISS_PROBABILITY) -> DataFrame:
    """The input's rows and columns with one document left of each group of near duplicates."""
    dropped = (_grouped(docs, k, percent, miss).where("not kept")
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text")).distinct())
    return docs.join(dropped, (docs["doc_id"].cast("bigint") == F.col("dropped_id"))
                     & (F.xxhash64(docs["text"].cast("string")) == F.col("dropped_text")), "left_anti")
