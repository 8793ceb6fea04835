"""Pack tokenized documents into sequences of fixed length, as few as possible.

A document's tokens are followed by a separator. Longer documents are cut into pieces of the
full length; only the last piece may be shorter. What has to be packed is then fully described
by how many pieces there are of each length, at most one number per length, whatever the size
of the table. The plan is made on these counts:

1. Dominance reduction after Martello and Toth: a piece that fills a sequence exactly together
   with one other can't be packed better, nor can a piece that no two of the rest fit beside,
   once it has the longest partner that fits. Such sets are fixed for good and leave the instance.
2. The remainder is packed best-fit decreasing: the longest pieces first, each into the fullest
   sequence that has room for it.

Pieces of one length are interchangeable, so each takes its slot by its rank among them; ranks are
counted block by block, and no task holds all pieces of a common length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import IS_SPACE, Slice, Words, per_text, slices
from blotter.operators.lookup import stored

SEQUENCE_LENGTH = 2048
SEPARATOR = 0
TOKENIZER = "word_bpe_49k.json"
BLOCKS = 4096
# Words whose ids a worker remembers; when full, it starts afresh.
KNOWN_WORDS = 900_000
# Words that go through the whole tokenizer at a time; each takes a few kilobytes until its ids are read.
WORDS_AT_ONCE = 10_000
# Text that is worked through at a time. Its arrays take some fifty times as much memory.
SLICE_BYTES = 1_000_000


@dataclass(frozen=True)
class Slot:
    """``count`` pieces of one length, by rank from ``rank`` on, go to consecutive sequences from
    ``sequence`` on, each at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class _Instance:
    """The pieces still to be packed, and the slots given so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.given = dict.fromkeys(self.left, 0)
        self.capacity = capacity
        self.sequences = 0
        self.slots: list[Slot] = []

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.slots.append(Slot(length, self.given[length], count, sequence, offset))
        self.given[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def together(self, lengths: tuple[int, ...], count: int) -> None:
        """Fix ``count`` new sequences that each hold ``lengths`` side by side."""
        offset = 0
        for n in lengths:
            self.place(n, count, self.sequences, offset)
            offset += n
        self.sequences += count


def reduce_by_dominance(todo: _Instance) -> None:
    """Fix the sets of one or two pieces that dominate every alternative."""
    if todo.capacity in todo.left:
        todo.together((todo.capacity,), todo.left[todo.capacity])
    for n in sorted(todo.left, reverse=True):
        partner = todo.capacity - n
        if partner < n and n in todo.left and partner in todo.left:
            todo.together((n, partner), min(todo.left[n], todo.left[partner]))
        elif partner == n and todo.left.get(n, 0) > 1:
            todo.together((n, n), todo.left[n] // 2)
    rest = sorted(todo.left)
    while rest:
        longest, smallest = rest[-1], rest[0]
        second = smallest if todo.left[smallest] > 1 else rest[1] if len(rest) > 1 else todo.capacity
        if longest == smallest or longest + smallest + second <= todo.capacity:
            break
        at = bisect_left(rest, todo.capacity - longest + 1) - 1
        if at < 0:
            todo.together((longest,), todo.left[longest])
        elif rest[at] == longest:
            break
        else:
            # Two of the shortest don't fit beside it now, and never will: they only get fewer.
            todo.together((longest, rest[at]), min(todo.left[longest], todo.left[rest[at]]))
        rest = [n for n in rest if n in todo.left]


def best_fit_decreasing(todo: _Instance) -> None:
    """Pack what is left; equal sequences are kept as one group with a count."""
    open_: list[tuple[int, int, int]] = []  # room, first sequence, count
    for n in sorted(todo.left, reverse=True):
        while n in todo.left:
            at = bisect_left(open_, (n, 0, 0))
            if at < len(open_):
                room, first, count = open_.pop(at)
            else:
                room, first = todo.capacity, todo.sequences
                count = -(-todo.left[n] // (room // n))
                todo.sequences += count
            each = min(room // n, todo.left[n])
            used = min(count, todo.left[n] // each)
            if used < count:
                insort(open_, (room, first + used, count - used))
            for i in range(each):
                todo.place(n, used, first, todo.capacity - room + i * n)
            if room > each * n:
                insort(open_, (room - each * n, first, used))


def plan(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> tuple[list[Slot], int]:
    """Slots for ``counts`` pieces of each length, and the number of sequences they take."""
    todo = _Instance(counts, capacity)
    reduce_by_dominance(todo)
    best_fit_decreasing(todo)
    return todo.slots, todo.sequences


_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_PROBE = ("the", "x", "zqxjkv", "antidisestablishmentarianism")


def _parts(texts: Slice) -> tuple[Slice, Words]:
    """Parts of texts that a tokenizer splits anyway, in lower case: words, and marks that follow a letter.

    A letter keeps its case before a character beyond ASCII, which might be an accent that belongs to it.
    """
    plain = np.append(texts.data[1:] < 128, True)
    lowered = Slice(texts.first, np.where(plain, texts.lowered().data, texts.data), texts.offsets)
    mark = np.isin(texts.data, np.frombuffer(b".,", dtype=np.uint8))
    mark[1:] &= _IS_LETTER[texts.data[:-1]]
    return lowered, lowered.runs(~IS_SPACE[texts.data], mark)


class WordTokenizer:
    """Token ids of whole texts from a lower-casing tokenizer that never joins words across white space.

    Words repeat, so each distinct one of a slice is looked up once, and its ids are remembered. They lie
    in a few arrays, ordered by the words' hashes: an object for each word would take ten times the memory.
    ASCII letters go straight to the merge rules, if a probe shows that this gives the same ids; anything
    else goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self._forget()
        self.direct = all(self._merged(w) == self._whole([w])[0] for w in _PROBE)

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.start = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.known = np.zeros(0, dtype="<u4")

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype="<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merged(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.merges.tokenize(letters)]).tobytes()

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        found = [self._merged(word.decode("ascii")) if self.direct and word.isalpha() and word.islower() else None
                 for word in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at:at + WORDS_AT_ONCE]
            for i, ids in zip(some, self._whole([words[i].decode("utf-8") for i in some])):
                found[i] = ids
        return found

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Remember ``words``, which are new and ordered by their ``hashes``."""
        found = self._encode(words)
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, len(self.known) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.known = np.concatenate([self.known, np.frombuffer(b"".join(found), dtype="<u4")])

    def ids(self, texts: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice in one array, and where each text's begin, with the end."""
        lowered, words = _parts(texts)
        hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self.hashes, hashes, side="right") == np.searchsorted(self.hashes, hashes))
        if len(new):
            data, at = lowered.data.tobytes(), first[new]
            self._learn(hashes[new], [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
        at = np.searchsorted(self.hashes, hashes)[which]
        length = self.size[at]
        before = np.cumsum(length) - length
        ids = self.known[np.repeat(self.start[at] - before, length) + np.arange(length.sum())]
        return ids, np.concatenate([[0], np.cumsum(per_text(length, words.text, texts.n))])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which serves many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _pieces(path: str, capacity: int, separator: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        end = np.array([separator], dtype="<u4")
        for batch in batches:
            rows: list[tuple] = []
            for texts in slices(batch["text"], SLICE_BYTES):
                found, edges = tokenizer.ids(texts)
                for i, doc_id in enumerate(batch["doc_id"].slice(texts.first, texts.n).to_pylist()):
                    ids = np.concatenate([found[edges[i]:edges[i + 1]], end])
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH,
                   separator: int = SEPARATOR) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is the
    separator alone. Repeated rows are packed each for itself. The plan on the driver holds one
    count per length, and its slots are bounded by the lengths alone.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(_pieces(tokenizer_path, capacity, separator),
                                    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
                    .withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BLOCKS)).cast("int")))
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, _ = plan(counts, capacity)

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("place", F.row_number().over(within) - 1)
              .join(before, ["length", "block"])
              .withColumn("rank", F.col("before") + F.col("place")).drop("before", "place", "block"))
    return ranked.mapInArrow(_into_slots(slots), "doc_id bigint, piece int, start bigint, length bigint, "
                             "ids_crc32 bigint, sequence_id bigint, offset bigint")


def _into_slots(slots: list[Slot]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    table = np.array([(s.length, s.rank, s.sequence, s.offset) for s in slots], dtype=np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = [np.searchsorted(table[:, 0], n) for n in range(int(table[-1, 0]) + 2)] if len(table) else [0]
        bounds = np.array(bounds)
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.zeros(len(length), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                first, last = bounds[n], bounds[n + 1]
                at[own] = first + np.searchsorted(table[first:last, 1], rank[own], side="right") - 1
            found = table[at]
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run
