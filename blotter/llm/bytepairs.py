"""Byte-level BPE: token ids of whole texts, and texts from token ids.

The vocabulary is a file of byte strings with their ranks. A sentencepiece model is written
directly from it: every piece is spelt with one letter per byte and scored by its negative rank,
and the text is not normalised. Such a model always joins the pair of lowest rank first, the leftmost
one on a tie, which is how the ranks are meant to be used. Texts are cut by the split
pattern, each part is encoded on its own, and decoding looks the pieces up and joins their bytes.

Ids are kept as little-endian unsigned 32-bit integers in a binary column, four bytes each.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from blotter.llm.texts import slices

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text parts whose ids a worker remembers; when full, it starts afresh.
KNOWN_CHARACTERS = 2_000_000
# Letters standing for the bytes 0 to 255: no white space, nor any character with a meaning of its own.
_LETTERS = {byte: chr(0x4E00 + byte) for byte in range(256)}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of ``base64 rank``."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


def _spelt(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_LETTERS)


def serialized_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece numbers follow the order of ``ranks``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for piece, rank in ranks.items():
        model.pieces.add(piece=_spelt(piece), score=-rank)
    model.pieces.add(piece="<unk>", type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    plain = model.normalizer_spec
    plain.name = "identity"
    plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
    return model.SerializeToString()


class BytePairCoder:
    """Encodes and decodes texts with one vocabulary; every single byte must have a rank."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(content)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    @cached_property
    def model(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=serialized_model(self.ranks))

    @cached_property
    def numbers(self) -> np.ndarray:
        """The rank of every piece of the model."""
        return np.fromiter(self.ranks.values(), dtype="<u4")

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        return {rank: piece for piece, rank in self.ranks.items()}

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``; one that is a piece as a whole has that piece's rank."""
        others = []
        for part in parts:
            rank = self.ranks.get(part.encode())
            if rank is None:
                others.append(part)
            else:
                self.known[part] = rank.to_bytes(4, "little")
        found = self.model.encode([_spelt(part.encode()) for part in others], num_threads=1) if others else []
        self.known.update((part, self.numbers[ids].tobytes()) for part, ids in zip(others, found))
        self.size += sum(map(len, parts))

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        parts = self.split(text)
        if self.size > KNOWN_CHARACTERS:
            self.known.clear()
            self.size = 0
        new = set(parts).difference(self.known)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _coder(content: bytes, pattern: str) -> BytePairCoder:
    """One coder per Python worker, which serves many tasks."""
    return BytePairCoder(content, pattern)


def _applied(method: str, source: str, target: str, kept: int, content: bytes,
             pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = getattr(_coder(content, pattern), method)
        for batch in batches:
            for part in slices(batch[source]):
                rows = batch.slice(part.first, part.n)
                values = [turn(v) if v else b"" for v in rows[source].to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:kept], pa.array(values, pa.binary())],
                                                 [*rows.schema.names[:kept], target])
    return run


def _mapped(rows: DataFrame, method: str, source: str, target: str, content: bytes, pattern: str) -> DataFrame:
    """``rows`` with the result in ``target``; a text is dropped once it is encoded."""
    kept = [f for f in rows.schema if f.name != "text"]
    schema = StructType([*kept, StructField(target, BinaryType())])
    return rows.mapInArrow(_applied(method, source, target, len(kept), content, pattern), schema)


def encode_texts(docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN,
                 keep: list[str] | None = None) -> DataFrame:
    """Every input row as struct ``row`` (columns ``keep``, all by default) with its ``token_ids``.

    ``vocabulary`` is the content of a rank file. Needs column ``text``; a null or empty text has no ids.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)]).alias("row")
    rows = docs.select(row, F.col("text").cast("string").alias("text"))
    return _mapped(rows, "encode", "text", "token_ids", vocabulary, pattern)


def decode_texts(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Each row of ``encoded`` (``row``, ``token_ids``) with the UTF-8 bytes of its text as ``text_bytes``.

    Null ids give an empty text; ids that the vocabulary lacks are an error.
    """
    rows = encoded.select("row", "token_ids")
    return _mapped(rows, "decode", "token_ids", "text_bytes", vocabulary, SPLIT_PATTERN)
