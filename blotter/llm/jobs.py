"""Ready-made jobs over the tables of a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    audit,
    bytepairs,
    exact,
    html,
    licenses,
    manifest,
    mixing,
    near,
    packing,
    quality,
    repeats,
    substrings,
    toxicity,
)
from blotter.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = exact.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("text_digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The vocabulary file used for packing, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules and trees fitted on the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.judge(docs, model, keep=["doc_id"]).select("row.doc_id", *quality.COUNTS, "base_failed",
                                                              "probability", "kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document, with the places of the base phrases."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", *found.columns[1:])


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    graded = toxicity.grade_toxicity(docs, model, keep=["doc_id"])
    return graded.select("row.doc_id", "severity", "grade", "toxic")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html.extract_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), k=4)


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier one has."""
    left = substrings.without_earlier_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that stand anywhere else."""
    left = repeats.without_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def vocabulary(name: str = bytepairs.VOCABULARY) -> bytes:
    """Content of a rank file in the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = vocabulary()
    encoded = bytepairs.encode_texts(read_table(spark, data_dir, "documents"), ranks, keep=["doc_id"])
    return bytepairs.decode_texts(encoded, ranks).select(
        "row.doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in each of their orders, per language."""
    return audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against texts some of which were lower-cased on the way."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    received = F.when(tampered, manifest.leaf_hash(columns, text=manifest.lower_cased("text")))
    proofs = manifest.merkle_manifest(read_table(spark, data_dir, "documents"), columns, received=received)
    return proofs.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(manifest.proof_text("path"), 256).alias("proof_sha256"), "folded_root", "verified")
