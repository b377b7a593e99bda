"""The corpus operators bound to the tables of one folder.

Each function takes ``(spark, base_dir)``, works on a whole table and returns one
row per document, page, vector or piece. Vocabulary files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import exact_dedup, mixing, near_dedup, packing, personal_data, quality, sharding, token_files, vector_links, vector_search, warc
from tally.session import new_work_dir
from tally.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Characters from which on a document counts as long.
LONG_TEXT = 8000
#: Target shares: the levels are domain (by length), language and source.
LEVELS = ["domain", "lang", "source"]
WEIGHTS = {("short",): 3.0, ("long",): 2.0, ("short", "en"): 3.0, ("long", "en"): 3.0}


def vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans by form, and all spans with those found by context."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents", "doc_id", "text"))
    counts = [
        F.size(F.filter("base", _of_kind(i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.array_sort(F.concat("base", "found"))).alias("spans"),
        F.size("found").cast("long").alias("n_by_context"),
    )


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents", "doc_id", "text"))


def balanced_shards(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Contiguous shards of the documents with near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.shard_by_bytes(rows, "doc_id", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(
        read_table(spark, base_dir, "documents", "doc_id", "text"), read_table(spark, base_dir, "labels", "doc_id", "quality")
    )


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC bundles and list the records read back from them."""
    records = warc.archive_pages(read_table(spark, base_dir, "pages", "page_id", "url", "html"))
    return records.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"),
    )


def token_archive(spark: SparkSession, base_dir: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to Huffman-coded files and list what is read back."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    files = token_files.write_token_files(docs, new_work_dir(spark, "token-archive"), vocabulary(), end_id)
    return token_files.read_digests(files).withColumnRenamed("id", "doc_id")


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vector_links.link_vectors(read_table(spark, base_dir, "embeddings", "vec_id", "embedding", "label"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources reach their target shares."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "lang", "source", "text")
    rows = docs.select("doc_id", domain("text"), "lang", "source", mixing.word_count(F.col("text")).alias("tokens"))
    return mixing.mix(rows, LEVELS, 1.0, WEIGHTS)


def domain(text_col: str):
    return F.when(F.length(text_col) >= LONG_TEXT, "long").otherwise("short").alias("domain")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    marked = exact_dedup.mark_copies(read_table(spark, base_dir, "documents", "doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str, end_id: int = 1) -> DataFrame:
    """All documents cut into pieces that fill token sequences with an even mixture of sources."""
    pieces = packing.pack(read_table(spark, base_dir, "documents", "doc_id", "source", "text"), vocabulary(), end_id)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    found = vector_search.nearest_vectors(read_table(spark, base_dir, "embeddings", "vec_id", "embedding"))
    return found.select("query_id", "rank", "vec_id", "score")
