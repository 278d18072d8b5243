"""The operators of this package applied to the tables of an input folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchebook.llm.language import language, learn_profiles
from tranchebook.llm.line_dedup import remove_repeated_lines
from tranchebook.llm.ngram_join import similar_documents
from tranchebook.llm.packing import pack_documents, word_count
from tranchebook.llm.suffix_tree import score_texts
from tranchebook.llm.templates import find_items
from tranchebook.llm.token_files import read_token_files, write_token_files
from tranchebook.llm.vector_links import linked_vectors
from tranchebook.llm.warc import archive_pages
from tranchebook.llm.whitening import whiten_vectors
from tranchebook.session import checkpoint_dir, checkpointed


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_documents(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    The documents with ``held_out`` true teach nothing, so their labels can
    measure the accuracy.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a suffix tree learned from four fifths of them."""
    return score_texts(_table(spark, base_dir, "documents"), "crc32(cast(doc_id as string)) % 5 = 1")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 to 8,192 words."""
    return pack_documents(_table(spark, base_dir, "documents"), word_count(F.col("text")))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to binary files and read back.

    The files go to a new folder below the session's shared checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = checkpointed(write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer_file, end_id=1))
    return read_token_files(files)


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return linked_vectors(_table(spark, base_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with exchanged values."""
    return find_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with each line kept only where it first appears."""
    return (remove_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "text", "lines_removed"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All vectors on their first four principal components, with variance 1 on each."""
    return whiten_vectors(_table(spark, base_dir, "embeddings"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives, equal ones once, and read back."""
    return (archive_pages(_table(spark, base_dir, "pages"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
