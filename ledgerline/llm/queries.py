"""The corpus operators as jobs over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import chat, exact_dedup, licences, lines, mixing, neighbours, packing, quality, simhash, tokens, warc
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.token_counts(read_table(spark, tables_dir, "documents"), vocabulary())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Lay conversations out as token ids, read them back and sum each up."""
    return chat.conversation_digests(chat.format_turns(conversations, vocabulary()), vocabulary())


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one, to within one edit."""
    return lines.drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "dropped_lines", "text")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licences.licence_notices(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record type, size and digest of every page, read back from the WARC archives that it is written to."""
    folder = job_folder(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.archived_pages(warc.read_archives(spark, folder, payloads=False))
