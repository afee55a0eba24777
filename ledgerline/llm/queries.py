"""The operators applied to the tables of a source folder; each job takes (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_pairs,
    decontaminate,
    hash_shards,
    jaccard_join,
    language_id,
    line_quality,
    line_runs,
    personal_data,
    repeated_passages,
    source_audit,
    source_mix,
    token_files,
)
from ledgerline.workspace import new_job_dir


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_ranks() -> str:
    """The ranks of a byte-level BPE for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each document, how many repeat elsewhere and go, and a digest of the text kept."""
    kept = line_runs.drop_repeated_lines(documents(spark, source_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents written to files; position, length and checksum read back from them."""
    path = new_job_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, source_dir), path, default_tokenizer())
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return jaccard_join.near_duplicate_components(documents(spark, source_dir))


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes of each document."""
    return source_mix.words_taken(*source_mix.mix_sources(documents(spark, source_dir)))


def sharding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents written to shard files; the shard of each, read back from them, with its hash-prefix length and bytes."""
    docs = documents(spark, source_dir)
    directory = hash_shards.build_directory(docs)
    shards = spark.createDataFrame([(k, int(d), int(s)) for k, (d, s) in enumerate(zip(directory.depth, directory.size, strict=True))],
                                   "shard int, prefix_bits int, shard_bytes long")
    path = new_job_dir(spark, "shards")
    hash_shards.write_shards(docs, directory, path)
    rows = hash_shards.read_shards(spark, path, docs.schema).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "shard")
    return rows.join(F.broadcast(shards), "shard").select("doc_id", "n_bytes", "shard", "prefix_bits", "shard_bytes")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts of plain identifiers, their digest, and all spans."""
    found = personal_data.find_personal_data(documents(spark, source_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether its share of content lines lets it stay."""
    return line_quality.judge_quality(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with their edit distance."""
    return decontaminate.find_contamination(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, how many lie in passages that stand earlier too, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(documents(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents, by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, source_dir)
    found = language_id.identify_languages(docs, learn=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language, and its own words."""
    return source_audit.source_divergence(documents(spark, source_dir))


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the bytes decoded from them."""
    ranks = default_ranks()
    encoded = byte_pairs.encode_documents(documents(spark, source_dir), ranks)
    return byte_pairs.id_digests(byte_pairs.decode_documents(encoded, ranks))
