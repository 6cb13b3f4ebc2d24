"""Runnable queries over a folder of stored tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import bpe, exact_dedup, mixing, ngram_join, personal_data, quality_rules, substring_dedup, text_model, token_files, vector_codes
from pricevault.plans.workspace import new_workspace
from pricevault.sources.tables import read_table


def tokenizer_definition(name: str) -> str:
    """The content of a tokenizer.json file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    return exact_dedup.exact_groups(read_table(spark, base, "documents"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return bpe.encoding_digests(bpe.encode_and_decode(docs, tokenizer_definition("byte_bpe_50k.json")))


def rule_based_quality(spark: SparkSession, base: str) -> DataFrame:
    judged = quality_rules.judge_quality(read_table(spark, base, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "p_good")


def perplexity_quality(spark: SparkSession, base: str) -> DataFrame:
    return text_model.classify_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


#: Long texts, articles and notes form the domains of the mix.
DOMAIN = "CASE WHEN n_tokens >= 1000 THEN 'long' WHEN n_tokens >= 100 THEN 'article' ELSE 'note' END"
MIX = {"domain": {"article": 5, "long": 3, "note": 1}, "lang": {"en": 5, "de": 2, "fr": 2, "es": 1}}


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a mix as large as the corpus, in which small sources repeat up to four times."""
    docs = read_table(spark, base, "documents").select("doc_id", "lang", "source", mixing.word_count().alias("n_tokens"))
    return mixing.choose_documents(docs.withColumn("domain", F.expr(DOMAIN)), ["domain", "lang", "source"], MIX, 1.0, 4.0)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return personal_data.span_digests(personal_data.find_personal_data(docs))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to token files and read back where each one lies, with a checksum of its ids."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), tokenizer_definition("word_bpe_49k.json"), path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, as a digest."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return ngram_join.near_duplicate_groups(read_table(spark, base, "documents"))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    coded = vector_codes.compress_vectors(read_table(spark, base, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
