"""Corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``pages`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quorate.llm import exact_dedup, mixing, ngram_join, packing, quality, repeats, secrets, token_store, top_k, url_filter, whitening
from quorate.session import read_table, scratch_path

#: Rules (action, host/path) that judge web pages; the longest one that fits decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return exact_dedup.mark_duplicates(read_table(spark, folder, "documents"))


def ngram_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of texts that share 90 % of their three-word shingles."""
    groups = ngram_join.similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector among all others."""
    vectors = top_k.quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), capacity=2048, end_id=0)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files, then read every document's place and checksum back."""
    target = scratch_path(spark, "token-files")
    manifest = token_store.write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file(), end_id=1)
    return token_store.read_token_files(spark, manifest, target)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that strings of 400 bytes elsewhere repeat."""
    return repeats.repeat_report(read_table(spark, folder, "documents"), length=400)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2, 1 in turn and give at most three times their size."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.0, max_epochs=3.0)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document, and whether its language's threshold keeps it."""
    scored = quality.score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.drop("text_key")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by the rules for its url."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), url_filter.rule_table(spark, URL_RULES))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest principal components, each scaled to deviation one."""
    vectors = whitening.integer_vectors(read_table(spark, folder, "embeddings"), scale=64, shift=1_000_000)
    return whitening.whitened_vectors(vectors, components=32)
