"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.llm import bpe, language, lines, mixing, queries, simhash
from shelfflow.llm.storage import quoted, saved


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or unlike any language go."""
    model = language.train(docs.where(F.col("lang").isNotNull()).select("text", "lang"))
    return language.in_known_languages(docs, model)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat, and their new lengths."""
    found = lines.drop_repeated_lines(docs, min_chars=20, min_docs=3).select("document.*")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(quoted(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    Rows that share an id are told apart by their fingerprints; only their texts are shuffled.
    """
    found = saved(simhash.near_groups(docs, queries.SHINGLE_WORDS, queries.NEAR_BITS), "near-groups")
    shared = saved(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    alone = docs.join(saved(copies.unionByName(shared), "near-copies"), "doc_id", "left_anti").select(quoted(docs.columns))

    repeated = docs.join(shared, "doc_id", "left_semi").select(F.struct(*quoted(docs.columns)).alias("row"), "doc_id")
    first = found.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*")
    printed = repeated.withColumn("fingerprint", simhash.fingerprint_column("row.text", queries.SHINGLE_WORDS))
    kept = printed.join(first, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return alone.unionByName(kept.select("row.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.mix_documents(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_EPOCHS)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, in the order of the mixed corpus."""
    return bpe.encode_documents(docs, bpe.vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("mix", mixed_sources),
    ("encode", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
