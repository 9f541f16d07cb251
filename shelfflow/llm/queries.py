"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfflow.llm import bpe, language, licenses, lines, mixing, periods, pieces, simhash, token_counts, vectors, whitening

# The mix gives the sources these weights in turn, spends as many words as all
# sources hold, and reads no document more than three times.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.0
MIX_EPOCHS = 3
# Documents of one remainder are held out to measure language identification.
FOLDS = 5
TOKEN_LIMIT = 4096
NEAR_COSINE = 0.9
SHINGLE_WORDS = 3
NEAR_BITS = 2
COMPONENTS = 4


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return mixing.mixed_sizes(documents(spark, data_dir), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of what is left."""
    found = lines.drop_repeated_lines(documents(spark, data_dir), min_chars=20, min_docs=3)
    kept = F.sha2(F.coalesce("document.text", F.lit("")), 256)
    return found.select("document.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and where to cut it to stay within the limit."""
    return token_counts.token_counts(documents(spark, data_dir), pieces.model_bytes(), TOKEN_LIMIT)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by high cosines."""
    return vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), NEAR_COSINE)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from those that are not held out."""
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~held_out() & F.col("lang").isNotNull()).select("text", "lang"))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    found = simhash.near_duplicates(documents(spark, data_dir), SHINGLE_WORDS, NEAR_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels found in each document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, data_dir), bpe.vocabulary())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the main components, in standard deviations."""
    vectors_ = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = whitening.whitened_vectors(vectors_, COMPONENTS)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def repeated_periods(docs: DataFrame) -> DataFrame:
    """The strongest run of each document, and digests of all its runs and of the text without repeats."""
    found = periods.with_runs(docs, least_length=6, least_repeats=4)
    lines_ = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    written = F.concat(F.array_join(lines_, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = lambda name: F.col(f"strongest.{name}")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best("start").alias("start"),
        best("length").alias("length"),
        best("period").alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def pieced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids, the end id included, and of the text decoded from them."""
    model = pieces.model_bytes()
    found = pieces.decode_documents(pieces.encode_documents(documents(spark, data_dir), model), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
