"""Corpus jobs over a folder of tables, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, scratch_path
from ..sources.tables import table_path
from . import (hardnegatives, innerproducts, minhash, mixing, neighbors, repeats, sentencepieces,
               tokenfile, toxicity, urlfilter, vectorcodes)
from .vectors import finite, floored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """A tokenizer's file: the one at ``path``, or ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    found = minhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages that earlier documents hold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, by a model of the labelled ones that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, by its source's target."""
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(materialize(spark, rows, "word-counts")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                end: int = 2) -> DataFrame:
    """Where each document's token ids lie in the corpus's files, and their checksum."""
    model = tokenizer_file("byte_bpe_50k.json", tokenizer).decode()
    files = scratch_path(spark, "token-files")
    tokenfile.write_ids(table(spark, data_dir, "documents"), files, model, end)
    return tokenfile.read_ids(spark, files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def sentence_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives its text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer)
    text = F.translate(F.coalesce("text", F.lit("")), "\u2581", " ")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    # Stored in between, so that a core never runs the Python processes of both steps at once.
    ids = materialize(spark, sentencepieces.encode(docs, model).drop("text"), "piece-ids")
    return sentencepieces.decode(ids, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("restored"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector, among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbors.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with the others, in steps of 1/64."""
    vectors = (table(spark, data_dir, "embeddings").where(finite())
               .select("vec_id", floored(64).alias("embedding")))
    found = innerproducts.largest_products(vectors, vectors.where("vec_id % 20 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training triples of every 50th vector: rows of another label nearly as close as its own.

    A seventh of the rows get the next label first, as wrongly labelled rows to be found."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (table(spark, data_dir, "embeddings").where(finite())
               .select("vec_id", label.alias("label"), floored(256).alias("embedding")))
    found = hardnegatives.mine(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code of 16 bytes, what it loses by it, and the loss over its label."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vectorcodes.compress(rows)
    coded = coded.select("other.*", "code", "error")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1))).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


#: Hosts and path beginnings that the crawl blocks or allows.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules allow each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
