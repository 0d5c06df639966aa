"""From raw documents to training text: five stages, each a job over all that the one before kept.

``run(spark, data_dir)`` reads documents and labels from ``data_dir``. What a stage returns is
stored in the shared work folder and read back as the next stage's documents. Where a stage adds
columns, the documents' own ones travel in one struct, so their names may be any.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import minhash, mixing, repeats, sentencepieces, toxicity
from barloom.llm.graph import sized
from barloom.llm.queries import table, tokenizer_file
from barloom.session import materialize


def same_row() -> Column:
    """Joins a document in the column row to findings about its doc_id and text."""
    return F.expr("row.doc_id <=> doc_id AND xxhash64(row.text) = row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    clean = toxicity.score(rows, model).where("toxicity < 0.5")
    return clean.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.

    Documents without words are in no group, and all stay."""
    found = materialize(spark, minhash.near_duplicates(docs).select(
        "doc_id", "row_key", "component", "kept"), "near-duplicates")
    # rows that repeat a doc_id within a group; one of them stays
    alike = (found.where("kept AND component IS NOT NULL").groupBy("component")
             .agg(F.count("*").alias("n")).where("n > 1"))
    alike = found.where("kept").join(alike, "component").select("doc_id", "row_key", "component").distinct()
    gone = found.where("NOT kept").select("doc_id", "row_key", F.lit(None).cast("long").alias("component"))
    special = materialize(spark, gone.distinct().union(alike), "not-kept")
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(sized(special), same_row(), "left_anti")
    alike = special.where("component IS NOT NULL")
    if alike.limit(1).count():
        kept = kept.union(rows.join(sized(alike), same_row()).dropDuplicates(["component"]).select("row"))
    return kept.select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of 50 bytes or more that an earlier document holds.

    Where a passage ends within a character, the rest of the character goes as well. All else
    stays as it is, null texts too."""
    rows = docs.select("doc_id", "text", F.isnull("text").alias("missing"),
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    found = repeats.remove_repeats(rows, whole_characters=True)
    text = F.when(~F.col("other.missing"), F.col("kept").cast("string"))
    size = F.when(F.col("n_removed") > 0, F.char_length(text)).otherwise(F.col("other.row.n_chars"))
    new = {"text": text, "n_chars": size.cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col("other.row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice.

    Rows with one doc_id and text are taken equally often."""
    rows = materialize(spark, docs.select("doc_id", "source", F.xxhash64("text").alias("row_key"),
                                          mixing.word_count("text").alias("size")), "word-counts")
    taken = (mixing.mix(rows).where("copies > 0").groupBy("doc_id", "row_key")
             .agg(F.max("copies").alias("copies")))
    taken = materialize(spark, taken, "taken")
    return (docs.select(F.struct("*").alias("row")).join(sized(taken), same_row())
            .select("row", F.explode(F.expr("sequence(1L, copies)"))).select("row.*"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the ids of their sentence pieces."""
    return sentencepieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
