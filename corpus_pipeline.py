"""Prepare a document corpus for training a language model, from raw text to piece ids.

Each stage is a function of (spark, docs, base_dir): ``docs`` is what the stage
before kept, and ``base_dir`` the folder with the tables that a stage needs
besides (labels, benchmark). All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.marks import without
from leadflow.llm.ngram_join import ngram_components
from leadflow.llm.pieces import encode_documents, load_pieces
from leadflow.llm.quality import held_out, keep_good, train_quality
from leadflow.llm.site_lines import drop_boilerplate
from leadflow.llm.tiling import contamination
from leadflow.sources.store import new_location, write_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    return keep_good(docs, train_quality(docs, labels))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    return drop_boilerplate(docs).drop("dropped_lines").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, keep the one with the smallest id."""
    return without(docs, ngram_components(docs, size=5, percent=80).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select("doc_id").distinct()
    return without(docs, write_parquet(found, new_location(spark, "contaminated")))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the remaining texts; ``exact`` says whether the ids decode to the same text."""
    return encode_documents(docs, load_pieces())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, base_dir), f"{folder}/stage-{number}")
    return docs
