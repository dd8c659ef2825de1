"""From raw documents to token ids: quality filter, near-duplicate removal, source mixing, encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.bpe import encode_texts, read_tokenizer
from rillflow.llm.mixing import mix_sources
from rillflow.llm.near_duplicates import drop_near_duplicates
from rillflow.llm.quality import keep_good_documents
from rillflow.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that resemble those labelled as bad.

    Null, empty and blank texts are left out too.  Repeated rows are judged alike.
    """
    return keep_good_documents(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates.

    Repeated rows are duplicates.  Null texts and texts without words are all kept.
    """
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources count for more.

    Documents without a source count as one source.  Texts play no part.
    """
    whole = docs.select("doc_id", "source", F.struct("*").alias("doc"))  # keeps columns that the mixture would replace
    return mix_sources(whole).select("doc.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return encode_texts(docs, read_tokenizer()).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [("good documents", good_documents), ("distinct documents", distinct_documents),
          ("mixed documents", mixed_documents), ("encoded documents", encoded_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to what the stage before it wrote.

    Every stage takes an empty table and then returns one.  Columns that documents have beyond their own
    are kept as they are up to the last stage.
    """
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
