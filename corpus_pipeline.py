"""From raw documents to training sequences: filter by quality, drop near-duplicates and benchmark leaks, pack the rest.

Each stage takes (spark, docs, data_dir) and returns a table that is written and read back as the next one's documents.
All stages but the last return the columns of `documents`.  A null text counts as empty, and an empty table gives an empty
result.  Where rows repeat a doc_id, they are one document to the stages that compare documents: they go or stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import decontaminate, minhash, packing, quality
from ledgerwatch.llm.batches import staged
from ledgerwatch.llm.queries import SEQUENCE_LENGTH
from ledgerwatch.llm.tokens import tokenizer_path
from ledgerwatch.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier rates 0.5 or better.

    Every row is rated by its own text.  Without labels of both kinds all rows get the same rating.
    """
    known = quality.labelled_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    scored = quality.score(docs.withColumnsRenamed({"score": "_own_score"}), quality.fit(known))
    return scored.where("score >= 0.5").drop("score").withColumnsRenamed({"_own_score": "score"}).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates: 80 % of five-word shingles in common.

    Empty texts and rows without an id are no duplicates of anything and stay.  A repeated row stays with its document.
    """
    found = minhash.near_duplicates(docs, width=5, percent=80)
    others = found.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands, short items as whole words and longer ones with a few edits.

    Rows without an id stay.  If rows share an id, an item in one of them takes them all.
    """
    leaks = decontaminate.benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(staged(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its sequence of 2048 tokens and its place there.

    Every row is packed by itself, an empty text as its end token alone; only doc_id and text are read.
    """
    pieces = packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality filter", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder, each written to the shared folder before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
