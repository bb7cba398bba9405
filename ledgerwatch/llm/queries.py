"""Jobs over the `documents` and `pages` tables of a folder, each returning the whole result of one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import archives, decontaminate, filter_audit, hidden_markov, license_scan, merges, minhash, packing, quality, rans, vector_codes
from ledgerwatch.llm import fingerprints as prints
from ledgerwatch.llm import main_text as extraction
from ledgerwatch.llm.tokens import tokenizer_path
from ledgerwatch.session import fresh_folder
from ledgerwatch.sources.tables import read_table

SEQUENCE_LENGTH = 2048


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as rANS token-id files, read the files back, and return place, size and checksum of each
    document's ids."""
    path = fresh_folder(spark, "token-files")
    rans.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    read = rans.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to: 85 % of three-word shingles in common."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_LENGTH)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_LENGTH)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = merges.token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that has seen no label of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(quality.labelled_texts(docs, read_table(spark, data_dir, "labels")))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records in ZIP packages, read the packages back, and return what each record says of its
    payload."""
    pages = read_table(spark, data_dir, "pages")
    written = archives.write_archives(pages, fresh_folder(spark, "packages"), date="2025-01-01T00:00:00Z")
    read = archives.read_archives(written, dict(pages.dtypes)["page_id"], payloads=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, with its likeness to an edited version and to the next document."""
    return prints.edit_likeness(read_table(spark, data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract(pages, extraction.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def license_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording in every document: where the basic phrases stand, and the labels of phrases and notices."""
    found = license_scan.scan(read_table(spark, data_dir, "documents"))
    basic = F.filter("matches", lambda m: m["label"].isin(*license_scan.PHRASES))
    starts = basic["start"]
    return found.select(
        "doc_id", "n_words", F.size(basic).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(basic).alias("base_labels"), _labels(F.col("matches")).alias("labels"), "score")


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits between them."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every language, at every step of every order in which they can be applied."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole embedding as a code of eight codebook entries, with the squared error of the vector and of its label."""
    coded, codebooks = vector_codes.encode(read_table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a language model that has not seen the held-out seventh."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = hidden_markov.scored(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
