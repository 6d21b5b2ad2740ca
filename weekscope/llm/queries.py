"""The operators applied to the tables of a data folder, one function of ``(spark, data_dir)`` each.

Text results are reported as digests, so that a result row stays small whatever the document's length. Tokenizer
files are read from the folder that the environment variable ``TOKENIZER_DIR`` names, on every executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.llm import bit_sliced, byte_bpe, collocations, jaccard, nearest, packing, quality, repeated_phrases, simhash, token_files, toxic_spans, warc
from weekscope.storage import store_root

IDS_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, kind: str) -> str:
    return f"{store_root(spark)}/{kind}-{uuid.uuid4().hex}"


def quality_grade() -> Column:
    """The grade of a labelled document: 0 low quality, 1 well written but toxic, 2 fit for use."""
    return (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).cast("int")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives, repeated payloads once, and lists the records read back."""
    path = _new_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer(IDS_FILE), window=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected quality grade, its chance of grade 1 or better, and whether that selects it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.select("doc_id", quality_grade().alias("label")), top_grade=2)
    graded = docs.select("doc_id", quality.graded(F.col("text"), model).alias("grade")).select("doc_id", "grade.*")
    return graded.withColumn("selected", F.col("tail_probability") >= 0.5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and checksums what is read back."""
    path = _new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer(IDS_FILE), end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every twentieth vector id."""
    return bit_sliced.top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score and offending spans, learned from two thirds of the labelled documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxic_spans.fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxic_spans.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "found.spans")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    ranks = _tokenizer(RANKS_FILE)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks), ranks)
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *digests)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors for every hundredth vector id."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one holds in passages of 50 words, and a digest of the others."""
    kept = repeated_phrases.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many five-word shingles each document has, and the smallest id among those that share 80 percent or more."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"), shingle=5, percent=80)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"), longest=4, least=30, at_most=2000)
