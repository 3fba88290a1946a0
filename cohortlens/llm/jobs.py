"""One function per corpus job, taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` holds documents.parquet (doc_id, text, lang, source, n_chars),
labels.parquet (doc_id, quality, toxic), benchmark.parquet (item_id, text)
and embeddings.parquet (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import alignment, balltree, imatch, importance, neighbours, oddsketch, packing, pseudonyms, raking, repeats, ring, simhash
from cohortlens.llm.stages import documents


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(documents(spark, tables_dir), pseudonyms.session_key(spark))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they survive an edit."""
    return imatch.compare_edited(documents(spark, tables_dir))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn by their importance weight for good text."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return importance.resample(documents(spark, tables_dir), labels).select("doc_id", "log_weight", "selection_key")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a smoother mixture of sources, languages and topics."""
    return raking.mix(documents(spark, tables_dir)).select("doc_id", "source", "lang", "_topic", "keep_probability")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return packing.pack_documents(documents(spark, tables_dir))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return ring.shard_documents(documents(spark, tables_dir))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return repeats.remove_repeats(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    embeddings = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that score highest for every benchmark item."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return balltree.search(documents(spark, tables_dir), items)


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document over links of 85% common word shingles."""
    return oddsketch.near_duplicates(documents(spark, tables_dir))


def token_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual its links between both are."""
    files = [alignment.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.link_counts(documents(spark, tables_dir), *files)
