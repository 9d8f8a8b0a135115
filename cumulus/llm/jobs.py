"""Jobs over the training-data tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import cover_tree, curves, html_text, language, mixing, near_text, packing, quality, sharding, substring
from cumulus.session import configure
from cumulus.sources.tables import stage

TOKENIZER = "word_bpe_49k.json"
SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by id, from which models never learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with a cosine of at least 0.9."""
    return cover_tree.near_duplicates(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out ones."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs.where(~held_out()), _table(spark, folder, "labels").where(~held_out()))
    scored = quality.score(docs.select("doc_id", "text"), model, "score")
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document, and when; in training order."""
    docs = mixing.sized(_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
    planned = mixing.schedule(stage(docs, "sizes"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda a, t: a + t["words"])
    positions = F.transform("takes", lambda t: t["position"])
    found = planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.get(positions, F.lit(0)).alias("first_position"), positions.alias("positions"))
    # The id spreads the documents that are not used, which come last.
    order = [F.asc_nulls_last("first_position"), F.asc("doc_id")]
    return found.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeats of earlier ones, and a digest of what is kept."""
    found = substring.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), separator=" ")
    digest = F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256)
    return found.select("doc.doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.drop("lang"), language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return curves.nearest(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their word shingles."""
    found = near_text.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into shards with equal counts, in random order; one row per document."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.deal(sizes, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
