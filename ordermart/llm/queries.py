"""One ready-to-run function for each corpus operator: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.embeddings import near_vectors
from ordermart.llm.exact_duplicates import exact_duplicates
from ordermart.llm.languages import fold, identify_languages
from ordermart.llm.licences import scan_licences
from ordermart.llm.mixing import mix
from ordermart.llm.near_duplicates import near_duplicates
from ordermart.llm.packing import pack
from ordermart.llm.passages import remove_repeated_passages
from ordermart.llm.quality import score_quality, train
from ordermart.llm.ranking import rank_documents
from ordermart.llm.tokens import count_tokens
from ordermart.llm.top_vectors import top_vectors


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(documents(spark, base_dir), shingle=4)


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicates(documents(spark, base_dir))


#: What `exact_duplicate_groups` returns, stated as plain SQL over the documents.
EXACT_DUPLICATE_GROUPS_SQL = r"""
with hashed as (
    select distinct doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
), grouped as (
    select text_sha256, min(doc_id) as keep_id, count(*) as group_size from hashed group by text_sha256
)
select doc_id, keep_id, group_size, doc_id is not distinct from keep_id as kept, text_sha256
from hashed join grouped using (text_sha256)
"""


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once passages of 13 words that earlier documents hold are removed."""
    cut = remove_repeated_passages(documents(spark, base_dir), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that TOKENIZER_DIR names; only the driver reads it."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return count_tokens(documents(spark, base_dir), tokenizer_file("piece_bpe_32k.model").read_bytes())


def cyclic_weights(docs: DataFrame) -> dict:
    """Weights 3, 1, 2 in turn for the sources of `docs` by code point, null last."""
    names = sorted((r[0] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s))
    return {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document for a mix of one and a half times the corpus, sources weighing 3, 1, 2 in turn."""
    docs = documents(spark, base_dir)
    weights = cyclic_weights(docs)
    mixed, sizes, targets = mix(docs.withColumn("sources", F.array("source")), weights)
    about = spark.createDataFrame([([s], sizes[s], targets[s]) for s in weights], "sources array<string>, source_size long, target double")
    return mixed.join(F.broadcast(about), "sources").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.col("sources")[0].alias("source"))


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licences(documents(spark, base_dir))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = documents(spark, base_dir)
    held_out = fold("doc_id", 3) == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = fold("doc_id", 4) == 2
    model = train(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings by cosine."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def nearest_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, in steps of 1/256."""
    return top_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
