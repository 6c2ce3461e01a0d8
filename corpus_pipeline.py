"""From raw documents to packed training sequences, in five stages.

`run` applies the stages to the documents of a folder. Each stage reads
what the one before it wrote, so a stopped run loses one stage at most and
no stage's plan drags the earlier ones along.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.exact_duplicates import drop_exact_duplicates
from ordermart.llm.mixing import mix
from ordermart.llm.near_duplicates import near_duplicates
from ordermart.llm.packing import pack
from ordermart.llm.quality import score_quality, train
from ordermart.llm.queries import cyclic_weights, tokenizer_file
from ordermart.storage import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on all labels of the folder, doesn't reject."""
    model = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without doc_id stay."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; rows that share a doc_id are taken equally often."""
    mixed, _, _ = mix(docs.select("doc_id", "text", F.array("source").alias("sources")), cyclic_weights(docs))
    copies = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in `base_dir`; returns the pieces of the packed sequences."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
