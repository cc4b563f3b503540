"""Prepare ``documents`` for training: five stages, each written to storage and read by the next.

1. quality: documents that the classifier rejects go.
2. near duplicates: one document of each group stays.
3. repeated passages: words that an earlier document already has are cut out.
4. benchmark passages: documents that hold a benchmark item, or enough of a longer one, go.
5. packing: the tokens of what is left are placed in sequences of 2048.

All stages but the last return the columns of ``documents``; ``n_chars`` follows
the text. Each row is judged by its own text, also where ids are null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creamline.llm.contamination import contamination
from creamline.llm.near_duplicates import near_duplicates
from creamline.llm.packing import packed
from creamline.llm.passage_repeats import without_repeated_passages
from creamline.llm.pieces import ROW_KEY, same_row
from creamline.llm.quality import scored
from creamline.llm.storage import stored


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents without the rows whose id and text are among ``rejected``; null ids are compared like others."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return same_row(keyed, rejected.select(*ROW_KEY).distinct(), "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_rows(docs, scored(docs, labels, may_learn=F.lit(True), key=tuple(ROW_KEY)).where("score < 0.5"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; a null id is larger than any other.

    Rows are numbered for the comparison, so those with a null or repeated id are documents of their own.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    members = stored(rows.select("row", "doc_id").join(groups, "row"), "document-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    dropped = members.join(members.groupBy("component_id").agg(first.alias("row")).select("row"), "row", "left_anti").select("row")
    return rows.join(dropped, "row", "left_anti").select(docs.columns)


def without_passages_of_earlier_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words that an earlier document has; emptied documents go."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = without_repeated_passages(docs, carry=others).where("removed is null or trim(kept) != ''")
    n_chars = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return cut.select("carried.*", F.col("kept").alias("text"), n_chars.alias("n_chars")).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_rows(docs, contamination(docs, benchmark).where(F.size("hit_words") > 0))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048, with the token ids."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_passages_of_earlier_documents),
    ("benchmark passages", without_benchmark_items),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
