"""One function ``(spark, data_dir) -> DataFrame`` per operator, over the tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creamline.llm.byte_repeats import without_repeated_bytes
from creamline.llm.contamination import contamination
from creamline.llm.fill_in_middle import examples, original
from creamline.llm.language_id import languages
from creamline.llm.licences import licences
from creamline.llm.near_duplicates import near_duplicates
from creamline.llm.nearest_vectors import nearest
from creamline.llm.packing import packed
from creamline.llm.passage_repeats import without_repeated_passages
from creamline.llm.quality import scored
from creamline.llm.ranked_search import ranked
from creamline.llm.sentence_pieces import encoded
from creamline.llm.transcripts import canonical_turns


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_total(spans: str) -> Column:
    """Bytes or words in a list of spans; 0 without one."""
    return F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]),
                      F.lit(0).cast("long"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept back from learning, by the checksum of its id; a null id never is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without byte strings of 400 that occur elsewhere too."""
    out = without_repeated_bytes(table(spark, data_dir, "documents"), window=400)
    return out.select("doc_id", "n_bytes", _span_total("removed").alias("n_removed"),
                      F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 50 words that an earlier document has."""
    out = without_repeated_passages(table(spark, data_dir, "documents"), window=50, one_space=True)
    return out.select("doc_id", "n_words", _span_total("removed").alias("n_removed"),
                      F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and the items they come from."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048.

    The vocabulary is read from the folder in ``TOKENIZER_DIR``.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(table(spark, data_dir, "documents"), tokenizer, capacity=2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is kept back from learning."""
    found = languages(table(spark, data_dir, "documents"), may_learn=~held_out(4, 2))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a third of the judgements is kept back from learning."""
    found = scored(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), may_learn=~held_out(3, 1))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document among near copies, by shingles of four words at a similarity of 0.8."""
    return near_duplicates(table(spark, data_dir, "documents"), size=4, similarity=80)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches by inner product of every twentieth vector among all others."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in each document, in order of the text."""
    found = licences(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licences").alias("n_passages"),
                        F.array_distinct("licences.licence").alias("licence_ids"), "licences")


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as turns with recovered roles in one written form."""
    return canonical_turns(table(spark, data_dir, "conversations"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text rebuilt from it, as checksums."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (examples(table(spark, data_dir, "documents"))
            .select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                    digest(F.col("output")).alias("output_sha256"),
                    digest(original(F.col("output"), F.col("form"))).alias("restored_sha256")))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document in a SentencePiece vocabulary, and the text decoded from them, as checksums.

    The vocabulary is read from the folder in ``TOKENIZER_DIR``.
    """
    found = encoded(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)
