"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, runs its operator over a whole
table, and returns one row per result with digests (checksums, counts, spans)
in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    decontamination,
    fill_in_middle,
    language,
    near_texts,
    neighbours,
    packing,
    pii,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from blotter.session import new_scratch_path
from blotter.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _remainder(id_col: str, divisor: int):
    """A fixed share of the ids: crc32 of the id's text, modulo ``divisor``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_language(docs, docs.where(_remainder("doc_id", 5) != 0))
    return found.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").where(_remainder("doc_id", 3) != 1)
    found = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return found.select(
        "doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the basic kinds, their digest, and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    place = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    basic = F.filter("spans", lambda span: span["kind"].isin(pii.BASIC_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.BASIC_KINDS),
        F.sha2(F.array_join(F.transform(basic, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def join_near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 per cent or more."""
    return near_texts.near_text_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of 400 bytes that occur more than once, removed from every document."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, edited or not."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text: where it was cut, and digests of it and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"), seed=1)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
