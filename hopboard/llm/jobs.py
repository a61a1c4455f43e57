"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes (spark, data_dir), runs one operator over a whole table and returns
its result in a flat form: ids, counts, spans and digests rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopboard.llm import (divergence, hamming, hard_negatives, lines, mixing, near_copies, neighbours, ngram_join,
                          packing, passages, personal_data, toxicity, urls)
from hopboard.sources.tables import read_table

#: Host, path and action of the site's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many e-mail addresses, IP addresses, cards and phone numbers it holds, and where.

    base_sha256 digests those four kinds' spans; ``spans`` also lists account
    and social security numbers that their checksum or context confirms.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base, added = ["email", "ip", "card", "phone"], ["iban", "ssn"]
    return personal_data.find_personal_data(docs).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(personal_data.listed_spans(base), 256).alias("base_sha256"),
        personal_data.listed_spans(base + added, {"iban": 0.8, "ssn": 0.6}).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 1024 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length",
                           F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, sources weighing 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 85 % alike or more, directly or over others."""
    groups = near_copies.near_copy_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids is held out, and its labels are never learnt from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels.where(~held_out)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that a document shares with others, where they lie, and the first document that has them."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "end", F.col("first_id").alias("first_doc_id"))


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, the ten others whose components' signs differ in the fewest places."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select("vec_id", hamming.sign_code("embedding").alias("code"))
    return hamming.nearest_codes(codes, 50, 10, "vec_id").withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, the twenty others with the largest inner product."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), 20, 20).withColumnRenamed(
        "id", "vec_id")


def near_equal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that occurs more than once, equal or within two edits, and where it occurs first."""
    return lines.repeated_lines(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "line_no", F.col("first_id").alias("first_doc_id"), "first_line_no")


def lines_near_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of 20 characters or more that repeats an earlier one within three edits."""
    return lines.lines_near_earlier(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and the 50 words each source overuses most."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector and each of its five positives, rows of other labels that score nearly as high.

    Components count as whole 256ths. Every seventh row is given the next label, so
    that anchors also meet rows of their own cluster under another label.
    """
    whole = F.transform("embedding", lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")))
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", relabelled.alias("label"), whole.alias("embedding"))
    return hard_negatives.mine_hard_negatives(vectors, every=100).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long"),
        F.col("negative_score").cast("long"))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85 % alike or more, directly or over others."""
    groups = ngram_join.similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
