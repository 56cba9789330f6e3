"""The corpus operators applied to a folder of tables, each over its whole
table and with the settings used in production."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm import (benchmark_overlap, common_lines, curve_packing, language_model, main_text, near_duplicates, outliers, personal_data,
                           repeated_passages, tokens, vector_codes, whitening)
from tidyspark.llm.staging import written
from tidyspark.sources.tables import read_named


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    docs = read_named(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens.token_count("text", "word_bpe_49k.json").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, whether it fails the simple limits, and whether it is kept."""
    judged = outliers.judge(read_named(spark, folder, "documents"))
    counts = [f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, F.col("fails_limits").alias("base_failed"), "kept", "distance")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Undisguised identifiers per kind with a digest of their places, and the places of all identifiers."""
    found = read_named(spark, folder, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: s.plain)
    kinds = F.transform(plain, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        F.size(F.filter("found", lambda s: ~s.plain)).cast("long").alias("n_disguised"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of up to 2048 tokens, with a checksum of each piece's ids."""
    packed = curve_packing.pack(read_named(spark, folder, "documents"), "byte_bpe_50k.json", end_id=1, length=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a run of ten shared with a benchmark item, and those items."""
    found = benchmark_overlap.with_overlap(read_named(spark, folder, "documents").select("doc_id", "text"), read_named(spark, folder, "benchmark"))
    matches = F.col("overlap").matches
    rows = found.select("doc_id", F.col("overlap").n_words.alias("n_words"), benchmark_overlap.words_covered(matches).alias("n_hit"),
                        F.array_sort(F.array_distinct(F.array_compact(F.transform(matches, lambda m: m["item"])))).alias("items"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Three-word shingles of each document and the least id of its group of documents with a similarity of 0.9 or more."""
    groups = near_duplicates.near_duplicates(read_named(spark, folder, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document, from a model that holds out every seventh document by the checksum of its id."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    scored = language_model.score(read_named(spark, folder, "documents"), remainder != 2)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    pages = read_named(spark, folder, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in passages of 50 words that an earlier document has, and a digest of the others."""
    cleaned = repeated_passages.without_repeats(read_named(spark, folder, "documents"), passage=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, how many of them stand in ten documents or more, and a digest of the others."""
    cleaned = common_lines.without_common_lines(read_named(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return cleaned.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                          F.sha2("lines.kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for each embedding, its error, the error of all embeddings with its label, and a digest of the codebooks."""
    found, books = vector_codes.encode(read_named(spark, folder, "embeddings").select("vec_id", "label", "embedding"), parts=4, entries=256, rounds=4)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = written(found.select("about.vec_id", "about.label", code.alias("code"), "error"), "embedding_codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 principal components of each embedding, scaled to equal variance, with the figures of the fit."""
    found, fit = whitening.whiten(read_named(spark, folder, "embeddings").select("vec_id", "embedding"), components=16)
    explained = F.get(F.array(*map(F.lit, fit["explained"])).cast("array<double>"), F.col("component") - 1)
    rows = found.select("about.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.withColumn("component", F.col("place") + 1).select(
        "vec_id", "component", F.lit(fit["n"]).cast("long").alias("n"), F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
        explained.alias("explained"), F.lit(fit["identity_error"]).alias("identity_error"))
