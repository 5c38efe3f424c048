"""Corpus jobs over a folder of tables: ``job(spark, source_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import bpe, extraction, language, lexical, mixing, near_duplicates, pii, quality, repeats, top_k, warc
from spokehouse.llm.common import saved, shared_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's counts, and whether the quality rules keep it."""
    judged = quality.judge(table(spark, source_dir, "documents"))
    return judged.select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance",
    )


def near_duplicate_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's number of shingles and the component of near-duplicates that it belongs to."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that each document brings into a mix of all sources by weight."""
    rows = saved(mixing.sized(table(spark, source_dir, "documents")).select("doc.doc_id", "unit", "source", "size"))
    drawn = mixing.copies(rows).drop("source")
    return rows.join(drawn, "unit").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def token_round_trip(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    encoded = bpe.encode(table(spark, source_dir, "documents").select("doc_id", "text"), ranks_path=ranks_path)
    encoded = encoded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    return bpe.decode(encoded, ranks_path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in each document: counts and a digest of what the patterns find, and all spans."""
    found = pii.spans(table(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "pii.*")
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = extraction.extract(table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten rows with the highest scores for every hundredth vector."""
    return top_k.search(table(spark, source_dir, "embeddings"), "vec_id % 100 = 0")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the web archive holds of each page, as read back from the archive files."""
    pages = table(spark, source_dir, "pages")
    found = warc.archived(pages, shared_folder(pages), payloads=False)
    field = lambda name: F.regexp_extract(F.col("metadata.payload").cast("string"), rf"(?m)^{name}: (-?[0-9]+)", 1)
    number = lambda name: F.nullif(field(name), F.lit("")).cast("long")
    return found.select(
        number("page-id").alias("page_id"),
        "response.payload_bytes",
        F.substring_index("response.digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number("refers-to-page").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    left = repeats.remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each text, learned from three quarters of the documents; the others, marked ``held_out``, show how well."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    judged = language.identify(documents.drop("lang"), language.fit(documents.where("NOT held_out")))
    return judged.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def ranked_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return lexical.search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
