"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import mixing
from farehouse.llm.content_archive import ContentArchive, header_field
from farehouse.llm.decontamination import with_leaks
from farehouse.llm.grid_order_join import near_duplicate_vectors
from farehouse.llm.jaccard_join import near_duplicate_texts
from farehouse.llm.language_id import fit_language_model, with_language
from farehouse.llm.page_differencing import extract_main_text
from farehouse.llm.repeated_text import remove_repeats
from farehouse.llm.toxicity import fit_toxicity_model, with_toxicity
from farehouse.llm.warc import PAGE_ID_FIELD, write_warc
from farehouse.session import configure
from farehouse.sources.scratch import new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` or ``conversations``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.93 and mark one per cluster to keep."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are held out of training to evaluate accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    labelled = with_language(docs, fit_language_model(docs.filter(~F.col("held_out"))))
    predicted = F.col("language.lang").alias("lang_pred")
    return labelled.select(
        "doc_id", "held_out", predicted, "language.score", "language.spans"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    deduped = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    has_repeats = (F.size("removed") > 0).alias("has_repeats")
    return deduped.select(
        "doc_id", has_repeats, n_chars.alias("removed_chars"), "removed", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3, 1, ... and return the number of words sampled from each document."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    mix = mixing.mix_sources(sizes, mixing.assign_cyclic_weights(sizes))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, ingest them into a new archive, and return each page's capture metadata."""
    crawl_dir = new_scratch_path(spark, "crawl")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        f"{crawl_dir}/warc",
        datetime.now(UTC),
    )
    archive = ContentArchive(spark, f"{crawl_dir}/archive")
    archive.add(f"{crawl_dir}/warc")
    return archive.captures().select(
        header_field("header", PAGE_ID_FIELD).cast("bigint").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        header_field("original_header", PAGE_ID_FIELD)
        .cast("bigint")
        .alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth are held out of training to evaluate accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have Jaccard similarity >= 0.75."""
    return near_duplicate_texts(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain full or partial benchmark items and report the match locations."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = with_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    annotated = annotated.withColumn(
        "leaks", F.sort_array(F.concat("leaks", "excerpts"))
    )
    n_leaks = F.size("leaks")
    return annotated.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks.alias("n_leaks"), "leaks"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
