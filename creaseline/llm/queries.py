"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.chat import format_chats
from creaseline.llm.decontamination import find_leaks
from creaseline.llm.html_text import extract_main_text
from creaseline.llm.jaccard import find_near_duplicate_groups
from creaseline.llm.license_templates import BASE_PHRASES, TEMPLATES
from creaseline.llm.licenses import scan_licenses
from creaseline.llm.mixing import (
    mix_sources,
    compute_source_sizes,
    compute_source_targets,
    with_cyclic_weights,
    with_targets,
    word_count,
)
from creaseline.llm.neighbours import find_nearest_neighbours
from creaseline.llm.sharding import assign_shards
from creaseline.llm.toxicity import THRESHOLD, ToxicityModel
from creaseline.runtime import checkpoint
from creaseline.sources.tables import table_path

QUERY_ID_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def compute_mixture_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Allocate the full corpus size to sources by cyclic weights 1, 2, 3, upsampling at most 3x."""
    return compute_source_targets(
        with_cyclic_weights(compute_source_sizes(docs, size)), share=1, max_repeats=3
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    labels = read_corpus_table(spark, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~is_held_out()))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    targets = compute_mixture_targets(doc_sizes, F.col("size"))
    doc_key = F.struct("doc_id", "source").alias("document")
    mixed = mix_sources(doc_sizes, targets, copy_column="copy")
    copy_counts = mixed.groupBy(doc_key).agg((F.max("copy") + 1).alias("copies"))
    return (
        with_targets(doc_sizes.select("*", doc_key), targets)
        .join(copy_counts, "document", "left")
        .fillna({"copies": 0})
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, detected licences and maximum coverage."""
    spans = F.col("licenses.spans")
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(spans, lambda span: span["template"].isin(base_template_ids))

    def format_labels(matched_spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matched_spans["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "licenses.n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)).alias("score"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of equal row count, stratified by source.

    `size` is the text's byte length plus one. The size and checksum treat null text as empty.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
    )
    constant_columns = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    return (
        assign_shards(doc_metadata)
        .withColumns(constant_columns)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "shard",
            "slot",
            "grown_shard",
            "source",
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 5-word shingle Jaccard similarity >= 75%."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours of every 20th id by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with a valid role sequence and report the repairs made."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))
