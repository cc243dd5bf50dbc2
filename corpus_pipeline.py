"""Build training shards from raw documents in five stages, checkpointing each stage's output.

Run it as `spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER`. The input folder holds the
tables `documents`, `labels` and `benchmark`. Every stage passes extra columns through, treats null
text as empty, and returns an empty DataFrame for empty input. With `--work-folder`, an interrupted
run resumes after its last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.decontamination import decontaminate
from creaseline.llm.jaccard import drop_near_duplicates
from creaseline.llm.mixing import mix_sources, word_count
from creaseline.llm.queries import (
    compute_mixture_targets,
    read_corpus_table,
    fit_toxicity_model,
)
from creaseline.llm.sharding import assign_shards, write_shards
from creaseline.runtime import build_session
from creaseline.sources.lake import Lake


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop rows with toxicity probability > 0.5."""
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    return fit_toxicity_model(spark, labelled_docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group, plus all rows with no id or no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of their id."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Copies keep their `doc_id`."""
    return mix_sources(docs, compute_mixture_targets(docs, word_count(F.col("text"))))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a `shard` and a `slot` within it. Copies are assigned independently."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result in the shared scratch folder."""
    return run_in(Lake.scratch(spark), sf_dir)


def run_in(work_lake: Lake, sf_dir: str) -> DataFrame:
    """Like `run`, but skip stages already stored in `work_lake`, which is tied to one input."""
    if work_lake.mark("input") not in (None, sf_dir):
        raise ValueError(
            f"{work_lake.root} holds the stages of {work_lake.mark('input')}"
        )
    docs = read_corpus_table(work_lake.spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not work_lake.has(table := f"stages.{name}"):
            with work_lake.transaction() as txn:
                txn.replace(table, stage(work_lake.spark, docs, sf_dir))
                txn.set_mark("input", sf_dir)
        docs = work_lake.read(table)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--work-folder", help="where the stages are kept; default: a new folder"
    )
    arguments = parser.parse_args()
    session = build_session()
    folder = arguments.work_folder
    stages = Lake(session, folder) if folder else Lake.scratch(session)
    write_shards(run_in(stages, arguments.input_folder), arguments.output_folder)
