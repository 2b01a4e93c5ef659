"""From raw documents to sharded training data, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is checkpointed to Parquet and read back for the next stage, so losing an executor
recomputes at most one stage. All stages but the last preserve the input columns, whatever their
names. Every stage processes the full text and handles nulls in any column as well as empty input.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from digzone.llm.decontamination import drop_contaminated
from digzone.llm.language import filter_by_language, train_language_model
from digzone.llm.mixing import assign_cyclic_weights, mix_sources
from digzone.llm.near_duplicates import drop_near_duplicates
from digzone.llm.reports import SHARDS, SOURCE_WEIGHTS
from digzone.llm.rows import read_table
from digzone.llm.sharding import assign_shards
from digzone.operators.lineage import LoopState, scoped
from digzone.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a probability of at least 0.5 for one of the corpus languages.

    The model is trained on documents with a ``lang`` label and scores every document by its text.
    Texts that are null, empty or contain no letters are dropped. Without training data, all
    documents are kept. Duplicate rows are kept or dropped together, and a text tied at 0.5
    between two languages is kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows are reduced to one. Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 2x) each source to its target share of the word count.

    A null source is treated as its own source, and null or empty texts count as zero words.
    Duplicate rows are sampled independently. Ties on document size are broken by a hash of the id.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Every row gets its own slot, including duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


@scoped
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output.

    A stage's intermediate tables and input are cleaned up as soon as its result is checkpointed.
    """
    docs, loop_state = read_table(spark, sf_dir, "documents"), LoopState()

    @scoped
    def run_stage(stage: Callable[..., DataFrame], docs: DataFrame) -> DataFrame:
        return loop_state.advance(stage(spark, docs, sf_dir))

    for _, stage in STAGES:
        docs = run_stage(stage, docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder, which gets one subfolder for each shard"
    )
    args = parser.parse_args()
    sharded_df = run(build_session(), args.tables).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
