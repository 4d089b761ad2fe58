"""From raw documents to batches for training: clean, remove repeated lines and near copies, decontaminate, pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full output of the
previous one. Every stage except the last preserves its input columns, regardless of their names, and passes nulls
through unchanged. Stages that modify ``text`` also recompute ``n_chars``. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.expressions import exact_column
from vacantia.llm.decontamination import drop_contaminated
from vacantia.llm.line_dedup import dedup_lines
from vacantia.llm.packing import plan_batches
from vacantia.llm.quality import clean_lines
from vacantia.llm.queries import read_corpus_table
from vacantia.llm.simhash import drop_near_duplicates
from vacantia.llm.tokens import Tokenizer
from vacantia.session import build_session, tune_shuffle_partitions
from vacantia.sources.filesystem import Location
from vacantia.sources.scratch import materialize, release
from vacantia.sources.tables import repartition_for_parallelism, table_path


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``text`` transform, temporarily aliasing other columns to avoid collisions with those it adds."""
    aliases = {name: f"given_{index}" for index, name in enumerate(docs.columns)} | {
        "doc_id": "doc_id",
        "text": "text",
    }

    def restore_column(name: str) -> Column:
        value = (
            F.length("text").cast(docs.schema[name].dataType)
            if name == "n_chars"
            else F.col(aliases[name])
        )
        return value.alias(name)

    aliased_df = repartition_for_parallelism(docs).select(
        *(exact_column(name).alias(alias) for name, alias in aliases.items())
    )
    return transform(aliased_df).select(*map(restore_column, docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones, and remove failing lines from the rest."""
    return _apply_text_transform(
        docs,
        lambda df: clean_lines(df)
        .filter("kept")
        .withColumn("text", F.col("clean_text")),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each in the document with the smallest id. Rows that end up empty are retained."""
    return _apply_text_transform(docs, dedup_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(repartition_for_parallelism(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that shares a word 10-gram with a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(
        repartition_for_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its bucket, batch and slot. Null or empty text becomes a single EOS token."""
    return plan_batches(repartition_for_parallelism(docs), Tokenizer(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_batches),
]


def curate_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the curated documents and their batch plan. Each stage's output is materialized before the next runs."""
    stage_dfs = [spark.read.parquet(table_path(data_dir, "documents"))]
    for _, stage in STAGES:
        if len(stage_dfs) > 2:
            release(stage_dfs[-2])
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs[-2], stage_dfs[-1]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch plan."""
    return curate_corpus(spark, sf_dir)[1]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder for the new tables documents.parquet and batches.parquet",
    )
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(
        spark, Location(spark, table_path(args.data_dir, "documents")).size()
    )
    for name, df in zip(("documents", "batches"), curate_corpus(spark, args.data_dir)):
        df.write.parquet(table_path(args.output, name))


if __name__ == "__main__":
    main()
