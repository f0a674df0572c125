"""From raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns the retained rows with all input columns preserved.
Stages require only doc_id and text, both nullable, and return empty output for empty input. Labels and the
benchmark are read from the data folder.

    python corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bookmill.llm.decontamination import drop_contaminated_documents
from bookmill.llm.documents import repeat
from bookmill.llm.queries import (
    SHARDS,
    train_quality_ranker,
    mix_languages,
    read_corpus_table,
)
from bookmill.llm.ranking import filter_by_quality
from bookmill.llm.sharding import assign_shards, sort_by_shard
from bookmill.llm.simhash import keep_one_per_group, find_near_duplicate_groups
from bookmill.scratch import materialize, temporary_folder
from bookmill.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as empty; duplicates get the same result."""
    return filter_by_quality(docs, train_quality_ranker(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. Null and empty texts form a single group."""
    return keep_one_per_group(
        docs, find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Rows with null or empty text are retained."""
    return drop_contaminated_documents(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the target language weights. Duplicate rows are sampled together."""
    return repeat(docs, mix_languages(docs, data_dir).rates)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`, overwriting any existing columns with those names."""
    return sort_by_shard(assign_shards(docs, SHARDS))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out", help="new folder for the result, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    sharded = run(build_session(), args.data)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.out
    )


if __name__ == "__main__":
    main()
