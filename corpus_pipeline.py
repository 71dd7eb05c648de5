"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes a session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage deduplicates rows by id, assigns an
id to rows that lack one, and reads texts without truncation. Columns not in ``COLUMNS`` are
dropped, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.llm import line_dedup, mixing, queries
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    WHITE_SPACE,
    ensure_unique_ids,
    inner_join_on_id,
    staged,
)
from rentalscope.llm.decontamination import drop_contaminated
from rentalscope.llm.similarity_join import ChosenPathJoin
from rentalscope.runtime import scratch_space, start_session
from rentalscope.sources import files

COLUMNS = (DOC_ID, TEXT, "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression-based quality classifier. Null and empty texts are dropped."""
    scored_df = queries.train_quality_model(docs, sf_dir).score(ensure_unique_ids(docs))
    return scored_df.filter("predicted = 1").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines, keeping each only in the first document that contains it.

    Documents are retained even if all their lines are removed. Null text becomes an empty string.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", F.length(TEXT).cast("bigint")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Line deduplication has already removed the lines each near duplicate shared with the first
    document. Clustering therefore runs on the original texts in the ``documents`` table, if it
    exists, and then on the line-deduplicated texts. Null, empty and blank texts are dropped.
    """
    similarity_join = ChosenPathJoin()
    if files.exists(spark, f"{sf_dir}/documents.parquet"):
        docs = similarity_join.drop_trimmed_copies(docs, queries.load(spark, sf_dir))
    has_words = F.col(TEXT).rlike(f"[^{WHITE_SPACE}]")
    return similarity_join.drop_near_duplicates(
        staged(ensure_unique_ids(docs).filter(has_words).select(*COLUMNS))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    benchmark_items = queries.load_benchmark_items(spark, sf_dir)
    return drop_contaminated(docs, benchmark_items).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, adding each document's topic, token count and probability.

    A null source or language is treated as a separate category. Texts without words have zero weight.
    """
    sampled_df = mixing.sample_to_targets(
        mixing.build_document_profiles(docs), queries.MARGINS
    )
    selected_df = staged(
        sampled_df.filter("selected").select(DOC_ID, "topic", "tokens", "probability")
    )
    return inner_join_on_id(ensure_unique_ids(docs).select(*COLUMNS), selected_df)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to storage."""
    docs = queries.load(spark, sf_dir)
    with scratch_space(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = staged(stage(spark, docs, sf_dir), scratch)
        return staged(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the mixture. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture, as Parquet")
    args = parser.parse_args()
    run(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
