"""Predefined corpus queries. Each takes a session and a data directory and reads full tables."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    substring_dedup,
    suffix_dedup,
    token_alignment,
)
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    WHITE_SPACE,
    ensure_unique_ids,
    staged,
    text_or_empty,
)
from rentalscope.llm.decontamination import to_completion_items, find_contamination
from rentalscope.llm.html_text import extract_main_text
from rentalscope.llm.minhash_dedup import MinHashDedup
from rentalscope.llm.quality import QualityModel
from rentalscope.llm.repeats import REMOVED_SPANS
from rentalscope.llm.similarity_join import ChosenPathJoin
from rentalscope.llm.token_counts import TokenLedger, load_tokenizer
from rentalscope.llm.tokenizer_pair import TokenizerPair
from rentalscope.llm.vector_codes import VEC_ID, ProductQuantizer
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import new_scratch_folder, scratch_space
from rentalscope.sources import files

# Square-root smoothing downweights large sources, languages and topics in favor of small ones.
MARGINS = tuple(
    mixing.MarginTarget(column, exponent=0.5) for column in ("source", "lang", "topic")
)
RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    path = f"{data_dir}/{table}.parquet"
    files.require_exists(spark, path, f"{table} table")
    return spark.read.parquet(path)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{base_dir}/{name}"


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark passages as question-answer items."""
    return to_completion_items(load(spark, data_dir, "benchmark"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out to evaluate the quality model."""
    return F.coalesce(F.crc32(F.col(DOC_ID).cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on ``documents``, excluding the held-out labels."""
    labels = load(documents.sparkSession, data_dir, "labels")
    return QualityModel.fit(documents, labels.filter(~is_held_out()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum scores."""
    documents = load(spark, data_dir)
    matches = find_contamination(documents, load_benchmark_items(spark, data_dir))
    metric_cols = ("score", "question_overlap", "answer_overlap")
    matches_by_doc = matches.groupBy(DOC_ID).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[F.max(name).alias(name) for name in metric_cols],
    )
    return (
        ensure_unique_ids(documents).select(DOC_ID).join(matches_by_doc, DOC_ID, "left")
    ).select(
        DOC_ID,
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in metric_cols],
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's profile, calibrated sampling probability and selection flag."""
    return mixing.sample_to_targets(
        mixing.build_document_profiles(load(spark, data_dir)), MARGINS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return (
        ChosenPathJoin()
        .classes(load(spark, data_dir))
        .select(DOC_ID, "class_id", "n_links")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of the remaining text.

    A line is dropped if it duplicates a line in an earlier document.
    """
    return line_dedup.drop_repeated_lines(load(spark, data_dir)).select(
        DOC_ID,
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(TEXT, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", TEXT, F.length(TEXT).cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of the remaining words.

    A word is removed if it is part of a 20-word window that occurred earlier.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"), 0)
    counted_df = load(spark, data_dir).withColumn(
        "n_words", F.size(words).cast("bigint")
    )
    deduped_df = substring_dedup.drop_repeated_passages(counted_df)
    return deduped_df.select(DOC_ID, "n_words", words.alias("kept")).select(
        DOC_ID,
        "n_words",
        (F.col("n_words") - F.size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed byte counts, and a hash of the remaining bytes.

    A byte is removed if it is part of a 50-byte window that occurs in an earlier document.
    """
    num_bytes = F.octet_length(text_or_empty()).cast("bigint")
    deduped_df = suffix_dedup.drop_repeated_bytes(
        load(spark, data_dir).withColumn("n_bytes", num_bytes)
    )
    return deduped_df.select(
        DOC_ID,
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size(REMOVED_SPANS).cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and predicted label."""
    documents = load(spark, data_dir)
    scored_df = train_quality_model(documents, data_dir).score(documents)
    return scored_df.select(
        DOC_ID, is_held_out().alias("held_out"), "score", "predicted"
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents and tokens per source and language, using a new ledger of the full corpus.

    The rank file is read from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``.
    """
    ledger = TokenLedger(spark, new_scratch_folder(spark, "ledger"))
    tokenizer = load_tokenizer(spark, resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    ledger.commit("corpus", tokenizer, load(spark, data_dir))
    return ledger.totals()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.duplicate_groups(load(spark, data_dir))


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, score how typical the alignment is and hash it."""
    paths = [resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_FILES]
    tokenizers = TokenizerPair.load(spark, *paths)
    with scratch_space(spark) as scratch_dir:
        alignments = staged(
            token_alignment.align(load(spark, data_dir), tokenizers), scratch_dir
        )
        scores = token_alignment.score_links(
            alignments, token_alignment.count_links(alignments)
        )
        schema = f"{DOC_ID} bigint, groups_sha256 string"
        digests = token_alignment.map_groups(alignments, _hash_alignment_groups, schema)
        return staged(scores.join(digests, DOC_ID))


def _hash_alignment_groups(
    alignments: pa.RecordBatch, groups: token_alignment.Groups
) -> list:
    texts = groups.as_text().to_pylist()
    return [
        alignments[DOC_ID],
        [t and hashlib.sha256(t.encode()).hexdigest() for t in texts],
    ]


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's code and error, its label's total error and a codebook hash."""
    embeddings = load(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    # Wrap the label in a struct to make the join key null-safe.
    label_key = F.struct("label").alias("label")
    codes = staged(
        quantizer.encode(embeddings).select(VEC_ID, "code", "error", label_key)
    )
    label_errors = codes.groupBy("label").agg(
        F.sum("error").alias("label_error"), F.count("*").alias("n")
    )
    serialized_codebooks = ",".join(map(str, quantizer.codebooks.flat))
    return (
        Lookup(label_errors, ["label"], ["label_error"], "n").attach(codes, VEC_ID)
    ).select(
        VEC_ID,
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and keep flag at 85% 3-word shingle similarity."""
    return MinHashDedup(min_percent=85, shingle_words=3).components(
        load(spark, data_dir)
    )
