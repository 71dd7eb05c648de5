"""Exact duplicates: documents that are identical once all white space is deleted.

Only native expressions run here. Texts are first reduced to a 128-bit hash, so that the grouping
moves a few bytes per document, and only those that share their hash are compared byte for byte.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.llm.corpus import (
    DOC_ID,
    WHITE_SPACE,
    ensure_unique_ids,
    inner_join_on_id,
    staged,
    text_or_empty,
    select_texts,
    anti_join_on_id,
)
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import scratch_space


def duplicate_groups(documents: DataFrame, hash_bits: int = 128) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the one with the most code points stays, and of those the smallest id. Null,
    empty and blank texts form one group. ``text_sha256`` is the digest of the text without white
    space, and the hash is its first ``hash_bits``. A shorter hash means more comparisons and the
    same result. Groups are aggregated on the map side first and joined back in slices, so one may
    hold any share of the corpus.

    Missing and repeated ids are settled by ``identified``. Other columns are ignored, texts may
    have any length, and an empty table gives no rows.
    """
    texts = select_texts(ensure_unique_ids(documents))
    digests = staged(
        texts.select(
            DOC_ID,
            F.length(text_or_empty()).alias("code_points"),
            F.unhex(F.sha2(_normalized_content(), 256)).alias("digest"),
        )
    )
    hashed = digests.select(
        DOC_ID, "code_points", F.substring("digest", 1, hash_bits // 8).alias("hash")
    )
    holders = (
        hashed.groupBy("hash").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    suspects = Lookup(holders, ["hash"], ["holders"], weight="holders").attach(
        hashed, DOC_ID
    )

    with scratch_space(texts.sparkSession) as space:
        suspects = staged(suspects.filter("holders IS NOT NULL"), space)
        contents = inner_join_on_id(texts, suspects).withColumn(
            "content", _normalized_content()
        )
        verified = staged(
            _group_by_content(staged(contents[[*hashed.columns, "content"]], space))
        )

    keep_id = F.coalesce("keep_id", DOC_ID)
    return digests.join(verified, DOC_ID, "left").select(
        DOC_ID,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col(DOC_ID)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``duplicate_groups`` keeps, with all their columns."""
    copies = staged(duplicate_groups(documents).filter("NOT kept").select(DOC_ID))
    return anti_join_on_id(ensure_unique_ids(documents), copies)


def _normalized_content() -> Column:
    """The bytes that decide equality. ``replace`` works on bytes; a regex would decode them."""
    bare = reduce(
        lambda text, blank: F.replace(text, F.lit(blank)), WHITE_SPACE, text_or_empty()
    )
    return bare.cast("binary")


def _group_by_content(contents: DataFrame) -> DataFrame:
    """Keeper and size of each document's group, where a colliding hash falls apart by content."""
    precedence = F.struct(-F.col("code_points"), DOC_ID)
    groups = contents.groupBy("hash", "content").agg(
        F.min(precedence)[DOC_ID].alias("keep_id"), F.count("*").alias("group_size")
    )
    lookup = Lookup(
        groups, ["hash", "content"], ["keep_id", "group_size"], weight="group_size"
    )
    return lookup.attach(contents, DOC_ID).select(DOC_ID, "keep_id", "group_size")
