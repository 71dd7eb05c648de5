"""Tests for line-level deduplication and its index of sorted runs."""

from pyspark.sql import functions as F

from rentalscope.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.support import (
    PASSAGE,
    VERY_LONG_TEXT,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
)
from tests.support import get_physical_plan


def test_keeps_long_duplicate_lines_only_in_first_document(spark):
    texts = {
        7: "\tAll Rights Reserved\r\nnine char\nÄPFEL UND BIRNEN\nten chars!\nall rights reserved",
        2: "all rights reserved\nnine char\näpfel und birnen\nALL RIGHTS RESERVED\nten chars!\n",
        9: "ten chars!",
    }
    result = collect_by_id(
        drop_repeated_lines(make_corpus(spark, texts)),
        "text",
        "n_lines",
        "dropped_lines",
    )
    assert result == {
        7: ("nine char\nÄPFEL UND BIRNEN", 5, [0, 3, 4]),
        2: (texts[2], 6, []),
        9: ("", 1, [0]),
    }


def test_runs_are_compacted_and_add_batch_is_idempotent(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fan_in=2)

    def ingest_batch(batch_num):
        text = "\n".join(f"line number {n}" for n in range(batch_num + 1))
        return collect_by_id(
            index.add_batch(f"day {batch_num}", make_corpus(spark, {-batch_num: text})),
            "text",
        )

    for batch_num, runs_per_level in enumerate(
        [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    ):
        assert ingest_batch(batch_num) == {-batch_num: f"line number {batch_num}"}
        assert [len(level) for level in index.levels()] == runs_per_level
    levels_before = index.levels()
    assert ingest_batch(2) == {-2: "line number 2"}
    assert index.levels() == levels_before

    keys_df = spark.range(5).select(
        F.unhex(F.md5(F.col("id").cast("string"))).alias("line_hash")
    )
    with index.unseen(keys_df) as unseen_df:
        plan = get_physical_plan(unseen_df)
    assert plan.count("SortMergeJoin") == 2
    assert (
        plan.count("Exchange") == plan.count("Sort [") == 1
    ), "only the batch is rearranged"
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    result = collect_edge_case_results(
        drop_repeated_lines(documents), "text", "n_lines", "line"
    )
    assert result == {
        1: (PASSAGE, 1, "line"),
        **dict.fromkeys([2, None, 3, 4], ("", 1, "line")),
        5: (" \t\n", 2, "line"),
        6: (VERY_LONG_TEXT.split("\n")[0], 2, "line"),
        7: ("the text that keeps its id", 1, "line"),
    }
    assert drop_repeated_lines(documents.limit(0)).isEmpty()
