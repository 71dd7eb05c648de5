"""Line-level deduplication using a log-structured index of line hashes.

The index is a set of sorted, identically bucketed runs. Each batch is anti-joined against every run
with a sort-merge join, which neither shuffles nor sorts the runs, and the remaining rows become a
level-0 run. When a level reaches ``fan_in`` runs, they are compacted into one run at the next
level, so the number of runs stays logarithmic. Only native Spark expressions are used.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    WHITE_SPACE,
    ensure_unique_ids,
    staged,
    text_or_empty,
    left_join_results,
)
from rentalscope.runtime import (
    scratch_space,
    session_settings,
    get_shuffle_partitions,
    spread,
)
from rentalscope.sources.commits import CommitLog

MIN_KEY_LENGTH = 10

_HASH, _LINE_NO = "line_hash", "line_no"
_RUN_SCHEMA = f"{_HASH} binary, {DOC_ID} bigint"
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    num_batches: int = 4,
    fan_in: int = 3,
) -> DataFrame:
    """Remove every line that also appears in a document with a smaller id.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared
    after trimming whitespace and lowercasing A-Z, and those shorter than ``min_length`` code points
    are always kept. The first document containing a line keeps all its occurrences.

    All documents are returned, with the updated ``text``, ``n_lines`` (before deduplication) and
    ``dropped_lines`` (zero-based line numbers). The corpus is added to a temporary ``LineIndex`` in
    ``num_batches`` id ranges, which bounds the size of each shuffle without affecting the result.

    Missing and duplicate ids are handled by ``ensure_unique_ids``. Other columns pass through
    unless an output column overwrites them. Texts may be any length; empty input returns no rows.
    """
    documents = ensure_unique_ids(documents)
    spark = documents.sparkSession
    with scratch_space(spark) as scratch_dir:
        index = LineIndex(spark, f"{scratch_dir}/index", min_length, fan_in)
        lines = staged(_hash_lines(documents, min_length), scratch_dir)
        duplicates_by_batch = [
            index.add_lines(str(batch_no), lines.filter(batch_filter))
            for batch_no, batch_filter in enumerate(
                _build_id_range_filters(lines, num_batches)
            )
        ]
        dropped_lines = staged(
            _group_lines_by_document(reduce(DataFrame.union, duplicates_by_batch))
        )
    return _remove_lines(documents, dropped_lines)


@dataclass(frozen=True)
class LineIndex:
    """An incremental index of the lines seen in a batched corpus, persisted in ``folder``.

    The bucket count is fixed to the session's shuffle partition count at the first batch.
    """

    spark: SparkSession
    folder: str
    min_length: int = MIN_KEY_LENGTH
    fan_in: int = 4

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("Compaction needs a fan-in of at least 2.")

    def add_batch(self, batch_id: str, documents: DataFrame) -> DataFrame:
        """Like ``drop_repeated_lines``, but also drop lines from earlier batches regardless of id.

        Idempotent: re-adding a batch leaves the index unchanged and returns the same result.
        """
        documents = ensure_unique_ids(documents)
        with scratch_space(self.spark) as scratch_dir:
            lines = staged(_hash_lines(documents, self.min_length), scratch_dir)
            dropped_lines = staged(
                _group_lines_by_document(self.add_lines(batch_id, lines))
            )
        return _remove_lines(documents, dropped_lines)

    def add_lines(self, batch_id: str, lines: DataFrame) -> DataFrame:
        """Index a batch of hashed lines and return those first seen in another document."""
        manifest = self._log.find(batch_id) or self._commit(batch_id, lines)
        # Including the id in the join key avoids skew, even for a line found in every document.
        return lines.join(self._read([manifest["added"]]), [_HASH, DOC_ID], "left_anti")

    def levels(self) -> list[list[str]]:
        """Return the names of the active runs, grouped by level."""
        return (self._log.latest() or {}).get("levels", [])

    @contextmanager
    def unseen(self, keys: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of ``keys`` whose hash is not indexed. Valid only inside the context."""
        num_buckets = self._buckets()
        with session_settings(
            self.spark, _SORTED_BUCKET_SCAN_CONF
        ), ExitStack() as stack:
            for run in (run for level in self.levels() for run in level):
                table = stack.enter_context(_temporary_external_table(self.spark))
                location = (
                    self._log.location(run).replace("\\", "\\\\").replace("'", "\\'")
                )
                self.spark.sql(
                    f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({_HASH}) "
                    f"SORTED BY ({_HASH}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
                )
                keys = keys.join(
                    self.spark.table(table).hint("merge"), _HASH, "left_anti"
                )
            yield keys

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _buckets(self) -> int:
        return (self._log.latest() or {}).get("buckets") or get_shuffle_partitions(
            self.spark
        )

    def _commit(self, batch_id: str, lines: DataFrame) -> dict:
        with self.unseen(
            lines.groupBy(_HASH).agg(F.min(DOC_ID).alias(DOC_ID))
        ) as new_lines:
            new_run = self._write(new_lines)
        levels, promoted_runs = [], [new_run]
        for level in [*self.levels(), []]:
            runs = level + promoted_runs
            promoted_runs = (
                [self._write(self._read(runs))] if len(runs) >= self.fan_in else []
            )
            levels.append([] if promoted_runs else runs)
        manifest = {
            "buckets": self._buckets(),
            "levels": levels if levels[-1] else levels[:-1],
        }
        return self._log.commit(batch_id, {**manifest, "added": new_run})

    def _read(self, runs: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *map(self._log.location, runs)
        )

    def _write(self, entries: DataFrame) -> str:
        """Write ``entries`` as a new run with one sorted file per bucket, and return its name."""
        run = self._log.new_part("run")
        num_buckets = self._buckets()
        writer = (
            entries.repartition(num_buckets, _HASH)
            .write.bucketBy(num_buckets, _HASH)
            .sortBy(_HASH)
        )
        with _temporary_external_table(self.spark) as table:
            writer.saveAsTable(table, "parquet", path=self._log.location(run))
        return run


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a table name that is dropped on exit. Spark only reads bucketing from the catalog."""
    name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the document id, line number and 128-bit hash of each line meeting ``min_length``."""
    lines = spread(documents, [DOC_ID]).select(
        DOC_ID, F.posexplode(F.split(text_or_empty(), "\n")).alias(_LINE_NO, "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    # ``lower`` is much faster, but also changes letters outside A-Z, so use it only on ASCII lines.
    normalized = F.when(
        F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    line_hash = F.substring(F.unhex(F.sha2(normalized, 256)), 1, 16).alias(_HASH)
    return lines.filter(F.length(trimmed) >= min_length).select(
        DOC_ID, _LINE_NO, line_hash
    )


def _build_id_range_filters(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Build predicates that split ``lines`` into ascending id ranges of roughly equal size."""
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = lines.agg(F.percentile_approx(DOC_ID, fractions, 100)).first()[0] or []
    bound_filters = [F.col(DOC_ID) <= bound for bound in sorted(set(quantiles[:-1]))]
    lower = [F.lit(False), *bound_filters]
    upper = [*bound_filters, F.lit(True)]
    return [
        ~le_lower & le_upper for le_lower, le_upper in zip(lower, upper, strict=True)
    ]


def _group_lines_by_document(duplicate_lines: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_list(_LINE_NO))
    return duplicate_lines.groupBy(DOC_ID).agg(line_numbers.alias("dropped_lines"))


def _remove_lines(documents: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    split_documents = left_join_results(documents, dropped_lines).withColumns(
        {
            TEXT: F.split(text_or_empty(), "\n"),
            "dropped_lines": F.coalesce("dropped_lines", F.array().cast("array<int>")),
        }
    )
    lines = F.col(TEXT)
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
    )
    return split_documents.withColumns(
        {
            TEXT: F.array_join(
                F.transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
            ),
            "n_lines": F.size(lines).cast("bigint"),
        }
    )
