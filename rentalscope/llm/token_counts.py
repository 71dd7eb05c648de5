"""Incrementally maintained token totals by source, language and tokenizer version.

A ledger stores signed entries, each of which adds or retracts one document and its tokens. Totals
are sums of entries, so each batch only tokenizes its own documents and adds its entries to the
previous totals.
"""

import base64
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope.llm.corpus import (
    DOC_ID,
    broadcast_with_code,
    ensure_unique_ids,
    inner_join_on_id,
    staged,
    text_or_empty,
)
from rentalscope.runtime import create_local_df, spread
from rentalscope.sources import files
from rentalscope.sources.commits import CommitLog

# Pre-tokenization pattern commonly used by byte-level BPE tokenizers.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_ENTRY_SCHEMA = f"{DOC_ID} bigint, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, defined by a tiktoken rank file and a split pattern."""

    name: str
    ranks: bytes
    pattern: str = BYTE_BPE_PATTERN

    @property
    def version(self) -> str:
        """The name plus a content hash, which keeps counts from different vocabularies separate."""
        return f"{self.name}@{hashlib.sha256(self.ranks + self.pattern.encode()).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        text_encoder, piece_encoder = (
            tiktoken.Encoding(
                self.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (self.pattern, r"[\s\S]+")
        )

        def count_tokens(text: str) -> int:
            try:
                return len(text_encoder.encode_to_numpy(text))
            except ValueError:
                # tiktoken's splitter overflows its stack on ~1M consecutive whitespace characters.
                pieces = regex.finditer(self.pattern, text)
                return sum(
                    len(piece_encoder.encode_to_numpy(piece[0])) for piece in pieces
                )

        return count_tokens


def load_tokenizer(
    spark: SparkSession, path: str, pattern: str = BYTE_BPE_PATTERN
) -> Tokenizer:
    """Read a rank file once. Executors receive its contents and do not need access to the file."""
    files.require_exists(spark, path, "tokenizer rank file")
    return Tokenizer(PurePosixPath(path).stem, files.read_bytes(spark, path), pattern)


def with_token_counts(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace a ``tokens`` column with the token count of each document's full text.

    Null or empty texts have zero tokens. Special token strings are treated as plain text.
    """
    broadcast_tokenizer = broadcast_with_code(documents.sparkSession, tokenizer)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or broadcast_tokenizer.value.counter()
            yield pa.array((counter(text.as_py()) for text in texts), pa.int64())

    counts = count_tokens(F.make_valid_utf8(text_or_empty()))
    return spread(documents, keys=()).withColumn("tokens", counts)


@dataclass(frozen=True)
class TokenLedger:
    """Token counts for a changing corpus, stored in ``folder``. Supports only a single writer.

    After ``batches_per_snapshot`` batches, the ledger is compacted to drop entries that cancel out.
    """

    spark: SparkSession
    folder: str
    batches_per_snapshot: int = 20

    def commit(
        self,
        batch_id: str,
        tokenizer: Tokenizer,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Return True if applied, or False if ``batch_id`` already was.

        ``upserts`` are new or updated documents with ``source`` and ``lang`` columns, where null is
        a valid group value. They replace the previous count for this tokenizer version; counts for
        other versions remain until those versions are committed. Missing and duplicate ids are
        handled by ``ensure_unique_ids``, and other columns are ignored.

        ``deletes`` are ids to retract from every version. Unknown, null and duplicate ids have no
        effect. If a document is both deleted and upserted in one batch, it is present afterwards.
        An empty batch leaves the totals unchanged.
        """
        log = CommitLog(self.spark, self.folder)
        if log.find(batch_id):
            return False
        entries = self._read([], _ENTRY_SCHEMA)
        changed_ids = self._read([], f"{DOC_ID} bigint, deleted boolean")
        if deletes is not None:
            changed_ids = changed_ids.union(
                deletes.select(F.col(DOC_ID).cast("bigint"), F.lit(True))
            )
        if upserts is not None:
            upserts = ensure_unique_ids(upserts)
            changed_ids = changed_ids.union(upserts.select(DOC_ID, F.lit(False)))
            entries = _build_ledger_entries(upserts, tokenizer)
        state = self._state()
        if state["entries"]:
            existing_entries = self._read(state["entries"], _ENTRY_SCHEMA)
            entries = entries.union(
                _build_reversal_entries(existing_entries, changed_ids, tokenizer)
            )

        entries_part = self._write("entries", entries)
        deltas = self._read([entries_part], _ENTRY_SCHEMA).drop(DOC_ID)
        totals_part = self._write(
            "totals", _aggregate_entries(self.totals().union(deltas), *_GROUP_KEYS)
        )
        parts = [*state["entries"], entries_part]
        if len(parts) > self.batches_per_snapshot:
            snapshot = _aggregate_entries(
                self._read(parts, _ENTRY_SCHEMA), DOC_ID, *_GROUP_KEYS
            )
            parts = [self._write("entries", snapshot.sort(DOC_ID))]
        log.commit(batch_id, {"entries": parts, "totals": [totals_part]})
        return True

    def totals(self) -> DataFrame:
        """Return document and token totals for each non-empty (source, lang, tokenizer) group."""
        return self._read(self._state()["totals"], _TOTALS_SCHEMA)

    def document_counts(self) -> DataFrame:
        """Return the current token count per document and tokenizer version."""
        entries = self._read(self._state()["entries"], _ENTRY_SCHEMA)
        return _aggregate_entries(entries, DOC_ID, *_GROUP_KEYS).drop("documents")

    def _state(self) -> dict:
        return CommitLog(self.spark, self.folder).latest() or {
            "entries": [],
            "totals": [],
        }

    def _read(self, parts: list[str], schema: str) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )

    def _write(self, prefix: str, df: DataFrame) -> str:
        part = CommitLog.new_part(prefix)
        df.write.parquet(f"{self.folder}/{part}")
        return part


def _build_ledger_entries(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return with_token_counts(documents, tokenizer).select(
        DOC_ID,
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("bigint").alias("documents"),
        "tokens",
    )


def _build_reversal_entries(
    existing_entries: DataFrame, changed_ids: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Negate the existing entries of changed documents, skipping files outside their id range."""
    changed_ids = staged(
        changed_ids.groupBy(DOC_ID).agg(F.bool_or("deleted").alias("deleted"))
    )
    in_range = F.col(DOC_ID).between(
        *changed_ids.agg(F.min(DOC_ID), F.max(DOC_ID)).first()
    )
    is_outdated = F.col("deleted") | (F.col("tokenizer") == tokenizer.version)
    outdated = inner_join_on_id(existing_entries.filter(in_range), changed_ids).filter(
        is_outdated
    )
    net_counts = _aggregate_entries(outdated, DOC_ID, *_GROUP_KEYS)
    return net_counts.withColumns(
        {"documents": -F.col("documents"), "tokens": -F.col("tokens")}
    )


def _aggregate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(measure).alias(measure) for measure in ("documents", "tokens")]
    return entries.groupBy(*keys).agg(*sums).filter("documents != 0")
