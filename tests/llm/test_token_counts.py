"""Tests for the token ledger against a full recount of the current documents."""

import base64
import os
from collections import Counter

import pytest
import tokenizers

from rentalscope.llm import queries
from rentalscope.llm.token_counts import Tokenizer, TokenLedger
from rentalscope.runtime import create_local_df
from rentalscope.sources.commits import CommitLog
from tests.llm.support import (
    PASSAGE,
    VERY_LONG_TEXT,
    make_edge_case_corpus,
    collect_edge_case_results,
)
from tests.support import collect_records


def make_tokenizer(*merged_tokens):
    """Build a tokenizer whose vocabulary is every single byte plus the given merged tokens."""
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    lines = [
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    ]
    return Tokenizer("tiny", b"\n".join(lines))


BYTES = make_tokenizer()
PAIRS = make_tokenizer(b"ab")


def documents(spark, *rows):
    return create_local_df(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )


def ids(spark, *doc_ids):
    return create_local_df(spark, [[doc_id] for doc_id in doc_ids], "doc_id bigint")


def totals(ledger, tokenizer=BYTES):
    rows = [
        row
        for row in collect_records(ledger.totals())
        if row["tokenizer"] == tokenizer.version
    ]
    return {
        (row["source"], row["lang"]): (row["documents"], row["tokens"]) for row in rows
    }


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), batches_per_snapshot=2)
    rows = (1, "abab", "web", "en"), (2, "ab", "web", "en"), (3, "abc", None, "de")
    initial_df = documents(spark, *rows)
    assert ledger.commit("first", BYTES, initial_df) and ledger.commit(
        "again", PAIRS, initial_df
    )
    assert totals(ledger) == {("web", "en"): (2, 6), (None, "de"): (1, 3)}
    assert totals(ledger, PAIRS) == {("web", "en"): (2, 3), (None, "de"): (1, 2)}

    updates_df = documents(spark, (1, "abababab", "books", "en"), (2, "a", "web", "en"))
    ledger.commit("revise", BYTES, updates_df, deletes=ids(spark, 2, 3, 3, 99, None))
    ledger.commit("delete twice", BYTES, deletes=ids(spark, 3))
    assert not ledger.commit("first", BYTES, initial_df)
    assert totals(ledger) == {("books", "en"): (1, 8), ("web", "en"): (1, 1)}
    assert totals(ledger, PAIRS) == {("web", "en"): (1, 2)}
    counts = sorted(
        (row["doc_id"], row["tokens"])
        for row in collect_records(ledger.document_counts())
    )
    assert counts == [(1, 2), (1, 8), (2, 1)]


def test_failed_batch_is_counted_exactly_once_on_retry(spark, tmp_path, monkeypatch):
    ledger = TokenLedger(spark, str(tmp_path))
    batch_df = documents(spark, (1, "abc", "web", "en"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "commit", lambda *_: 1 / 0)
        ledger.commit("batch", BYTES, batch_df)
    assert totals(ledger) == {}
    assert ledger.commit("batch", BYTES, batch_df)
    assert totals(ledger) == {("web", "en"): (1, 3)}


def test_counts_tokens_in_very_long_whitespace_run():
    assert PAIRS.counter()("ab" + " " * 2_000_000 + "ab") == 2_000_002


def test_query_matches_huggingface_tokenizers(spark, small_dir):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for row in collect_records(queries.load(spark, small_dir)):
        expected[row["source"], row["lang"]] += len(
            reference_tokenizer.encode(row["text"])
        )
    rows = collect_records(queries.token_totals(spark, small_dir))
    assert {(row["source"], row["lang"]): row["tokens"] for row in rows} == expected


def test_handles_edge_case_rows(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("nothing", BYTES, make_edge_case_corpus(spark).limit(0))
    assert totals(ledger) == {}
    ledger.commit("odd", BYTES, make_edge_case_corpus(spark))
    assert collect_edge_case_results(ledger.document_counts(), "tokens") == {
        **dict.fromkeys([1, 2, None], len(PASSAGE.encode())),
        **{3: 0, 4: 0, 5: 3, 6: len(VERY_LONG_TEXT.encode()), 7: 26},
    }
    assert totals(ledger)[None, None] == (1, len(PASSAGE.encode()))
