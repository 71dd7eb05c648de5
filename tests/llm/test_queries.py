"""Test corpus queries against reference SQL, and against Python references on data with edge cases."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from rentalscope.llm import queries, queries_sql
from tests.llm.support import collect_by_id, make_corpus
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["repeated_lines", "repeated_passages", "exact_duplicates"]
)
def test_query_matches_reference_sql(spark, medium_dir, as_if_large, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(getattr(queries_sql, name.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def repeated_lines(texts):
    first_doc_by_line = {}
    for doc_id, text in texts.items():
        lines = text.split(b"\n")
        keys = [line.strip().lower().decode() for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        kept_lines = [line for line, is_kept in zip(lines, keep_mask) if is_kept]
        yield doc_id, len(lines), len(lines) - len(kept_lines), sha256(
            b"\n".join(kept_lines)
        )


def repeated_passages(texts):
    seen = set()
    for doc_id, text in texts.items():
        words, removed = text.split(), set()
        for start in range(len(words) - 19):
            if (window := tuple(words[start : start + 20])) in seen:
                removed.update(range(start, start + 20))
            seen.add(window)
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), len(removed), sha256(b" ".join(kept_words))


def repeated_bytes(texts):
    first_doc_by_window = {}
    for doc_id, text in texts.items():
        removed = set()
        for start in range(len(text) - 49):
            if (
                first_doc_by_window.setdefault(text[start : start + 50], doc_id)
                < doc_id
            ):
                removed.update(range(start, start + 50))
        kept_bytes = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        n_spans = sum(pos - 1 not in removed for pos in removed)
        yield doc_id, len(text), len(removed), n_spans, sha256(kept_bytes)


def exact_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join(text.split())].append(doc_id)
    for normalized_text, ids in groups.items():
        canonical_id = min(
            ids, key=lambda doc_id: (-len(texts[doc_id].decode()), doc_id)
        )
        yield from (
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                sha256(normalized_text),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize(
    "plain", [repeated_lines, repeated_passages, repeated_bytes, exact_duplicates]
)
def test_query_matches_python_reference_in_every_column(
    spark, small_dir, tmp_path, plain
):
    texts = collect_by_id(queries.load(spark, small_dir), "text")
    # Add edge cases, including deliberately corrupted copies of existing documents.
    edge_cases = [
        None,
        "",
        " \n",
        "é" * 90,
        "\xa0" + "é" * 99,
        texts[1] * 2,
        texts[2].upper(),
    ]
    edge_cases += [
        texts[3].replace("\n", " \r\n\t"),
        texts[4].replace(" ", "\x0b"),
        texts[5][7:-7],
    ]
    texts |= {(-1) ** n * (1000 + n): text for n, text in enumerate(edge_cases)}
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = plain(
        {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    )
    actual = getattr(queries, plain.__name__)(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
