"""Synthetic corpora and helpers for the corpus operator tests."""

import random
from operator import itemgetter

from rentalscope.runtime import create_local_df
from tests.support import collect_records

SYLLABLES = "ka lo mi nu pe ra si to vu we zé ñu".split()


def random_text(seed, num_words):
    """Generate synthetic text that shares almost no word 5-grams with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_corpus(spark, texts):
    """Create a documents DataFrame from a list of texts (ids start at 0) or an id-to-text dict."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id bigint, text string")


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = collect_records(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: itemgetter(*columns)(row) for row in rows}


PASSAGE = random_text("passage", 60)
VERY_LONG_TEXT = f"{random_text('long', 200_000)}\n{PASSAGE}"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block cell chunk class_id copies digest dropped_lines hash kept_bytes label line line_hash "
    "n_lines path predicted probability rate removed_spans row score selected size start tokens "
    "topic"
).split()


def make_edge_case_corpus(spark):
    """Create a corpus with nulls, blank and very long texts, duplicate rows and ids, and column conflicts.

    Documents 1, 2 and the one with a null id equal ``PASSAGE``, and document 6 ends with it.
    """
    rows = [
        (1, PASSAGE, "en", "web", 1),
        (1, PASSAGE, "en", "web", 1),
        (2, PASSAGE, None, None, None),
        (None, PASSAGE, "en", "web", 1),
        (3, None, "en", None, 0),
        (4, "", None, "web", 0),
        (5, " \t\n", "de", "books", 3),
        (6, VERY_LONG_TEXT, "de", "books", 9),
        (7, "a text that loses its id", "en", "web", 1),
        (7, "the text that keeps its id", "en", "web", 1),
    ]
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id bigint, text string, lang string, source string, n_chars bigint{extra_fields}"
    return create_local_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )


def collect_edge_case_results(df, *columns):
    """Run ``collect_by_id`` on results for ``make_edge_case_corpus``, mapping the surrogate id to None."""
    return {
        key if key < 1 << 62 else None: value
        for key, value in collect_by_id(df, *columns).items()
    }
