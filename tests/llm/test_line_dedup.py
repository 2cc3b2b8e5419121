"""Test suffix array construction and line deduplication against brute-force reference implementations."""

import os
import random

import pytest

from fiberbooks.llm import queries
from fiberbooks.llm.corpus import WHITE_SPACE
from fiberbooks.llm.line_dedup import (
    MIN_PHRASE_WORDS,
    MIN_RUN_CHARS,
    delete_repeated_runs,
)
from fiberbooks.llm.suffix_array import SUFFIX_ORDER, build_suffix_array
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    prose,
    uses_python_udf,
    split_words,
)


def is_phrase(line: str, min_words: int) -> bool:
    return sum(any(map(str.isalpha, word)) for word in split_words(line)) >= min_words


def brute_force_dedup(
    texts: dict, min_chars: int, min_words: int = MIN_PHRASE_WORDS
) -> dict:
    """Deduplicate lines by comparing every run of lines in every text against all runs that start earlier."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicates = (text or "").split("\n"), set()
        line_nos = [
            line_no for line_no, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        nonblank_lines = tuple(
            lines[line_no].strip(WHITE_SPACE) for line_no in line_nos
        )
        for start in range(len(nonblank_lines)):
            for end in range(start, len(nonblank_lines)):
                run = nonblank_lines[start : end + 1]
                if run in seen and (
                    sum(map(len, run)) >= min_chars
                    or any(is_phrase(line, min_words) for line in run)
                ):
                    duplicates.update(range(start, end + 1))
                seen.add(run)
        removed = {
            line_no
            for i in duplicates
            for line_no in range(line_nos[i], line_nos[i + (i + 1 in duplicates)] + 1)
        }
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (deduped_text if removed else text, len(removed))
    return result


def test_suffix_array_order_and_lcp_match_brute_force():
    rng = random.Random(0)
    base = [rng.randrange(3) for _ in range(45)]
    sequences = [
        base,
        base,
        base[:29] + [7] + base[7:],
        [1] * 21,
        [0, 1] * 11,
        [5],
        base[3:22],
    ]
    rows = [
        (n, offset, symbol)
        for n, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    result = (
        build_suffix_array(make_df("sequence int, offset int, symbol bigint", *rows))
        .orderBy(*SUFFIX_ORDER)
        .collect()
    )
    expected = sorted((sequences[n][offset:], n, offset) for n, offset, _ in rows)
    assert [(row.sequence, row.offset) for row in result] == [
        entry[1:] for entry in expected
    ]
    expected_lcp = [
        len(os.path.commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(expected, expected[1:])
    ]
    assert [row.lcp for row in result] == [0, *expected_lcp]


@pytest.mark.parametrize(
    "min_words",
    [1, MIN_PHRASE_WORDS, 9],
    ids=["all phrases", "some phrases", "no phrases"],
)
def test_dedup_matches_brute_force_on_skewed_random_documents(no_broadcast, min_words):
    rng = random.Random(1)
    lines = [
        "a",
        "bb",
        " bb\r",
        "cccc",
        "d d",
        "} }",
        "",
        " ",
        *["a very frequent line"] * 3,
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, prose((n, k), 2)]) for k in range(rng.randint(1, 9))
        )
        for n in range(900)
    ]
    texts += [*EDGE_CASE_TEXTS, "x\n" * 14, "y" * 300_000, "y" * 300_000]
    result = delete_repeated_runs(numbered(texts), min_chars=8, min_words=min_words)
    expected = brute_force_dedup(dict(enumerate(texts)), 8, min_words)
    assert to_dict(result, "doc_id", "text", "n_removed_lines") == expected
    assert not uses_python_udf(result)


def test_removes_short_lines_only_within_runs_and_preserves_edge_case_rows(
    no_broadcast,
):
    first = (None, "long enough\n}", "k", 1)
    later = (2, "}\nnew\nlong enough\n\n}\nend", None, 2)
    docs = make_df(
        f"{DOCS_SCHEMA}, key string, runs int",
        *[later] * 2000,
        first,
        (2, "other", "k", 3),
        (3, None, "k", 4),
    )
    result = delete_repeated_runs(docs, min_chars=10).collect()
    assert to_multiset(
        (*row[:4], tuple(row.removed_runs), row.longest_repeat) for row in result
    ) == {
        (*first, (), 2): 1,
        (2, "}\nnew\nend", None, 2, ((2, 4),), 2): 2000,
        (2, "other", "k", 3, (), 0): 1,
        (3, None, "k", 4, (), 0): 1,
    }


def test_removes_short_footers_and_preserves_code_braces_regardless_of_frequency():
    bodies = [
        f"{prose(n, 12)} {{\n{prose(('inner', n), 12)}\n}}\n{prose(('last', n), 12)}"
        for n in range(300)
    ]
    footers = ["\nPrivacy policy"] * 2 + ["\nShare\n\nAll rights reserved."] * 298
    texts = [body + footer for body, footer in zip(bodies, footers)]
    result = to_dict(delete_repeated_runs(numbered(texts)), "doc_id", "text")
    assert result == dict(enumerate(bodies)) | {0: texts[0], 2: texts[2]}


def test_exact_mode_keeps_first_occurrence_of_heavily_repeated_lines():
    texts = ["}\n" * 3000 + "a\nb\n" * 1000 + "end", "b\nnew\n}"]
    result = to_dict(
        delete_repeated_runs(numbered(texts), min_chars=1),
        "doc_id",
        "text",
        "longest_repeat",
    )
    assert result == {0: ("}\na\nb\nend", 2999), 1: ("new", 1)}


def test_empty_input_returns_no_rows():
    assert delete_repeated_runs(numbered([])).collect() == []


def test_line_dedup_query_matches_brute_force(spark, small_data):
    texts = to_dict(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
    )
    result = to_dict(
        queries.line_dedup(spark, small_data), "doc_id", "text", "n_removed_lines"
    )
    assert result == brute_force_dedup(texts, MIN_RUN_CHARS)
