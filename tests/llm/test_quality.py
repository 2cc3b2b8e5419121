"""Tests for the quality filter: text metrics, rejection rules and rule ordering."""

from collections import Counter

from fiberbooks.llm import queries
from fiberbooks.llm.quality import (
    METRICS,
    RULES,
    RuleProfile,
    TextMetrics,
    apply_quality_rules,
    filter_by_quality,
    profile_rules,
)
from tests.builders import to_multiset, make_df, to_dict
from tests.llm.texts import EDGE_CASE_TEXTS, numbered, prose, split_words

# Synthetic low-quality texts, keyed by a rule that must reject them.
LOW_QUALITY_TEXTS = {
    "too_short": "only nine words are in this very short text",
    "repeated_passages": f"{prose(1, 20)} {prose(2, 40)} {prose(1, 20)}",
    "symbols": prose(3).replace(" ", " | "),
    "word_length": " ".join(prose(seed, 5).replace(" ", "") for seed in range(20)),
    "duplicate_lines": prose(4, 200) + "".join(f"\nok\nyes\nno\n{i}" for i in range(9)),
    "stutter": " ".join(f"{word} {word} {word}" for word in prose(5).split()),
    "shouting": prose(6).upper(),
    "few_letters": " ".join(map(str, range(100, 150))),
    "bullet_list": "\n".join(f"• {prose(seed, 6)}" for seed in range(8)),
    "teasers": "\n".join(f"{prose(seed, 6)}..." for seed in range(8)),
    "broken_encoding": prose(7).replace("a", "�"),
}


def measured_naively(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a a a a",
        "x\n \n \nx\r\nx\nx ",
        prose(0, 50_000) * 2,
    ]
    actual = to_dict(
        apply_quality_rules(numbered(texts), measures=METRICS), "doc_id", *METRICS
    )
    assert actual == dict(enumerate(map(measured_naively, texts)))


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    assert {
        name
        for name, text in LOW_QUALITY_TEXTS.items()
        if RULES[name](TextMetrics(text.encode()))
    } == set(RULES)
    assert not any(
        rule(TextMetrics(prose(seed).encode()))
        for rule in RULES.values()
        for seed in range(50)
    )


def test_repeated_passages_rule_allows_exactly_20_percent():
    boundary_cases = [
        TextMetrics(f"v w x y z {prose(0, n_filler_words)} v w x y z".encode())
        for n_filler_words in (40, 39)
    ]
    assert [RULES["repeated_passages"](metrics) for metrics in boundary_cases] == [
        False,
        True,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {
        frozenset({"cheap", "same", "slow"}): 50,
        frozenset({"slow"}): 40,
        frozenset(): 10,
    }
    assert RuleProfile({"slow": 50, "same": 2, "cheap": 1}, outcomes).order() == [
        "cheap",
        "slow",
        "same",
    ]


def test_profiled_slow_rule_runs_last_and_skips_rejected_rows():
    rules = {
        "slow": lambda text: sum(range(300_000)) > 0,
        "short": lambda text: text.n_words < 10,
    }
    docs = numbered(["few words"] * 9 + [prose(0)])
    assert profile_rules(docs, rules).order() == ["short", "slow"]
    assert to_multiset(apply_quality_rules(docs, rules), "rejected_by") == {
        "short": 9,
        "slow": 1,
    }


def test_preserves_duplicate_rows_and_colliding_columns():
    valid_row = (None, prose(0), "mine", 7, "too")
    docs = make_df(
        "doc_id bigint, text string, kept string, doc int, row string",
        valid_row,
        valid_row,
        (1, None, "x", 0, None),
    )
    assert to_multiset(filter_by_quality(docs)) == to_multiset([valid_row, valid_row])
    assert apply_quality_rules(docs).columns == [*docs.columns, "rejected_by"]


def test_empty_input_returns_no_rows():
    assert filter_by_quality(numbered([])).collect() == []


def test_query_matches_reference_metrics_and_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = queries.quality_rules(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    rows = result.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    for row in rows:
        assert tuple(row[name] for name in METRICS) == measured_naively(row.text)
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == bool(row.quality)
        for row in rows
        if row.quality is not None and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
