"""Rule-based quality filtering with short-circuit evaluation.

Evaluation stops at the first rule that rejects a document, so rule order affects cost but not which documents pass.
Each rule's cost and selectivity are profiled on a sample, and the rules are ordered by rejections per unit cost.
"""

import operator
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct

from fiberbooks.llm.corpus import WHITE_SPACE, text_or_empty, with_fields
from fiberbooks.llm.tasks import python_column

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = (b"...", "…".encode())
WINDOW_WORDS = 5
MIN_WORDS = 10
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 2000
_NON_LETTER_BYTES = bytes(
    code
    for code in range(128)
    if not chr(code).isalpha() and chr(code) not in WHITE_SPACE
)


class TextMetrics:
    """Quality metrics for a UTF-8 text. Words are split and counted up front; other metrics are computed lazily."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def word_chars(self) -> int:
        """Number of non-whitespace code points."""
        return len(
            self.data.translate(None, WHITE_SPACE.encode()).decode(errors="replace")
        )

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbol characters typical of markup and spam."""
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated word 5-grams, including their first occurrences."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(WINDOW_WORDS))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return WINDOW_WORDS + sum(
            min(WINDOW_WORDS, next_start - start)
            for start, next_start in zip(starts, starts[1:])
        )

    def line_share(self, predicate: Callable[[bytes], bool]) -> float:
        """Return the fraction of non-blank lines matching `predicate`, or 0 if fewer than five (too few to be meaningful)."""
        return (
            sum(predicate(line.strip()) for line in self.lines) / len(self.lines)
            if len(self.lines) >= 5
            else 0.0
        )


Rule = Callable[[TextMetrics], bool]

# A rule returns True to reject a document. Base rules only read `METRICS`, so they also work on DataFrame columns.
BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda text: text.n_words < MIN_WORDS,
    "repeated_passages": lambda text: 100 * text.n_repeat_words > 20 * text.n_words,
}
RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "symbols": lambda text: text.n_symbols > 0.2 * text.n_words,
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 12 * text.n_words,
    "duplicate_lines": lambda text: text.n_dup_lines > 0.5 * len(text.lines),
    "stutter": lambda text: sum(map(operator.eq, text.words, text.words[1:]))
    > 0.5 * text.n_words,
    "shouting": lambda text: sum(map(bytes.isupper, text.words)) > 0.6 * text.n_words,
    "few_letters": lambda text: len(
        text.data.translate(None, _NON_LETTER_BYTES).split()
    )
    < 0.4 * text.n_words,
    "bullet_list": lambda text: text.line_share(lambda line: line.startswith(BULLETS))
    > 0.9,
    "teasers": lambda text: text.line_share(lambda line: line.endswith(ELLIPSES)) > 0.3,
    "broken_encoding": lambda text: text.data.count(
        "\N{REPLACEMENT CHARACTER}".encode()
    )
    > 0.1 * text.n_words,
}


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds spent per rule, and document counts per set of failed rules."""

    cost: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]

    def order(self) -> list[str]:
        """Greedily order the rules by rejections per unit cost, counting only documents that pass the earlier rules."""
        ordered: list[str] = []
        while remaining := [name for name in self.cost if name not in ordered]:
            passing = {
                names: count
                for names, count in self.outcomes.items()
                if names.isdisjoint(ordered)
            }
            # A 0.5 pseudocount covers rejections too rare to be sampled, and ranks such rules cheapest first.
            rejections = {
                name: 0.5
                + sum(count for names, count in passing.items() if name in names)
                for name in remaining
            }
            ordered.append(
                max(
                    remaining,
                    key=lambda name: rejections[name] / max(self.cost[name], 1),
                )
            )
        return ordered


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Measure each rule's CPU time and rejections on about `sample_rows` documents sampled from the whole table."""

    def profile_document(data: bytes) -> tuple[list[str], list[int]]:
        failed_rules, costs = [], []
        for name, rule in rules.items():
            text = TextMetrics(data)
            start_ns = time.thread_time_ns()
            if rule(text):
                failed_rules.append(name)
            costs.append(time.thread_time_ns() - start_ns)
        return failed_rules, costs

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    schema = "rejecting array<string>, costs array<bigint>"
    profiled_df = sample_df.select(
        python_column(
            docs.sparkSession, lambda: profile_document, _text_as_utf8(), schema
        ).alias("trial")
    )
    total_costs = array(
        *(F.sum(col("trial.costs")[index]) for index in range(len(rules)))
    )
    outcomes = (
        profiled_df.groupBy("trial.rejecting")
        .agg(F.count("*").alias("docs"), total_costs.alias("costs"))
        .collect()
    )
    return RuleProfile(
        {
            name: sum(outcome.costs[index] for outcome in outcomes)
            for index, name in enumerate(rules)
        },
        {frozenset(outcome.rejecting): outcome.docs for outcome in outcomes},
    )


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Add `kept`, `rejected_by`, and a column for each `TextMetrics` metric named in `measures`.

    Rows are evaluated independently, so duplicates get the same result; a null or empty text fails `too_short`.
    If a document fails several rules, `rejected_by` names the first one evaluated, which depends on profiled timings.
    Rule evaluation requires no shuffle.
    """
    ordered_rules = [(name, rules[name]) for name in profile_rules(docs, rules).order()]

    def evaluate_document(data: bytes) -> tuple:
        text = TextMetrics(data)
        rejected_by = next((name for name, rule in ordered_rules if rule(text)), None)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(text, name) for name in measures),
        )

    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} bigint" for name in measures)]
    )
    return with_fields(
        docs,
        python_column(
            docs.sparkSession, lambda: evaluate_document, _text_as_utf8(), schema
        ),
    )


def fails_base_rules(metrics_df: DataFrame) -> Column:
    """Return whether each row fails a base rule. Expects all `METRICS` as columns of `metrics_df`."""
    return reduce(operator.or_, (rule(metrics_df) for rule in BASE_RULES.values()))


def filter_by_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    return (
        apply_quality_rules(docs.select(struct("*").alias("doc"), "text"), rules)
        .filter("kept")
        .select("doc.*")
    )


def _text_as_utf8() -> Column:
    return text_or_empty().cast("binary")
