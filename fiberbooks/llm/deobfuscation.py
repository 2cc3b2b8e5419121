"""Text deobfuscation using a noisy-channel model.

Filter evasion is modeled as a channel that substitutes look-alike characters, inserts separators or repeats letters.
Each observed character has a few candidate decodings, which form a lattice. Viterbi decoding finds the most likely
path under the channel model and a character language model trained on the corpus.

The first pass decodes spans that match an obfuscation pattern. Any separator could also split a word, and any double
letter could be an insertion, so the second pass scores each of these and decodes the words around the ambiguous ones.
Span detection in both passes is vectorized over a batch of texts.
"""

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiberbooks.llm.corpus import valid_utf8_text
from fiberbooks.llm.tasks import ship_package, slice_batches

# Maps each leetspeak character to the letters it can represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
}
SEPARATORS = " ._*-"
# Channel log probabilities for substituting a character, inserting a separator and repeating a character.
SWAP_SCORE = -1.5
SPACER_SCORE = -0.5
REPEAT_SCORE = -1.0
# Scores for splitting a word (not letter by letter) and doubling a letter. Low, as clean text is full of both forms.
SPLIT_SCORE, DOUBLE_SCORE = -6.0, -5.0

# The vocabulary is 26 unaccented letters plus four character classes, so model size is independent of the corpus.
_SPACE = 0
_OTHER_LETTER = 27
_DIGIT = 28
_SIGN = 29
_CLASSES, _ORDER = 30, 4
_NUM_CONTEXTS = _CLASSES ** (_ORDER - 1)

# Exclamation marks at the end of a word are punctuation.
_SUBSTITUTION_PATTERN = rf"(?:[{re.escape(''.join(CHAR_SUBSTITUTIONS).replace('!', ''))}]|!{{1,3}}(?=[^\W_]))"
_WORD_CHAR_PATTERN = rf"(?:[^\W_]|{_SUBSTITUTION_PATTERN})"
_SEPARATOR_PATTERN = rf"[{re.escape(SEPARATORS)}]++"
_PLAIN_CHAR_PATTERN = rf"[^{re.escape(SEPARATORS + ''.join(CHAR_SUBSTITUTIONS))}]"
# Matches a separator run, a repeated character, a run of unambiguous characters, or a leetspeak character.
_UNIT_PATTERN = re.compile(
    rf"({_SEPARATOR_PATTERN}|(.)\2+|(?:({_PLAIN_CHAR_PATTERN})(?!\3))+|.)", re.DOTALL
)
_IS_SEPARATOR = np.array([chr(code) in SEPARATORS for code in range(128)])
_IS_SUBSTITUTION = np.array(
    [chr(code) in CHAR_SUBSTITUTIONS and chr(code) != "!" for code in range(128)]
)
_OBFUSCATION_PATTERN = re.compile(
    rf"(?<![^\W_])(?:{_WORD_CHAR_PATTERN}(?:{_SEPARATOR_PATTERN}(?:{_WORD_CHAR_PATTERN}|!)(?!{_WORD_CHAR_PATTERN})){{2,}}+"
    rf"|[^\W_]*?(?:{_SUBSTITUTION_PATTERN}|([^\W_])\1\1){_WORD_CHAR_PATTERN}*+)"
)
_SPAN_CACHE_SIZE = 1 << 16
_MAX_CACHED_CHARS = 64

# (decoded text, character classes to score, channel score, final context if known in advance)
_Candidate = tuple[str, list[int], float, int | None]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model and return log probabilities indexed by context and next character.

    Each task accumulates counts in a fixed-size array. The n-gram orders are interpolated with Witten-Bell smoothing,
    so an empty corpus gives a uniform model.
    """
    ship_package(docs.sparkSession.sparkContext)
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        _count_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_CLASSES**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probabilities = np.full(_CLASSES, 1 / _CLASSES)
    for order in range(1, _ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_CLASSES] * order).sum(axis=0)
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_types * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return np.log(probabilities).astype(np.float32).ravel()


class Deobfuscator:
    """Callable that lowercases a batch of texts and restores obfuscated words."""

    def __init__(self, character_model: np.ndarray):
        self._model = character_model
        self._log_probability = memoryview(character_model)
        self._remembered = lru_cache(_SPAN_CACHE_SIZE)(self._decode)

    def __call__(self, texts: Sequence[str]) -> list[str]:
        # Joining the texts is safe because spans and contexts never cross a line break.
        text = "\n".join(texts).lower()
        text = self._restore(text, _find_obfuscated_spans(text), SPACER_SCORE)
        lines = iter(
            self._restore(
                text, _find_ambiguous_spans(text, self._model), SPLIT_SCORE
            ).split("\n")
        )
        return [
            "\n".join(islice(lines, original.count("\n") + 1)) for original in texts
        ]

    def _restore(
        self, text: str, spans: Iterable[tuple[int, int]], gap_score: float
    ) -> str:
        parts, prev_end = [], 0
        for start, end in spans:
            decode = (
                self._remembered if end - start <= _MAX_CACHED_CHARS else self._decode
            )
            parts += text[prev_end:start], decode(text[start:end], gap_score)
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def _decode(self, observed: str, gap_score: float) -> str:
        """Viterbi-decode a span, keeping the best path per context. Spans without letters are returned unchanged."""
        if not any(map(str.isalpha, observed)):
            return observed
        model = self._log_probability
        paths: dict[int, tuple[float, tuple | None]] = {_SPACE: (0.0, None)}
        for candidates in _build_lattice(observed, gap_score):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for context, (score, backpointer) in paths.items():
                for decoded, classes, channel_score, final_context in candidates:
                    state, total = context, score + channel_score
                    for char_class in classes:
                        ngram = state * _CLASSES + char_class
                        total += model[ngram]
                        state = (
                            _SPACE if char_class == _SPACE else ngram % _NUM_CONTEXTS
                        )
                    if final_context is not None:
                        state = final_context
                    if state not in next_paths or total > next_paths[state][0]:
                        next_paths[state] = total, (decoded, backpointer)
            paths = next_paths
        backpointer = paths[
            max(
                paths,
                key=lambda context: paths[context][0]
                + model[context * _CLASSES + _SPACE],
            )
        ][1]
        parts = []
        while backpointer:
            decoded, backpointer = backpointer
            parts.append(decoded)
        return "".join(reversed(parts))


def _find_obfuscated_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each `_OBFUSCATION_PATTERN` match, running the regex only at candidate offsets."""
    codes = _to_code_points(f"\n{text}\n\n\n")
    is_alnum = _build_alnum_table().take(codes)
    is_leet = _IS_SUBSTITUTION.take(codes, mode="clip")
    is_bang = codes == ord("!")
    is_triple = (
        is_alnum[:-3] & (codes[:-3] == codes[1:-2]) & (codes[:-3] == codes[2:-1])
    )
    is_inner_bang = is_bang[:-3] & (
        is_alnum[1:-2] | is_bang[1:-2] & (is_alnum[2:-1] | is_bang[2:-1] & is_alnum[3:])
    )
    # Padding shifts indices by one, so the index of the character before a word is the word's offset in the text.
    boundaries = np.flatnonzero(~is_alnum)
    is_start = (
        ~is_alnum[:-2]
        & (is_alnum | is_leet)[1:-1]
        & _IS_SEPARATOR.take(codes[2:], mode="clip")
    )
    is_start[
        boundaries[
            np.searchsorted(
                boundaries, np.flatnonzero(is_leet[:-3] | is_triple | is_inner_bang)
            )
            - 1
        ]
    ] = True
    prev_end = 0
    for start in np.flatnonzero(is_start).tolist():
        if start >= prev_end and (match := _OBFUSCATION_PATTERN.match(text, start)):
            prev_end = match.end()
            yield start, prev_end


def _find_ambiguous_spans(text: str, model: np.ndarray) -> list[tuple[int, int]]:
    """Return (start, end) for each span that may contain a split word or a doubled letter.

    A gap or letter is ambiguous if removing it improves the model score by more than half the channel penalty, since
    the gain may be larger when combined with nearby edits. For the same reason, spans extend by one word on each side.
    """
    context_size = _ORDER - 1
    codes = _to_code_points(" " * (context_size + 1) + text + " " * context_size)
    classes = _build_char_class_table().take(codes, mode="clip")
    contexts = _encode_contexts(classes)
    classes = classes[context_size:]
    codes = codes[context_size:]
    is_letter = (classes != _SPACE) & (classes <= _OTHER_LETTER)
    starts, ends = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    non_separator_counts = np.cumsum(
        ~_IS_SEPARATOR.take(codes, mode="clip"), dtype=np.int32
    )
    is_joinable = (
        non_separator_counts[starts[1:] - 1] == non_separator_counts[ends[:-1] - 1]
    )
    gaps = np.flatnonzero(is_joinable)
    doubles = np.flatnonzero(is_letter[1:] & (codes[1:] == codes[:-1])) + 1

    edit_starts = np.concatenate([ends[gaps], doubles])
    edit_ends = np.concatenate([starts[gaps + 1], doubles + 1])
    prefix_scores = np.cumsum(model.take(contexts * _CLASSES + classes), dtype=float)
    gains = prefix_scores[edit_starts - 1] - prefix_scores[edit_ends + context_size - 1]
    context = contexts[edit_starts]
    for step in range(context_size):
        char_class = classes[edit_ends + step]
        ngram = context * _CLASSES + char_class
        gains += model.take(ngram)
        context = ngram % _NUM_CONTEXTS * (char_class != _SPACE)
    ambiguous_gaps = gaps[
        gains[: len(gaps)]
        > -SPLIT_SCORE * _gap_weight(starts[gaps + 1] - ends[gaps]) / 2
    ]
    ambiguous_doubles = doubles[gains[len(gaps) :] > -DOUBLE_SCORE / 2]
    if not len(ambiguous_gaps) and not len(ambiguous_doubles):
        return []

    is_ambiguous = np.zeros(len(starts), bool)
    is_ambiguous[
        np.concatenate(
            [
                ambiguous_gaps,
                ambiguous_gaps + 1,
                np.searchsorted(starts, ambiguous_doubles) - 1,
            ]
        )
    ] = True
    is_linked = np.concatenate(
        [[False], is_joinable & (is_ambiguous[:-1] | is_ambiguous[1:]), [False]]
    )
    in_span = is_ambiguous | is_linked[:-1] | is_linked[1:]
    return list(
        zip(
            (starts[in_span & ~is_linked[:-1]] - 1).tolist(),
            (ends[in_span & ~is_linked[1:]] - 1).tolist(),
        )
    )


def _gap_weight(num_separators: int | np.ndarray) -> float | np.ndarray:
    """Return a penalty multiplier that grows with gap length, so sentence boundaries are not mistaken for splits."""
    return 1 + (num_separators - 1) / 4


def _build_lattice(observed: str, gap_score: float) -> Iterator[list[_Candidate]]:
    """Yield the candidates for each unit in order. Channel insertions decode to the empty string."""
    for unit, repeated, _ in _UNIT_PATTERN.findall(observed):
        if repeated:
            yield _generate_candidates(repeated, None)
            yield from [
                _generate_candidates(
                    repeated, DOUBLE_SCORE if len(unit) == 2 else REPEAT_SCORE
                )
            ] * (len(unit) - 1)
        else:
            generate = (
                _generate_candidates
                if len(unit) <= _MAX_CACHED_CHARS
                else _generate_candidates.__wrapped__
            )
            yield generate(
                unit,
                gap_score * _gap_weight(len(unit)) if unit[0] in SEPARATORS else None,
            )


@lru_cache(1 << 15)
def _generate_candidates(unit: str, inserted_score: float | None) -> list[_Candidate]:
    context_size = _ORDER - 1
    if inserted_score is None and len(unit) > context_size:
        # Score only the prefix of an unambiguous run. After it, all paths share a context and score the same.
        final_context = sum(
            _classify_char(character) * _CLASSES**i
            for i, character in enumerate(unit[: -context_size - 1 : -1])
        )
        return [
            (unit, list(map(_classify_char, unit[:context_size])), 0.0, final_context)
        ]
    candidates = [
        (unit, 0.0),
        *((letter, SWAP_SCORE) for letter in CHAR_SUBSTITUTIONS.get(unit, "")),
    ]
    if inserted_score is not None:
        candidates.append(("", inserted_score))
    # Allow normalizing to a single space, or the decoder would tend to drop unusual separators between whole words.
    if unit[0] in SEPARATORS and unit != " ":
        candidates.append((" ", SPLIT_SCORE))
    return [
        (decoded, list(map(_classify_char, decoded)), score, None)
        for decoded, score in candidates
    ]


@lru_cache(1 << 10)
def _classify_char(character: str) -> int:
    if character.isalpha():
        return (
            ascii_lowercase.find(unicodedata.normalize("NFKD", character).lower()[0])
            + 1
            or _OTHER_LETTER
        )
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _SIGN


@cache
def _build_char_class_table() -> np.ndarray:
    return np.array([_classify_char(chr(code)) for code in range(1 << 16)], np.int32)


@cache
def _build_alnum_table() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _encode_contexts(classes: np.ndarray) -> np.ndarray:
    """Return the encoded context of each character preceded by a full context window."""
    # The context resets at whitespace so that words can be decoded independently.
    context = np.zeros(len(classes) - _ORDER + 1, np.int32)
    for shift in range(_ORDER - 1):
        shifted = classes[shift : shift + len(context)]
        context = (context * _CLASSES + shifted) * (shifted != _SPACE)
    return context


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CLASSES**_ORDER, np.int64)
    for batch in slice_batches(batches):
        joined = " " * (_ORDER - 1) + " ".join(batch.column(0).to_pylist()) + " "
        classes = _build_char_class_table().take(_to_code_points(joined), mode="clip")
        counts += np.bincount(
            _encode_contexts(classes) * _CLASSES + classes[_ORDER - 1 :],
            minlength=len(counts),
        )
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})
