"""PII candidate span extraction and featurization, as Spark SQL expressions over a text column.

The patterns favor recall and may overlap. Well-formed matches of the four base patterns are always accepted.
All patterns run in linear time and constant stack space, even on long runs of digits or letters.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from fiberbooks.llm.corpus import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
CONTEXT_CHARS = 24


@dataclass(frozen=True)
class CandidatePattern:
    """A regex whose leftmost non-overlapping matches are candidates for one kind of PII."""

    kind: str
    pattern: str
    base: bool = False


_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_ANY_LOCAL = r"[\p{L}\p{N}._%+-]"
_ANY_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# Patterns keyed by a prefilter regex. Each group runs only on texts that match its prefilter.
CANDIDATE_PATTERNS = {
    f"(?i){_AT}": (
        # Anchor each match at the start of a run of local-part characters or at the end of the previous match.
        CandidatePattern(
            "email",
            rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            base=True,
        ),
        CandidatePattern(
            "email",
            rf"(?i)(?<!{_ANY_LOCAL}){_ANY_LOCAL}{{1,64}}+{_AT}{_ANY_LABEL}(?:{_DOT}{_ANY_LABEL}){{1,4}}",
        ),
    ),
    "[0-9]": (
        CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
        CandidatePattern(
            "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", base=True),
        CandidatePattern(
            "card",
            r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
        ),
        CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
        CandidatePattern(
            "phone",
            r"(?<!\d)(?:\+\d{1,3} )?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{3,4}[ .-]?\d{3,4}(?!\d)",
        ),
        CandidatePattern("phone", r"(?<!\d)0\d([ .])\d\d(?:\1\d\d){3}(?!\d)"),
        CandidatePattern(
            "iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        CandidatePattern("ssn", r"(?<!\d)\d{3}([ -]?)\d\d\1\d{4}(?!\d)"),
        # Any long token that contains a digit.
        CandidatePattern(
            "secret",
            r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w-]{8,}+){0,2}={0,2}",
        ),
    ),
    # The value in an assignment or key-value pair.
    "[:=]": (
        CandidatePattern(
            "secret", r"""(?<=[:=] ?["']?)[^\s"',;()]{5,200}[^\s"',;().]"""
        ),
    ),
}
# Keywords before a span that indicate its PII kind. The negative keywords indicate a non-PII value.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|ipv6|address|host|client",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|t[eé]l|telephone|call|mobile|cell|fax|telefon|teléfono|téléphone",
    "iban": "iban|account|bank|compte|konto|cuenta",
    "ssn": "ssn|social security",
    "secret": r"\w*(?:token|key|secret|passw(?:or[dt]|d)|pwd|contraseña)\w*|bearer",
}
NEGATIVE_CONTEXT_KEYWORDS = "order|invoice|isbn|sku|serial|part|ref|version|build|ticket|total|tracking|model|commit|hash|checksum"
# Prefixes of common API keys and of JSON Web Tokens.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|[rs]k[_-]|xox[abps]-|eyJ"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text, with `kind`, `start` and `end` (in code points), `base` and `features`."""
    match_groups = [
        when(
            text.rlike(prefilter),
            flatten(
                array_compact(array(*(_find_matches(text, spec) for spec in specs)))
            ),
        )
        for prefilter, specs in CANDIDATE_PATTERNS.items()
    ]
    return transform(
        flatten(array_compact(array(*match_groups))),
        lambda match: _featurize_match(match),
    )


def is_well_formed(kind: Column, value: Column) -> Column:
    """Return whether a value passes validation for its kind, such as range, digit count and checksum checks."""
    digits = regexp_replace(value, "[^0-9]", "")
    is_ipv4 = forall(split(value, r"\."), lambda octet: octet.rlike(rf"\A{_OCTET}\z"))
    return (
        when(
            kind == "ip",
            is_ipv4 | value.contains("::") | (regexp_count(value, lit(":")) == 7),
        )
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == "iban", _passes_mod_97(replace(value, lit(" "))))
        .when(kind == "ssn", ~digits.rlike(r"\A(?:000|666|9|...00|.....0000)"))
        .when(kind == "secret", value.rlike(rf"\A(?:{_KEY_PREFIXES})"))
        .otherwise(True)
    )


def _find_matches(text: Column, spec: CandidatePattern) -> Column:
    """Return a pattern's matches, or null if none. End offsets and context are derived from the gaps between them."""

    def build_matches(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, index: struct(
                lit(spec.kind).alias("kind"),
                lit(spec.base).alias("trusted"),
                values[index].alias("value"),
                end.alias("end"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_null(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, spec.pattern), lambda gaps: build_matches(values, gaps)),
        )

    return let(regexp_extract_all(text, lit(spec.pattern), 0), build_matches_or_null)


def _featurize_match(match: Column) -> Column:
    kind = match.kind
    value = match.value
    left_context = match.before
    has_context_keyword = coalesce(
        *(
            when(kind == name, left_context.rlike(rf"(?iU)\b(?:{keywords})\b"))
            for name, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    count_features = [
        regexp_count(value, lit(pattern))
        for pattern in (r"\d", r"[ ./:-]", r"[+(\[@]", r"(?i)\bdot\b")
    ]
    # A separator in the local part distinguishes "jane.doe at example.com" from "found at www.example.com".
    count_features.append(
        regexp_count(value, lit(rf"(?i)\A[\p{{L}}\p{{N}}-]++[._+]{_ANY_LOCAL}++{_AT}"))
    )
    # Random strings switch between digits, uppercase and lowercase far more often than words do.
    count_features.append(
        regexp_count(value, lit(r"\d(?=[A-Za-z])|[a-z](?=[A-Z\d])|[A-Z](?=\d)"))
    )
    context_features = [
        left_context.endswith('"') | left_context.endswith("'"),
        has_context_keyword,
        left_context.rlike(rf"(?iU)\b(?:{NEGATIVE_CONTEXT_KEYWORDS})\b"),
        left_context.rlike(r"(?:[\p{L}\p{N}_=/$€#-]|\d[.,])\z")
        | match.after.rlike(r"\A(?:[\p{L}\p{N}_/-]|[.,]\d)"),
    ]

    def build_candidate(well_formed: Column) -> Column:
        features = [
            *(kind == name for name in KINDS),
            match.trusted,
            well_formed,
            length(value),
            *count_features,
            *context_features,
        ]
        return struct(
            kind.alias("kind"),
            (match.end - length(value)).alias("start"),
            match.end.alias("end"),
            (match.trusted & well_formed).alias("base"),
            array(*(feature.cast("double") for feature in features)).alias("features"),
        )

    return let(is_well_formed(kind, value), build_candidate)


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), to_luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = split(concat(substr(iban, lit(5)), left(iban, lit(4))), "")
    return (
        aggregate(
            transform(rotated, lambda char: conv(char, 36, 10).cast("int")),
            lit(0),
            update_remainder,
        )
        == 1
    )
