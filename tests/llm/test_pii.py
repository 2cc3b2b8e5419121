"""Tests for PII detection: base spans match a regex reference, and the model detects the remaining PII.

All addresses, numbers, keys and passwords in this file are synthetic.
"""

import hashlib
import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, size

from fiberbooks.llm import queries
from fiberbooks.llm.pii import (
    DEPTH,
    SpanModel,
    default_span_model,
    detect_pii,
    redact,
    extract_trees,
)
from fiberbooks.llm.pii_examples import generate_synthetic_examples
from fiberbooks.sources.scratch import materialize
from tests.builders import to_multiset, make_df, to_dict, get_physical_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    prose,
    uses_python_udf,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_base_spans_match_regex_reference(model):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        "_",
        "+",
        "+1",
        " ",
        "-",
        ".",
        "0",
        "256",
        "1.2.3",
        ".0255",
        "4111111111111111",
    ]
    fragments += [
        "4111 1111",
        " (555) 010-9999",
        "😀",
        "é",
        "\n",
        "99999999999999999999",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    result = detect_pii(numbered(texts), model)
    actual = {
        doc_id: [span[:3] for span in spans if span.base]
        for doc_id, spans in to_dict(result, "doc_id", "spans").items()
    }
    assert actual == dict(enumerate(map(base_spans, texts)))


def test_long_runs_and_many_spans_avoid_quadratic_runtime(model):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "x@" + "y." * 100_000 + "z",
        "é 192.0.2.1, " * 5000,
    ]
    redacted = to_dict(redact(detect_pii(numbered(texts), model)), "doc_id", "text")
    assert redacted == dict(enumerate([*texts[:3], "<email>", "é <ip>, " * 5000]))


def test_redaction_depends_on_format_and_context(model):
    expected = {
        "Please call 2025550143 tomorrow": "Please call <phone> tomorrow",
        "😀 Ring (202) 555-0143 or jo [at] mail [dot] example.": "😀 Ring <phone> or <email>.",
        "+1 (202) 555-0143 4111111111111111 end": "<phone> <card> end",
        "Pay to GB82 WEST 1234 5698 7654 32 from 2001:db8::7": "Pay to <iban> from <ip>",
        "SSN 123-45-6789, jo@mail.example, 192.0.2.1": "SSN <ssn>, <email>, <ip>",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "At 12:30:45 on 2024-01-28, version 2.0.",
        "hash 9f0123456789ab",
    ]
    expected |= {
        text: text
        for text in (
            *non_pii_texts,
            "About 123456789 people",
            prose(0),
            *EDGE_CASE_TEXTS,
        )
    }
    result = redact(detect_pii(materialize(numbered(expected)), model))
    assert to_dict(result, "doc_id", "text") == dict(enumerate(expected.values()))
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)


def test_detects_emails_with_spelled_out_at_without_other_cues(model):
    expected = {
        "jane.doe at example.com": "<email>",
        "Ask JANE.DOE AT EXAMPLE.COM today": "Ask <email> today",
        "Write to jane at mail.example.": "Write to <email>.",
    }
    expected |= {
        text: text
        for text in (
            "Have a look at example.com",
            "Hosted at www.example.com",
            "Lunch at 12.30",
        )
    }
    result = redact(detect_pii(materialize(numbered(expected)), model))
    assert to_dict(result, "doc_id", "text") == dict(enumerate(expected.values()))


def test_precision_and_recall_on_unseen_examples(spark, model):
    rows = detect_pii(
        materialize(generate_synthetic_examples(spark, 1500, seed=1)), model
    ).collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[column]}
        for column in ("truth", "spans")
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_sql_tree_scores_match_mllib_probabilities(spark):
    rng = random.Random(0)
    points = [[rng.random(), float(rng.randrange(4)), rng.random()] for _ in range(400)]
    df = make_df(
        "values array<double>, label int",
        *((point, int(point[0] * point[1] > point[2])) for point in points),
    )
    train_df = df.withColumn("features", array_to_vector("values")).coalesce(1)
    gbt_model = GBTClassifier(maxIter=4, maxDepth=DEPTH, seed=0).fit(train_df)
    score_columns = (
        SpanModel(extract_trees(gbt_model), {}).score(col("values")),
        vector_to_array("probability")[1],
    )
    sql_scores, mllib_scores = zip(
        *gbt_model.transform(train_df).select(*score_columns).collect()
    )
    assert sql_scores == pytest.approx(mllib_scores)


def test_precision_and_recall_on_unseen_formats_injected_into_corpus(
    spark, data_root, model
):
    rng = random.Random(0)

    def generate_value(template: str) -> str:
        alphabets = {"9": digits, "x": ascii_letters + digits, "h": "0123456789abcdef"}
        return "".join(rng.choice(alphabets.get(char, char)) for char in template)

    formats = [
        ("secret", "export DB_PASSWORD=", "x9xxxxxxxxxxxx", ""),
        ("secret", "client_secret: '", "x9" + "x" * 25, "'"),
        ("secret", "Authorization: Bearer ", "x9" + "x" * 48, ""),
        ("secret", "use ", "glpat-9" + "x" * 19, ""),
        ("phone", "Cell: ", "999 999 9999", ""),
        ("phone", "Telefon ", "0999/9999999", ""),
        ("ssn", "Social Security ", "499-19-9991", ""),
        ("ip", "client ", "2001:db8:h::h:hhhh", ""),
        ("email", "courriel ", "ana(at)poste(dot)invalid", ""),
        (None, "tracking ", "9999999999", ""),
        (None, "revision ", "9" + "h" * 39, ""),
        (None, "colour: ", "#hhhhhh", ""),
        (None, "see https:", "//docs.invalid/v9/guide-to-setup", ""),
        (None, "population ", "999.999.999", ""),
    ]
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter(
        "not text rlike '[0-9@:=]'"
    )
    texts, expected = [], set()
    for doc_id, (text,) in enumerate(
        documents.orderBy("doc_id").select("text").collect()
    ):
        (kind, prefix, template, suffix), offset = (
            formats[doc_id % len(formats)],
            text.rfind(" ", 0, len(text) // 2) + 1,
        )
        texts.append(
            f"{text[:offset]}{prefix}{generate_value(template)}{suffix} {text[offset:]}"
        )
        expected |= (
            {(doc_id, kind, offset + len(prefix), offset + len(prefix + template))}
            if kind
            else set()
        )
    spans_by_doc = to_dict(
        detect_pii(materialize(numbered(texts)), model), "doc_id", "spans"
    )
    predicted = {
        (doc_id, *span[:3]) for doc_id, spans in spans_by_doc.items() for span in spans
    }
    print(
        f"planted {len(expected)}, found {len(predicted)}, right {len(expected & predicted)}"
    )
    assert len(expected & predicted) >= 0.9 * max(
        len(expected), len(predicted)
    ), to_multiset(
        formats[doc_id % len(formats)] for doc_id, *_ in expected ^ predicted
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(model):
    docs = make_df(
        f"{DOCS_SCHEMA}, spans int, kind int, value int",
        *[(None, "a@b.example", 1, 2, 3)] * 2,
    )
    result = redact(detect_pii(docs, model)).withColumn("spans", size("spans"))
    assert to_multiset(result) == {(None, "<email>", 1, 2, 3): 2}
    assert detect_pii(numbered([]), model).collect() == []


def test_query_hashes_base_spans_and_does_not_flag_clean_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = to_dict(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    rows = queries.pii_spans(spark, str(data_dir)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_base = [
            ":".join(map(str, span)) for span in base_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_base).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span.startswith(kind) for span in expected_base)
            for kind in REFERENCE_DETECTORS
        ]
        token_matches = re.finditer(r'(?i)token = "(\w{40})"', texts[row.doc_id])
        expected_spans = {
            *expected_base,
            *(f"secret:{match.start(1)}:{match.end(1)}" for match in token_matches),
        }
        assert expected_spans <= set(row.spans.split(","))
        assert expected_spans or re.search(r"\d", texts[row.doc_id]) or not row.spans
    assert any("secret" in row.spans for row in rows)
