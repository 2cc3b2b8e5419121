"""Edge case tests for column expressions. The malformed payloads are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit

from fiberbooks.functions import billing, dates, payloads, ports, text
from fiberbooks.sources.tables import CONTRACTS, LEDGER
from tests.builders import make_df


def assert_expression_results(
    expression: Column, cases: dict, value_type: str = "string"
) -> None:
    df = make_df(f"value {value_type}", *((value,) for value in cases))
    assert dict(df.select("value", expression).collect()) == cases


def assert_json_results(extractor, cases: dict) -> None:
    df = make_df(
        "value string, payload string",
        *((value, f'{{"field": {value}}}') for value in cases),
    )
    parsed = payloads.with_json_object(df, "record", "payload", ["field"])
    assert dict(parsed.select("value", extractor("record.field")).collect()) == cases


def test_digits_as_number_accepts_only_ascii_digits():
    rejected = ["", " 12", "12\n", "-3", "+3", "1.0", "A1", "١٢", "9" * 19, None]
    assert_expression_results(
        text.digits_as_number("value"),
        {"007": 7, "0" * 30 + "8": 8, **dict.fromkeys(rejected)},
    )


def test_upper_stripped_trims_outer_whitespace_and_preserves_inner_spaces():
    assert_expression_results(
        text.upper_stripped("value"),
        {" a  b\t\r\n": "A  B", " ñ": "Ñ", " \t": "", None: None},
    )


def test_port_tenant_is_null_for_null_seal():
    assert_expression_results(
        ports.port_tenant("value"),
        {"x-bwa-1": "bwa", "BWA": "bwa", "WN-1": "main", "": "main", None: None},
    )


def test_port_in_use_ignores_case_but_not_whitespace():
    assert_expression_results(
        ports.port_in_use("value"),
        {"Ocupado": True, "reservado": True, "Ocupado ": False, "Libre": False},
    )


def test_nap_labels_removes_only_spaces_empty_items_and_duplicates():
    cases = {
        "A 1, B.2,,A1,.": ["A1", "B.2", "."],
        "a\t,A": ["a\t", "A"],
        " , ": [],
        None: None,
    }
    assert_expression_results(ports.nap_labels("value"), cases)


def test_closing_day_is_first_28th_on_or_after_date():
    cases = {
        date(2023, 2, 28): date(2023, 2, 28),
        date(2024, 2, 29): date(2024, 3, 28),
        None: None,
    }
    assert_expression_results(
        dates.closing_day("value"),
        {**cases, date(1999, 12, 29): date(2000, 1, 28)},
        "date",
    )


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert dates.shift_months(date(2024, 1, 28), -13) == date(2022, 12, 28)


def test_credit_notes_and_payments_reduce_balance():
    entry_types = [
        ("bill", 1),
        ("bill", None),
        *(("bill", type_id) for type_id in (4, 8, 11, 15, 17)),
        ("payment", 4),
    ]
    ledger = make_df(
        LEDGER,
        *(
            {"kind": kind, "bill_type_id": type_id, "amount": Decimal(1)}
            for kind, type_id in entry_types
        ),
    )
    rows = ledger.select(billing.effect(), billing.signed_amount()).collect()
    assert list(map(tuple, rows)) == [(1, 1), (1, 1), *[(-1, -1)] * 5, (-1, 1)]


def test_to_dollars_rounds_half_away_from_zero():
    cases = {
        Decimal("0.04"): Decimal("0.01"),
        Decimal("-0.04"): Decimal("-0.01"),
        Decimal("0.03"): 0,
        None: None,
    }
    cases[Decimal("999999999999.96")] = Decimal("125000000000.00")
    cases[Decimal("-8000000000000000.04")] = Decimal("-1000000000000000.01")
    assert_expression_results(
        billing.to_dollars("value", lit(Decimal(8))), cases, billing.MONEY
    )


def test_terminated_contract_uses_latest_service_line_end_date():
    to_date = date(2025, 1, 1)
    line_ends = [date(2023, 5, 1), None, date(2023, 2, 1)]
    cases = [
        ("Follow-up", line_ends),
        ("low-process", []),
        ("active", line_ends),
        (None, line_ends),
    ]
    contracts = make_df(
        CONTRACTS,
        *(
            {"status": status, "to_date": to_date, "detail_to_dates": ends}
            for status, ends in cases
        ),
    )
    assert [end for (end,) in contracts.select(billing.contract_end()).collect()] == [
        line_ends[0],
        None,
        to_date,
        to_date,
    ]


def test_payload_must_be_exactly_one_json_object():
    valid = [
        "{}",
        ' {"field": 1}\n',
        '{"other": {"a": 1, "a": 2}}',
        '{"field": 1, "field": 2}',
    ]
    trailing_data = ['{"field": 1} x', "{}{}", "{},{}", "{}]", "{}]}", '{}],"seal":0}']
    malformed = [
        '{"field": 1',
        "{'field': 1}",
        '{"other": NaN}',
        '{"other": 01}',
        '{"field": 1,}',
        '{"other": "a\tb"}',
    ]
    non_objects = ["[]", '[{"field": 1}]', "5", "null", '"text"', "", None]
    df = make_df(
        "payload string",
        *((payload,) for payload in valid + trailing_data + malformed + non_objects),
    )
    parsed = payloads.with_json_object(df, "record", "payload", ["field"])
    assert [
        row.payload
        for row in parsed.filter(isnotnull("record")).select("payload").collect()
    ] == valid


def test_json_parsing_accepts_duplicate_keys_long_numbers_and_deep_nesting():
    edge_values = [
        '{"a": 1, "a": 2}',
        "7" * 1200,
        "[" * 1100 + "]" * 1100,
        "[" * 2400 + "]" * 2400,
    ]
    cases = [
        template % edge_value
        for edge_value in edge_values
        for template in ("[9, %s]", '[9], "other": %s')
    ]
    assert_json_results(
        lambda value: payloads.json_integer(payloads.json_element(value, 0)),
        dict.fromkeys(cases, 9),
    )


def test_json_values_are_never_coerced():
    assert_json_results(
        payloads.json_is_false,
        {"false": True, '"false"': False, "0": False, "null": False, "true": False},
    )
    assert_json_results(
        payloads.json_string,
        {'"a\\u00f1\\t"': "añ\t", "5": None, "false": None, '["a"]': None},
    )
    assert_json_results(
        payloads.json_integer,
        {
            "-7": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "7.0": None,
            '"7"': None,
        },
    )


def test_json_number_rounds_to_scale_and_returns_null_on_overflow():
    cases = {
        "1.00005": Decimal("1.0001"),
        "2": 2,
        "1e2": 100,
        "1e14": None,
        '"1.5"': None,
        "true": None,
    }
    assert_json_results(lambda value: payloads.json_number(value, billing.RATE), cases)


def test_json_dates_must_be_valid_and_zero_padded():
    rejected = [
        '"2023-02-29"',
        '"2024-2-9"',
        '"2024-02-29T00:00"',
        '"0000-01-01"',
        "20240229",
    ]
    assert_json_results(
        payloads.json_date,
        {'"2024-02-29"': date(2024, 2, 29), **dict.fromkeys(rejected)},
    )
