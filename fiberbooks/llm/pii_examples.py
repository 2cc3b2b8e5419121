"""Synthetic training data for the PII model, for teams that have no labeled data yet.

Each example is a short phrase containing one random value: either PII or a secret in a common format, or a hard
negative such as an order number, a time or a checksum. No value is taken from a real person or system.
"""

import json
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    inline,
    length,
    lit,
    pmod,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fiberbooks.llm.pii_candidates import is_well_formed

NUM_EXAMPLES = 8000
# Each template placeholder is replaced by a random character from its alphabet, and ** by two valid check digits.
_PLACEHOLDERS = {
    "#": digits,
    "%": "12345",
    "?": ascii_lowercase,
    "^": f"{digits}abcdef",
    "~": digits + ascii_letters,
    "&": digits + ascii_uppercase,
}
_NEUTRAL_PREFIXES = (
    "",
    "see ",
    "it is ",
    "and then ",
    "bitte ",
    "voici ",
    "(",
    "at 12.30 or ",
)
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ISBN ",
    "SKU: ",
    "serial ",
    "part ",
    "ref. ",
    "build ",
    "ticket #",
    "total: ",
)
_PHONE_PREFIXES = (
    "phone: ",
    "call ",
    "Tel. ",
    "mobile ",
    "fax ",
    "teléfono ",
    "call me on ",
)
_SUFFIXES = ("", ".", ", thanks", " today", ")\nNext line", " or later.")
_CARD_TEMPLATES = (
    "4#############**",
    "5### #### #### ##**",
    "4###-####-####-##**",
    "4###.####.####.##**",
    "37## ###### ###**",
)
_UNAMBIGUOUS_PHONE_TEMPLATES = (
    "(###) ###-####",
    "+1 (###) ###-####",
    "+## ### ### ####",
    "(0##) #### ####",
    "+## # ## ## ## ##",
)
_LIKELY_PHONE_TEMPLATES = (
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0#.##.##.##.##",
)
_BARE_NUMBER_TEMPLATES = (
    "##########",
    "#########",
    "0### #######",
    "### ### ###",
    "0##/########",
    "############",
)
_IBAN_TEMPLATES = (
    "DE** #### #### #### #### ##",
    "ES**####################",
    "FR** #### #### #### #### #### ###",
)
_WEBSITE_TEMPLATES = (
    "look at ?????.example",
    "found at www.????.example",
    "available at ????.??????.example",
    "at ?? at ##.##",
)
_JWT_TEMPLATE = "eyJ#" + ".".join(["~" * 18] * 3)
_API_KEY_TEMPLATES = (
    "AKIA#" + "&" * 15,
    "ghp_#" + "~" * 35,
    "sk-#" + "~" * 31,
    "AIza#" + "~" * 34,
    _JWT_TEMPLATE,
)
_RANDOM_STRING_TEMPLATES = (
    "^" * 24,
    "^" * 32,
    "^" * 40,
    "^" * 64,
    "#" + "~" * 17,
    "#" + "~" * 29,
    "#" + "~" * 42 + "=",
)
_PASSWORD_TEMPLATES = ("~~~~~~#~", "??????##", "~~~~#~~~~~~!", "&?????####")
_SECRET_PREFIXES = (
    'token = "',
    "api_key=",
    "API_KEY: ",
    '"secret": "',
    "password: ",
    "PASSWORD='",
    "access_token=",
)
_NON_SECRET_PREFIXES = (
    'name = "',
    "id=",
    "commit ",
    "checksum: ",
    '"etag": "',
    "hash ",
    "file: ",
    "Note: ",
    "request_id=",
)
_IDENTIFIER_TEMPLATES = (
    "????????",
    "//www.?????.example/????",
    "??????-????-20##-?????",
    "????/??????/v#/?????",
    "????_?????_##.txt",
)
# Each spec is (PII kind or None for a hard negative, value templates, prefixes).
_EXAMPLE_SPECS = (
    (
        "email",
        ("????.??@?????.example", "???ü@???é.example", "????? @ ????.example"),
        (*_NEUTRAL_PREFIXES, "mail "),
    ),
    (
        "email",
        (
            "???? [at] ???? [dot] example",
            "???(at)????.example",
            "???? at ???? dot example",
        ),
        (*_NEUTRAL_PREFIXES, "write "),
    ),
    (
        "email",
        (
            "????.??? at ???.example",
            "?.????? at ????.?????.example",
            "???_?? at ??.example",
        ),
        (*_NEUTRAL_PREFIXES, "mail "),
    ),
    (
        "email",
        ("???? at ?????.example", "?????? at ???.example"),
        ("mail ", "write to ", "contact ", "e-mail: "),
    ),
    (
        "ip",
        (
            "%#.1##.%#.#",
            "2001:db8::^^^^",
            "2001:db8:^^^^:^^:^^^^:^^^:^^^^:^^^^",
            "fe80::^^:^^^",
        ),
        (*_NEUTRAL_PREFIXES, "host "),
    ),
    ("card", _CARD_TEMPLATES, (*_NEUTRAL_PREFIXES, "card ", "room 12 ", "555-0100 ")),
    (
        "card",
        tuple(template.replace("*", "#") for template in _CARD_TEMPLATES),
        ("card number ", "Visa ", "tarjeta: "),
    ),
    ("phone", _UNAMBIGUOUS_PHONE_TEMPLATES, (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES)),
    ("phone", _LIKELY_PHONE_TEMPLATES, (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES)),
    ("phone", _BARE_NUMBER_TEMPLATES, _PHONE_PREFIXES),
    ("iban", _IBAN_TEMPLATES, (*_NEUTRAL_PREFIXES, "IBAN ", "account: ")),
    ("ssn", ("%##-%#-%###",), (*_NEUTRAL_PREFIXES, "SSN ")),
    ("ssn", ("%##%#%###", "%## %# %###"), ("SSN: ", "social security no. ")),
    ("secret", _API_KEY_TEMPLATES, (*_NEUTRAL_PREFIXES, *_SECRET_PREFIXES)),
    ("secret", _RANDOM_STRING_TEMPLATES, (*_SECRET_PREFIXES, "Bearer ", "the key is ")),
    ("secret", _PASSWORD_TEMPLATES, _SECRET_PREFIXES),
    (
        None,
        (*_RANDOM_STRING_TEMPLATES, *_PASSWORD_TEMPLATES, *_IDENTIFIER_TEMPLATES),
        (*_NEUTRAL_PREFIXES, *_NON_SECRET_PREFIXES),
    ),
    (
        None,
        ("??????", "?????????", "????_?????", "????.??????"),
        ("the key point: ", "token = ", "sort key: "),
    ),
    (
        None,
        (*_LIKELY_PHONE_TEMPLATES, "###-##-####", "978-#-##-######-#"),
        _NON_PII_PREFIXES,
    ),
    (None, _BARE_NUMBER_TEMPLATES, (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES)),
    (
        None,
        ("################", "#### #### #### ####", "AB##CDEF####GH", "XK## #### ####"),
        (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES),
    ),
    (
        None,
        (
            "##:##:##",
            "^^:^^:^^:^^:^^:^^",
            "20##-##-##",
            "##.###.###",
            "$#########.##",
            "19##-20##",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        (
            "^^a##########f^^^",
            "^^^e#########b",
            "#########c^^^",
            "?=##########",
            "9##.#.##.####",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        (
            "look at ?????.example, not the dot",
            "meet at ##.## on the dot",
            "0.#########",
            "/##########/",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (None, _WEBSITE_TEMPLATES, _NEUTRAL_PREFIXES),
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and `truth`, an array of ground-truth spans with `kind`, `start` and `end`."""

    def random_choice(options: Column, *salt: Column) -> Column:
        return options[
            pmod(xxhash64(lit(seed), "id", *salt), size(options)).cast("int")
        ]

    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = (
            when(char == placeholder, random_choice(split(lit(alphabet), ""), index))
            for placeholder, alphabet in _PLACEHOLDERS.items()
        )
        return coalesce(*replacements, char)

    def fill_check_digits(check_digits: Column) -> Column:
        return replace("draft", lit("**"), format_string("%02d", check_digits))

    specs_json = json.dumps(
        [dict(zip(("kind", "shapes", "leads"), spec)) for spec in _EXAMPLE_SPECS]
    )
    specs = from_json(
        lit(specs_json),
        "array<struct<kind string, shapes array<string>, leads array<string>>>",
    )
    sampled_specs_df = spark.range(0, num_examples, 1, 1).select(
        "id", inline(array(random_choice(specs, lit("recipe"))))
    )
    draft = array_join(
        transform(
            split(random_choice(col("shapes"), lit("shape")), ""), fill_placeholder
        ),
        "",
    )
    drafts_df = sampled_specs_df.withColumns(
        {"draft": draft, "lead": random_choice(col("leads"), lit("lead"))}
    )
    candidate_values = transform(
        sequence(lit(2), when(col("kind") == "card", 19).otherwise(98)),
        fill_check_digits,
    )
    valid_value = get(
        F.filter(candidate_values, lambda value: is_well_formed(col("kind"), value)), 0
    )
    values_df = drafts_df.withColumn(
        "value", when(col("draft").contains("**"), valid_value).otherwise(col("draft"))
    )
    truth_span = struct(
        "kind",
        length("lead").alias("start"),
        (length("lead") + length("value")).alias("end"),
    )
    return values_df.select(
        concat(
            "lead", "value", random_choice(lit(list(_SUFFIXES)), lit("ending"))
        ).alias("text"),
        F.filter(array(truth_span), lambda span: span.kind.isNotNull()).alias("truth"),
    )
