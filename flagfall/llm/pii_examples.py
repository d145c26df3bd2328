"""Synthetic PII examples and hard negatives for training a detector when no annotated text is available."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from flagfall.llm.rows import literal_table

# In a template, {9:4} is four random digits; a, A, x and w mean lowercase, uppercase, hex and alphanumeric.
_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "w": string.ascii_letters + string.digits,
}
_CARDS = [
    "4{9:15}",
    "5{9:3} {9:4} {9:4} {9:4}",
    "4{9:3}-{9:4}-{9:4}-{9:4}",
    "4{9:3}.{9:4}.{9:4}.{9:4}",
    "37{9:13}",
]
_PLAIN_NUMBERS = ["{9:9}", "{9:10}", "{9:11}", "{9:3} {9:3} {9:3}", "{9:3} {9:3} {9:4}"]
_IBANS = [
    "DE00{9:18}",
    "GB00 {A:4} {9:4} {9:4} {9:4} {9:2}",
    "ES00 {9:4} {9:4} {9:4} {9:4} {9:4}",
    "NL00{A:4}{9:10}",
]
_TOKENS = [
    "{x:32}",
    "{x:40}",
    "{x:64}",
    "{w:23}7",
    "{w:39}4",
    "{x:8}-{x:4}-{x:4}-{x:4}-{x:12}",
]
_SHORT_TOKENS = ["{x:11}3", "{x:17}5", "{w:9}2", "{A:1}{a:6}{9:2}!", "{w:14}8"]
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "part ",
    "SKU ",
    "id=",
    "ref ",
    "order #",
]

# Each spec is (PII kind or None for a hard negative, whether check digits are valid, templates, prefixes).
_EXAMPLE_SPECS = [
    (
        "email",
        False,
        ["{a:6} [at] {a:7} [dot] com", "{a:4}.{a:6}(at){a:5}.org", "{a:5} @ {a:8}.net"],
        ["", "contact "],
    ),
    (
        "email",
        False,
        ["{a:6} at {a:7} dot com", "{a:3}{9:2} at {a:5} dot co dot uk"],
        ["", "email: ", "write to "],
    ),
    (
        None,
        False,
        ["look at the dot {a:7}", "{a:5} at {a:3} dot {a:5}", "{9:2} @ {9:2}.{9:2}"],
        [""],
    ),
    (
        "ip",
        False,
        ["2001:db8:{x:4}:{x:4}:{x:3}:{x:4}:{x:2}:{x:4}", "2001:db8:{x:4}::{x:3}"],
        ["", "host ", "IP "],
    ),
    (
        None,
        False,
        [
            "1{9:1}:3{9:1}:4{9:1}",
            "{9:1}:{9:1}:{9:1}",
            "::{x:1}",
            "{x:1}::{x:2}",
            "{9:2}:{9:2}:{9:2}",
        ],
        [""],
    ),
    (
        None,
        False,
        ["{9:2}.{9:1}.3{9:3}.{9:3}", "{9:1}.9{9:2}.{9:3}.{9:3}"],
        ["", "version ", "build "],
    ),
    ("card", True, _CARDS, ["", "card ", "Visa: "]),
    (
        "card",
        False,
        _CARDS,
        ["card number ", "credit card: ", "Visa ", "Karte ", "carte ", "tarjeta "],
    ),
    (
        None,
        False,
        [*_CARDS, "{9:13}", "{9:16}", "{9:19}"],
        ["", "", "", *_NON_PII_PREFIXES],
    ),
    (None, True, ["978{9:10}", "16{9:11}"], ["", "ISBN ", "timestamp "]),
    (
        "phone",
        False,
        ["({9:3}) {9:3}-{9:4}", "{9:3}-{9:3}-{9:4}", "{9:3}.{9:3}.{9:4}"],
        ["", "call ", "Tel: "],
    ),
    (
        "phone",
        False,
        ["0{9:2} {9:4} {9:4}", "06 {9:2} {9:2} {9:2} {9:2}", "0{9:3}/{9:7}"],
        ["", "Telefon ", "tél. "],
    ),
    (
        "phone",
        False,
        ["+1 ({9:3}) {9:3}-{9:4}", "+44 {9:2} {9:4} {9:4}", "+49{9:10}"],
        ["", "phone "],
    ),
    (
        "phone",
        False,
        _PLAIN_NUMBERS,
        ["phone: ", "call me on ", "mobile ", "fax ", "teléfono "],
    ),
    (
        None,
        False,
        _PLAIN_NUMBERS,
        ["", "", "", "$", "total ", "timestamp ", *_NON_PII_PREFIXES],
    ),
    (
        None,
        False,
        ["{9:3}-{9:3}-{9:4}", "1{9:2}-{9:2}-{9:4}", "0{9:2} {9:4} {9:4}"],
        _NON_PII_PREFIXES,
    ),
    (
        None,
        False,
        [
            "19{9:2} 19{9:2} 20{9:2}",
            "20{9:2}-0{9:1}-1{9:1}",
            "{9:2}",
            "{9:4}",
            "{9:8}",
            "+{9:3}",
        ],
        [""],
    ),
    (
        None,
        False,
        [
            "{9:3}.{9:3}.{9:3}",
            "{9:1}.{9:10}",
            "{a:3}{9:10}",
            "{9:3}-{9:3}-{9:4}-{9:4}",
            "{9:5}-{9:4}",
        ],
        [""],
    ),
    (
        None,
        False,
        ["{9:2}", "{9:3}", "{9:4}", "{9:2}-{9:2}"],
        ["card ", "call ", "host ", "account "],
    ),
    ("ssn", False, ["1{9:2}-4{9:1}-{9:3}1", "5{9:2}-1{9:1}-{9:3}7"], ["", "SSN "]),
    (
        "ssn",
        False,
        ["2{9:2}3{9:4}1", "4{9:2} 2{9:1} {9:3}5"],
        ["SSN: ", "social security number "],
    ),
    ("iban", True, _IBANS, ["", "IBAN "]),
    ("iban", False, _IBANS, ["IBAN: ", "account ", "Konto "]),
    (
        None,
        False,
        ["{A:2}{9:14}", "{A:2}{9:2}{A:4}{9:8}", "{A:2}{9:20}"],
        ["", "", *_NON_PII_PREFIXES],
    ),
    (
        "secret",
        False,
        _TOKENS,
        ['token = "', "api_key: ", "password=", "Bearer ", "SECRET_KEY='"],
    ),
    ("secret", False, ["AKIA{A:12}{9:4}", "ghp_{w:35}1", "sk-{w:47}2"], ["", "key "]),
    (
        None,
        False,
        [*_TOKENS, "{a:9}/{a:8}/{9:4}", "{a:12}_{a:9}{9:1}"],
        ["", "", "commit ", "checksum ", "id: "],
    ),
    (
        "secret",
        False,
        _SHORT_TOKENS,
        ["password=", "passwd: ", "secret = '", 'DB_PASSWORD="', "api_key="],
    ),
    (
        None,
        False,
        [*_SHORT_TOKENS, "20{9:2}-0{9:1}-1{9:1}"],
        ["id=", "commit: ", "page=", 'name = "', "updated: "],
    ),
]
_FILLER_WORDS = "the of and we you is was for please see here now new our this that with from und der que les por".split()
_SUFFIXES = [" ", " ", ", ", ". ", "\n", '" ', ") ", "! "]


def generate_synthetic_examples(
    spark: SparkSession, examples_per_spec: int = 100, seed: int = 0
) -> DataFrame:
    """Generate (text, spans) rows, where `spans` lists the (kind, start, end) of all PII in the text."""
    rng, rows = random.Random(seed), []
    for kind, has_checksum, templates, prefixes in _EXAMPLE_SPECS * examples_per_spec:
        value = _fill_template(rng.choice(templates), rng)
        value = _with_check_digits(value) if has_checksum else value
        before, after = (
            " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(0, 5))) for _ in range(2)
        )
        before = f"{before} {rng.choice(prefixes)}".lstrip()
        spans = (
            [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
            if kind
            else []
        )
        rows.append(
            {"text": before + value + rng.choice(_SUFFIXES) + after, "spans": spans}
        )
    return literal_table(
        spark,
        rows,
        "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>",
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        r"\{(.):(\d+)\}",
        lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
        template,
    )


def _with_check_digits(value: str) -> str:
    """Set valid check digits: the third and fourth characters of an IBAN (mod 97), or a number's last digit (Luhn)."""
    if value[0].isalpha():
        number = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(number) % 97:02d}{value[4:]}"
    digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
    return value[:-1] + str(
        -(sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]))
        % 10
    )
