"""Generate candidate PII spans and extract their format and context features.

Every pattern runs in linear time and without recursion, even on arbitrarily long runs of digits or letters.
"""

import operator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.llm.expressions import let, prefix_scan, utf32_slice

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class _CandidateGenerator:
    """A rule whose candidates are the leftmost, non-overlapping matches of `pattern`.

    `validates` is a SQL predicate over the candidate `c`. Valid matches of a `base` generator are always accepted.
    `needs` is a cheaper prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    needs: str
    pattern: str
    validates: str
    base: bool = False


_LUHN = """aggregate(sequence(1, length(c.digits)), 0, (total, i) -> total + int(if(
    i % 2 = 0, translate(substr(c.digits, -i, 1), '0123456789', '0246813579'), substr(c.digits, -i, 1)
))) % 10 = 0"""
_MOD_97 = """aggregate(
    regexp_extract_all(substr(c.value, 5) || left(c.value, 4), '[A-Z0-9]', 0), 0,
    (rest, symbol) -> (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97
) = 1"""
_OCTET = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_DOMAIN_LABEL = "[a-z0-9-]{2,63}+"

_GENERATORS = (
    # Anchor to the start of a character run or the end of the previous match to avoid retrying at every character.
    _CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        base=True,
    ),
    _CandidateGenerator(
        "email",
        r"(?i)[ \[(](?:@ |at[\])]|dot[ \])])",
        rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}+(?: ?[\[(]at[\])] ?| @ | at (?={_DOMAIN_LABEL}{_OBFUSCATED_DOT}))"
        rf"{_DOMAIN_LABEL}(?:(?:{_OBFUSCATED_DOT}|\.){_DOMAIN_LABEL}){{1,4}}",
        r"c.value RLIKE r'(?i)\W(com|org|net|edu|gov|info|io|uk|de|fr|es|nl|eu|ca|au)$'",
    ),
    _CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}+:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        "regexp_count(c.value, '::') = 1 OR regexp_count(c.value, ':') = 7",
    ),
    _CandidateGenerator(
        "ip",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        f"c.value RLIKE '^{_OCTET}(?:[.]{_OCTET}){{3}}$'",
        base=True,
    ),
    _CandidateGenerator(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        f"if(length(c.digits) BETWEEN 14 AND 19, {_LUHN}, false)",
        base=True,
    ),
    _CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(c.digits) BETWEEN 10 AND 15",
        base=True,
    ),
    _CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
        _LUHN,
    ),
    _CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?"
        r"(?:0?[1-9](?:[ .][0-9]{2}){4}|(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
        "length(c.digits) BETWEEN 9 AND 13",
    ),
    _CandidateGenerator(
        "ssn",
        "[0-9]",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        "c.digits NOT RLIKE '^(000|666|9|...00|.....0000)'",
    ),
    _CandidateGenerator(
        "iban",
        "[0-9]",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _MOD_97,
    ),
    _CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{20,}+",
        "c.value RLIKE '^(AKIA|gh[pousr]_|sk[-_]|xox[abp]-)'",
    ),
    # Also match shorter secrets on the right-hand side of an assignment.
    _CandidateGenerator(
        "secret",
        "[=:]",
        r"""(?<=[=:] ?["']?)(?=[A-Za-z_+!-]*+[0-9])[\w+!-]{8,19}+(?![\w+/-])""",
        "false",
    ),
)

# Context keywords for each PII kind, followed by negative keywords that indicate non-PII numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|tél|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer",
}
_NEGATIVE_KEYWORDS = "order|invoice|tracking|serial|part|sku|isbn|version|build|commit|checksum|sha|id|ref|total|timestamp"
_ASSIGNMENT_PATTERN = r"\W[\p{L}_]++ ?= ?[\x22\x27]?\z"


def _preceded_by_keyword(keywords: str, conflicting_keywords: str) -> str:
    """Return a SQL predicate that checks whether one of `keywords` precedes the candidate.

    A keyword still applies across an intervening number, unless that number is followed by one of
    `conflicting_keywords` or by an assignment to another name.
    """
    keyword_regex, conflict_regex = (
        rf"(?<!\p{{L}})({terms})(?!\p{{L}})"
        for terms in (keywords, conflicting_keywords)
    )
    return rf"lower(c.before) RLIKE r'(?s){keyword_regex}(?![^0-9]*+[0-9].*({conflict_regex}|{_ASSIGNMENT_PATTERN}))'"


# Each feature is a SQL expression over the candidate `c`.
FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_KINDS},
    "is_strict": "c.is_strict",
    "is_valid": "c.is_valid",
    "n_chars": "length(c.value)",
    "n_digits": "length(c.digits)",
    "n_groups": "regexp_count(c.value, '[A-Za-z0-9]++')",
    "first_group": "length(regexp_substr(c.value, '[A-Za-z0-9]++'))",
    "last_group": "length(regexp_substr(reverse(c.value), '[A-Za-z0-9]++'))",
    "n_dots": "regexp_count(c.value, '[.]')",
    "n_dashes": "regexp_count(c.value, '-')",
    "has_brackets": r"c.value RLIKE r'[(\[]'",
    "starts_with_plus": "startswith(c.value, '+')",
    "starts_with_zero": "startswith(c.digits, '0')",
    "has_cue": " OR ".join(
        f"c.kind = '{kind}' AND {_preceded_by_keyword(keywords, _NEGATIVE_KEYWORDS)}"
        for kind, keywords in _CONTEXT_KEYWORDS.items()
    ),
    "has_counter_cue": " OR ".join(
        f"c.kind = '{kind}' AND {_preceded_by_keyword(_NEGATIVE_KEYWORDS, keywords)}"
        for kind, keywords in _CONTEXT_KEYWORDS.items()
    ),
    # Treat an adjacent match as a separate list item, not a continuation of the same value.
    "continues_left": r"right(c.before, c.gap_before) RLIKE r'([\w/#]|[0-9][.,-])\z'",
    "continues_right": r"left(c.after, c.gap_after) RLIKE r'^([\w/]|[.,:-][0-9])'",
    "is_amount": r"c.before RLIKE r'[$€£] ?\z' OR lower(c.after) RLIKE r'^ ?(usd|eur|dollars|bytes|km|kg|ms)\b'",
}


def find_candidates(text: Column) -> Column:
    """Return an array of all candidate spans in the text. Candidates may overlap.

    Each has its `kind`, its `start` and `end` in code points, its `value` and `digits`, the context `before` and
    `after` it, the distances to adjacent matches of the same generator (`gap_before`, `gap_after`), and whether a base
    generator produced it (`is_strict`). `is_valid` is computed later, by `featurize_candidates`.
    """
    match_arrays = [
        F.when(
            text.rlike(prefilter),
            F.concat(*(_find_matches(text, generator) for generator in generators)),
        )
        for prefilter, generators in groupby(
            _GENERATORS, lambda generator: generator.needs
        )
    ]
    return F.flatten(F.array_compact(F.array(*match_arrays)))


def featurize_candidates(candidates_col: str) -> Column:
    """Convert a column from `find_candidates` to an array of (kind, start, end, is_base, features)."""
    validation_cases = " ".join(
        f"WHEN {i} THEN {generator.validates}"
        for i, generator in enumerate(_GENERATORS)
    )
    fields = "c.kind, c.start, c.end, c.value, c.digits, c.before, c.after, c.gap_before, c.gap_after, c.is_strict"
    validated_sql = f"transform({candidates_col}, c -> struct({fields}, CASE c.generator {validation_cases} END AS is_valid))"
    features_sql = ", ".join(
        f"double({sql}) AS {name}" for name, sql in FEATURES.items()
    )
    output_fields = f"c.kind, c.start, c.end, c.is_strict AND c.is_valid AS is_base, struct({features_sql}) AS features"
    return F.expr(f"transform({validated_sql}, c -> struct({output_fields}))")


def _find_matches(text: Column, generator: _CandidateGenerator) -> Column:
    """Return one generator's candidates. Spark does not expose match offsets, so they come from match and gap lengths."""

    def build_candidate(
        value: Column, gaps: Column, encoded: Column, end: Column, i: Column
    ) -> Column:
        start = end - F.length(value)
        return F.struct(
            F.lit(_GENERATORS.index(generator)).alias("generator"),
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.base).alias("is_strict"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.regexp_replace(value, "[^0-9]++", "").alias("digits"),
            utf32_slice(
                encoded, F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start
            ).alias("before"),
            utf32_slice(encoded, end, end + _CONTEXT_CHARS).alias("after"),
            F.length(gaps[i]).alias("gap_before"),
            F.length(gaps[i + 1]).alias("gap_after"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )
        return let(
            F.when(F.size(matches) > 0, F.encode(text, "UTF-32")),
            lambda encoded: F.transform(
                ends, lambda end, i: build_candidate(matches[i], gaps, encoded, end, i)
            ),
        )

    def split_and_locate(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, generator.pattern)),
            lambda gaps: locate_matches(matches, gaps),
        )

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), split_and_locate
    )
