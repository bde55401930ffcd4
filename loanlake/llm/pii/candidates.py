"""Candidate PII span generation and feature extraction.

All patterns and downstream processing run in linear time, regardless of the number of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    coalesce,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from loanlake.functions.expressions import let

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

# Formats that count as PII in any context, provided they pass validation for their kind. The email
# pattern is only tried at the start of a run of local-part characters or after the previous match.
_HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# High-recall, low-precision patterns; their matches may overlap.
_CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[(\[]at[)\]] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[\w-]{1,63}+){1,4}+",
    ),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"),
    ("card", r"\d(?<!\w\d)(?:\d{12,18}|\d{3}([ ./-])\d{4,6}(?:\1\d{3,5}){1,2})(?!\w)"),
    (
        "phone",
        r"(?=[\d(+])(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    ),
    ("phone", r"\d(?<!\w\d)(?:[ ./-]?\d){6,13}+(?!\w)"),
    ("national_id", r"\d(?<!\w\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\w)"),
    ("iban", r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"),
    ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{8,}+"),
)

# Context keywords that indicate each PII kind, and those that indicate non-PII numbers and codes.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "ipv6", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "api_key",
        "key",
        "bearer",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "commit",
        "checksum",
        "serial",
        "part",
    ),
    *("tracking", "ticket", "total", "price", "date", "timestamp", "model", "page"),
)

_CONTEXT_CHARS = 32
_CHAR_COUNT_PATTERNS = (
    r"\d",
    "[A-Z]",
    "[a-z]",
    "[g-zG-Z]",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    r"[(\[]",
    r"\+",
)
_SHAPE_PATTERNS = (
    r"^\d{3}\D\d\d\D\d{4}$",
    r"\d{3}\D{1,2}\d{3}\D\d{4}$",
    r"^(19|20)\d\d\D|\D(19|20)\d\d$",
    r"^0",
    r"\bdot\W+(com|org|net|edu|gov|io|de|fr|es|uk)$",
    # Documented prefixes of common access keys.
    r"^(AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)",
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``, in log2(size) passes over the array."""

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            passes, transform(array, lambda value: value.cast("int")), apply_pass
        )

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: coalesce(combine(value, get(acc, i - stride)), value)
        )

    return let(values, scan)


def find_high_confidence_spans(text: Column, has_digit: Column) -> Column:
    """Return each high-confidence pattern's leftmost, non-overlapping matches that are valid."""
    validators = {
        "email": lambda value: lit(True),
        "ip": lambda value: forall(
            split(value, r"\."), lambda n: n.try_cast("int") <= 255
        ),
        "card": passes_luhn,
        "phone": lambda value: length(_extract_digits(value)).between(9, 15),
    }
    prefilters = {"email": text.contains("@"), "phone": has_digit & text.contains("+")}

    def find_valid_matches(kind: str) -> Column:
        matches = when(
            prefilters.get(kind, has_digit),
            _find_matches(text, kind, _HIGH_CONFIDENCE_PATTERNS[kind]),
        )
        return F.filter(matches, lambda span: validators[kind](span.value))

    return _concat_non_null_arrays(
        [find_valid_matches(kind) for kind in _HIGH_CONFIDENCE_PATTERNS]
    )


def find_candidate_spans(text: Column, has_digit: Column) -> Column:
    """Return the matches of all candidate patterns."""
    has_obfuscated_email = text.rlike(r"[ (\[](at[)\]]|dot[ )\]])")
    return _concat_non_null_arrays(
        [
            when(
                has_obfuscated_email if kind == "email" else has_digit,
                _find_matches(text, kind, pattern),
            )
            for kind, pattern in _CANDIDATE_PATTERNS
        ]
    )


def features(span: Column) -> Column:
    """Build a feature vector of small integers from a span's kind, format and context."""
    value = span.value

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return span.before.rlike(
            rf"(?iu)(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})\W*(\w+\W+)?\z"
        )

    feature_cols = [
        *(span.kind == kind_index for kind_index in range(len(PII_KINDS))),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        passes_luhn(value),
        get(
            F.array(*(is_preceded_by(PII_KEYWORDS[kind]) for kind in PII_KINDS)),
            span.kind,
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        span.before.rlike(r"""[=:]\s*["']?\z"""),
        span.before.rlike(r"[\w)][./:,-]\z|[$€£#] ?\z|[\d)] \z"),
        span.after.rlike(r"^[./:,-]\w|^ ?[%€]|^ \d"),
    ]
    return F.array(*(least(feature.cast("int"), lit(63)) for feature in feature_cols))


def luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, value: acc + value)


def passes_luhn(value: Column) -> Column:
    """Check that ``value`` has 13 to 19 digits and a valid Luhn check digit."""
    digits = _extract_digits(value)
    return when(length(digits).between(13, 19), luhn_sum(digits) % 10 == 0).otherwise(
        False
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _concat_non_null_arrays(arrays: list[Column]) -> Column:
    return flatten(array_compact(F.array(*arrays)))


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return (kind, start, end, value, before, after) for each match, or null if nothing matches.

    Offsets are in code points, computed from the lengths of the matches and the gaps between them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            return struct(
                lit(PII_KINDS.index(kind)).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), to_span)

    def build_spans_or_null(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_null)
