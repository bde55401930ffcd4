"""Synthetic training sentences generated from templates, for use when no annotated text exists."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from loanlake.functions.expressions import typed_literal
from loanlake.llm.pii.candidates import PII_KEYWORDS, NON_PII_KEYWORDS, luhn_sum

# Each mask placeholder expands to a random character from its alphabet; % is a Luhn check digit.
_MASK_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": string.digits + "abcdef",
    "!": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

# Values identifiable as PII from their format alone.
_UNAMBIGUOUS_MASKS = {
    "email": (
        *(
            "?????.???? [at] ??????.com",
            "???## (at) ????? (dot) org",
            "??????[at]????[dot]de",
        ),
        *("????? at ??????? dot com", "???? at ???? dot net"),
    ),
    "ip": (
        "2###:~~~:~~~~:~:~~:~~~~:~~~:~~~~",
        "2a##:~~~~:~~::~~~~",
        "fe80::~~~~:~~~~:~~~:~~~~",
    ),
    "card": (
        "4##############%",
        "5### #### #### ###%",
        "4###.####.####.###%",
        "3###-######-####%",
    ),
    "phone": (
        *("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        *("+# (###) ###-####", "+## ### ### ####"),
    ),
    "national_id": ("###-##-####",),
    "iban": ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "FR##" + "#" * 23),
    "secret": (
        "AKIA" + "!" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "AIza" + "*" * 35,
    ),
}
# Values that count as PII only when preceded by a PII keyword.
_AMBIGUOUS_MASKS = {
    "card": ("#" * 16, "#### #### #### ####"),
    "phone": ("#" * 10, "###-####", "0### #######", "### ### ###", "0##/#######"),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": ("~" * 18, "~" * 32, "~" * 40, "!" * 40, "*" * 24, "^?????##?#"),
}
# Negative examples: dates, times, amounts, ISBNs, versions, identifiers and prose.
_NON_PII_MASKS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "1#:3#:0#",
        "#.###.###",
        "##.###.###",
    ),
    *(
        "# ### ###",
        "#####.##",
        "#.########",
        "978-#-###-#####-#",
        "##.#.#####.###",
        "## ## ## ##",
    ),
    *(
        "###.###.##.#",
        "9##.###.###.###",
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "^^^-####-^^",
    ),
    *("????????##", "????? at ?????.^????", "???? at ??? dot ?????"),
)
_FILLER_WORDS = (
    *(
        "the",
        "and",
        "of",
        "with",
        "was",
        "see",
        "here",
        "now",
        "said",
        "from",
        "today",
        "which",
    ),
    *(
        "und",
        "mit",
        "nicht",
        "les",
        "pour",
        "avec",
        "que",
        "con",
        "para",
        "again.",
        "then,",
    ),
)
_SEPARATORS = (" ", " ", ": ", "=", ' = "', " is ", " number ")

_CASE_SCHEMA = "struct<mask string, cues array<string>, kind string>"


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences with one value each, as ``text`` and ``spans`` (kind, start, end)."""
    cases = []
    for masks_by_kind, is_unambiguous in (
        (_UNAMBIGUOUS_MASKS, True),
        (_AMBIGUOUS_MASKS, False),
    ):
        for kind, masks in masks_by_kind.items():
            for mask in masks:
                default_kind = kind if is_unambiguous else None
                cases += [
                    (mask, PII_KEYWORDS[kind], kind),
                    (mask, _FILLER_WORDS, default_kind),
                ]
                cases += [
                    (mask, NON_PII_KEYWORDS, default_kind if kind != "phone" else None)
                ]
    cases += [
        (mask, keywords, None)
        for mask in _NON_PII_MASKS
        for keywords in (_FILLER_WORDS, NON_PII_KEYWORDS)
    ]

    def sample_index(size: Column, *salts) -> Column:
        return pmod(xxhash64("id", lit(seed), *map(lit, salts)), size).cast("int")

    def sample_element(choices: Column, salt: str) -> Column:
        return get(choices, sample_index(F.size(choices), salt))

    def sample_token(salt: str, choices: tuple[str, ...] = _FILLER_WORDS) -> Column:
        return sample_element(typed_literal(list(choices), "array<string>"), salt)

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = coalesce(
            typed_literal(_MASK_ALPHABETS, "map<string,string>")[char], char
        )
        return substring(alphabet, 1 + sample_index(length(alphabet), position), 1)

    case_rows = [dict(zip(("mask", "cues", "kind"), case)) for case in cases]
    case = sample_element(typed_literal(case_rows, f"array<{_CASE_SCHEMA}>"), "case")
    digits = concat(regexp_replace("value", r"\D", ""), lit("0"))
    check_digit = pmod(-luhn_sum(digits), 10)
    keyword = sample_element(col("cues"), "cue")
    separator = sample_token("joint", _SEPARATORS)
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return (
        spark.range(n_examples)
        .select("id", inline(array(case)))
        .withColumn(
            "value", array_join(transform(split("mask", ""), fill_placeholder), "")
        )
        .select(
            "kind",
            concat(sample_token("first"), lit(" "), keyword, separator).alias("before"),
            replace("value", lit("%"), check_digit.cast("string")).alias("value"),
            concat(
                sample_token("end", (" ", " ", ". ", '" ')), sample_token("last")
            ).alias("after"),
        )
        .select(
            concat("before", "value", "after").alias("text"),
            F.filter(array(span), lambda s: s.kind.isNotNull()).alias("spans"),
        )
    )
