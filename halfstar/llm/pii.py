"""Detect and redact PII and secrets using native Spark expressions, with no shuffles or Python UDFs.

A regex finds candidate spans, a validator checks them, and context words raise or lower their score. The patterns use
possessive quantifiers and only start where a match is possible, keeping run time and stack depth low on long texts.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2
MIN_SCORE = 0.5
# A number that follows one of these words is unlikely to be PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)
# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reference it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of a non-empty array. Doubling the stride is O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 characters and a valid mod-97 checksum.

    After moving the first four characters to the end and mapping A-Z to 10-35, the remainder must be 1.
    """
    compact = replace(value, lit(" "))
    rotated = split(regexp_replace(compact, "^(.{4})(.*)$", "$2$1"), "")
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return length(compact).between(15, 34) & (remainder == 1)


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries use a fixed length to exclude trailing codes; others match greedily."""
    bban_patterns = [
        f"(?<=(?:{'|'.join(countries.split())})..)(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, countries in IBAN_COUNTRIES.items()
    ]
    bban_patterns.append("(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
    return f"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{'|'.join(bban_patterns)})(?![A-Za-z0-9])"


def looks_generated(value: Column) -> Column:
    """Check for at least two letter/digit transitions, which are common in random keys but rare in names."""
    return regexp_count(value, lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) >= 2


def is_ssn(value: Column) -> Column:
    """Check that the SSN has no area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``hint`` is a cheap prefilter regex that must match every text that ``pattern`` matches. Spans from a
    ``supplementary`` recognizer are dropped if they are contained in a span from a non-supplementary one.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    supplementary: bool = False


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        context=("email", "mail", "contact", "write", "courriel", "correo"),
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="[0-9]",
        score=0.7,
        context=("ip", "address", "host", "server", "client", "login"),
        validator=is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        0.7,
        _CARD_CONTEXT_WORDS,
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        is_phone_number,
    ),
    Recognizer(
        kind="iban",
        pattern=_iban_pattern(),
        hint="[0-9]",
        score=0.8,
        context=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        validator=is_iban,
        supplementary=True,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]",
        score=0.3,
        context=("ssn", "social security", "taxpayer"),
        validator=is_ssn,
        supplementary=True,
    ),
    # The greedy patterns above can consume an adjacent number and then fail validation; the next two are stricter.
    Recognizer(
        kind="plain_card",
        pattern=r"[0-9](?<![\w.].)[0-9]{3}(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
        hint="[0-9]",
        score=0.6,
        context=_CARD_CONTEXT_WORDS,
        validator=is_card_number,
        supplementary=True,
    ),
    Recognizer(
        kind="us_phone",
        pattern=r"(?=[+(0-9])(?<![\w-])(?:\+1[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        hint="[0-9]",
        score=0.5,
        context=_PHONE_CONTEXT_WORDS,
        supplementary=True,
    ),
    # A long random string may just be a checksum, so it is only reported near a word such as "token" or "api_key".
    Recognizer(
        kind="secret",
        pattern=r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+)*+=*+",
        hint="[0-9]",
        score=0.4,
        context=(
            r"\w*(?:token|secret|key|password|passwd)",
            "credentials?",
            "bearer",
            "authorization",
        ),
        validator=looks_generated,
        supplementary=True,
    ),
    Recognizer(
        kind="private_key",
        pattern=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        hint="PRIVATE KEY-----",
        score=1.0,
        context=(),
        supplementary=True,
    ),
)

_SPAN_FIELDS = ("kind", "start", "end", "score", "byte_start", "byte_end")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double, byte_start: int, byte_end: int>>"


def find_personal_data(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    output: str = "spans",
) -> DataFrame:
    """Add an array column of the ``(kind, start, end, score, byte_start, byte_end)`` PII spans in each full text.

    ``start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. Spans are sorted by recognizer and
    then by start, and spans of the same kind never overlap. A match that fails validation is dropped and not retried.
    At the default ``min_score``, context words never suppress an email, ip, card or phone match. A null or empty text
    yields an empty array. Rows are processed independently, so duplicates are preserved and empty input produces
    empty output. An existing ``output`` column is overwritten.
    """
    spans = _let(
        _sanitise_text(text),
        lambda content: _find_spans(content, recognizers, min_score),
    )
    return documents.withColumn(output, spans)


def redact_personal_data(
    documents: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans merge into the first one's.

    Texts without spans, including null and empty ones, are unchanged. All rows and other columns are preserved.
    """

    def redact(content: Column) -> Column:
        spans = _find_spans(content, recognizers, min_score)
        return _let(
            spans,
            lambda detected: when(size(detected) > 0, _replace(content, detected)),
        )

    return documents.withColumn(
        text, coalesce(_let(_sanitise_text(text), redact), text)
    )


def _sanitise_text(text: str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _empty_spans() -> Column:
    return array().cast(_SPANS_SCHEMA)


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_hint: dict[str, list[Column]] = {}
    for recognizer in recognizers:
        spans_by_hint.setdefault(recognizer.hint, []).append(
            _apply_recognizer(text, recognizer, min_score)
        )
    detected = (
        when(text.rlike(hint), concat(*arrays)).otherwise(_empty_spans())
        for hint, arrays in spans_by_hint.items()
    )
    kinds = lit([recognizer.kind for recognizer in recognizers])
    supplementary_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.supplementary
    ]

    def deduplicate_and_sort(spans: Column) -> Column:
        by_start = _sort_spans(
            spans,
            lambda span: struct(span["start"], span["kind"].isin(supplementary_kinds)),
        )
        deduplicated = _let(
            by_start,
            lambda sorted_spans: _drop_contained_spans(
                sorted_spans, supplementary_kinds
            ),
        )
        by_kind = _sort_spans(
            deduplicated,
            lambda span: struct(array_position(kinds, span["kind"]), span["start"]),
        )
        return when(size(spans) > 1, by_kind).otherwise(spans)

    return _let(concat(*detected), deduplicate_and_sort)


def _sort_spans(spans: Column, key: Callable[[Column], Column]) -> Column:
    return sort_array(
        transform(
            spans, lambda span: struct(key(span).alias("key"), span.alias("span"))
        )
    )["span"]


def _drop_contained_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans of ``kinds`` contained in a span whose kind is not in ``kinds``. Spans must be sorted by start."""
    ends = transform(
        spans, lambda span: when(span["kind"].isin(kinds), 0).otherwise(span["end"])
    )
    return _let(
        _prefix_scan(ends, greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: ~span["kind"].isin(kinds) | (span["end"] > max_ends[i]),
        ),
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return one recognizer's spans. Offsets and context come from the gaps left by splitting on its pattern."""

    def end_offsets(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return _prefix_scan(
            transform(matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)),
            operator.add,
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        def score_matches(offsets: Column) -> Column:
            return transform(
                matches,
                lambda match, i: _score_match(
                    recognizer,
                    match,
                    gaps[i],
                    gaps[i + 1],
                    offsets[0][i],
                    offsets[1][i],
                ),
            )

        return _let(
            array(
                end_offsets(matches, gaps, length),
                end_offsets(matches, gaps, octet_length),
            ),
            score_matches,
        )

    def score_and_filter(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        valid_spans = F.filter(spans, lambda span: span["score"] >= min_score)
        return when(size(matches) > 0, valid_spans).otherwise(_empty_spans())

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), score_and_filter)


def _score_match(
    recognizer: Recognizer,
    match: Column,
    text_before: Column,
    text_after: Column,
    end: Column,
    byte_end: Column,
) -> Column:
    """Return the scored span for a match, or null if it fails validation."""

    def contains_any(context: Column, words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    prefix = right(text_before, lit(CONTEXT_BEFORE))
    window = concat_ws(" ", prefix, left(text_after, lit(CONTEXT_AFTER)))
    score = (
        recognizer.score
        + SUPPORT * contains_any(window, recognizer.context)
        - DOUBT * contains_any(prefix, NEGATIVE_CONTEXT_WORDS)
    )
    score = F.round(least(score, lit(1.0)), 6)
    values = (
        lit(recognizer.kind),
        end - length(match),
        end,
        score,
        byte_end - octet_length(match),
        byte_end,
    )
    span = struct(
        *(value.alias(name) for value, name in zip(values, _SPAN_FIELDS, strict=True))
    )
    return when(recognizer.validator(match), span) if recognizer.validator else span


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses byte offsets, since each code point lookup would rescan the text."""

    def rewrite(text_bytes: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["byte_start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["byte_start"]), placeholder),
            )

        tail = slice_text(element_at(max_ends, -1), length(text_bytes))
        return concat(array_join(transform(sorted_spans, redact_segment), ""), tail)

    def replace_sorted_spans(text_bytes: Column, sorted_spans: Column) -> Column:
        ends = concat(array(lit(0)), sorted_spans["byte_end"])
        return _let(
            _prefix_scan(ends, greatest),
            lambda max_ends: rewrite(text_bytes, sorted_spans, max_ends),
        )

    by_start = _sort_spans(spans, lambda span: struct(span["start"], -span["end"]))
    return _let(
        text.cast("binary"),
        lambda text_bytes: _let(
            by_start,
            lambda sorted_spans: replace_sorted_spans(text_bytes, sorted_spans),
        ),
    )
