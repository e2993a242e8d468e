"""All addresses, numbers and keys in these tests are synthetic or are examples published by their issuers."""

import hashlib
import random
import re

from halfstar.llm.jobs import personal_data_report
from halfstar.llm.pii import find_personal_data, redact_personal_data
from tests.llm.support import DOCUMENTS_SCHEMA, read
from tests.support import get_query_plan, rows

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
KEY = "0a1b2c3d" * 5


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(frame, texts: list[str | None]) -> list[list]:
    documents_df = frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).selectExpr(
        "*", "'old' AS spans"
    )
    return [
        row.spans
        for row in sorted(
            find_personal_data(documents_df).select("doc_id", "spans").collect()
        )
    ]


def test_core_pii_types_match_reference_regexes_on_fuzzed_text(frame):
    fragments = [
        *"@.-+ ()_\né🙂٣",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "x@y.z",
        "+49 30",
        "123456",
        CARD,
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_spans(frame, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_score_by_context(frame):
    cases = {
        f"x {CARD} x": [("card", 0.7)],
        f"my Visa is {CARD}": [("card", 1.0)],
        f"invoice {CARD}": [("card", 0.5)],
        "card 4111 1111 1111 1112": [],
        f"to {IBAN}.": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        f'token = "{KEY}"': [("secret", 0.7)],
        f"build with API_KEY: {KEY.upper()}": [("secret", 0.5)],
        f"commit {KEY}": [],
        "key = a_rather_long_variable_name_2": [],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "SSN: 666-45-6789": [],
        "(212) 555-0100": [("us_phone", 0.5)],
        "serial 212-555-0100": [],
        "+1 (212) 555-0100 4111111111111111": [("plain_card", 0.6), ("us_phone", 0.5)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(frame, list(cases))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_scales_to_long_repetitive_text_and_many_spans(frame):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 250_000,
        "x@" + "a." * 250_000 + "a",
        "é 1.2.3.4, " * 20_000,
    ]
    actual = collect_spans(frame, texts)
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 20_000]
    assert [span[:3] for span in actual[-1]] == reference_spans(texts[-1])


def test_redaction_replaces_spans_and_preserves_other_text(frame):
    cases = [
        (None, None),
        ("", ""),
        ("Version 2.0 of 1234", "Version 2.0 of 1234"),
        ("🙂 a@example.com é 10.0.0.1", "🙂 [EMAIL] é [IP]"),
        ("10.0.0.1@example.com or +1 (212) 555-0100.", "[EMAIL] or [PHONE]."),
        ("IBAN BE68 5390 0754 7034 BIC GKCCBEBB", "IBAN [IBAN] BIC GKCCBEBB"),
        ("IBAN ES9121000418450200051332 EUR", "IBAN [IBAN] EUR"),
        ("BE68 5390 0754 7034 BE68 5390 0754 7034 2024", "[IBAN] [IBAN] 2024"),
        (f'token = "{KEY}".', 'token = "[SECRET]".'),
        (
            "-----BEGIN {0}-----\nbWFkZSB1cA==\n-----END {0}-----\n".format(
                "RSA PRIVATE KEY"
            ),
            "[PRIVATE_KEY]\n",
        ),
        *[(f"{CARD}\n{IBAN} ü", "[CARD]\n[IBAN] ü")] * 2,
    ]
    redacted_df = redact_personal_data(frame("text string, expected string", cases))
    assert [row.text for row in redacted_df.collect()] == [
        expected for _, expected in cases
    ]
    assert redact_personal_data(frame(DOCUMENTS_SCHEMA, [])).collect() == []


def test_redacts_all_generated_secrets_and_preserves_texts_without_digits_or_emails(
    spark, test_data
):
    documents_df = spark.read.parquet(
        f"{test_data}/sf0.1/documents.parquet"
    ).selectExpr("text", "text AS original")
    n_with_secrets, n_unredacted, n_false_positives = (
        redact_personal_data(documents_df)
        .selectExpr(
            *(
                f"count_if({name} RLIKE '(?i)[0-9a-f]{{40}}')"
                for name in ("original", "text")
            ),
            "count_if(text != original AND original NOT RLIKE '[0-9@]')",
        )
        .first()
    )
    assert n_with_secrets > 100 and n_unredacted == n_false_positives == 0


def test_job_matches_reference_regexes_without_python_udfs_or_shuffles(spark, corpus):
    expected = []
    for document in read(corpus, "documents").itertuples():
        spans = reference_spans(document.text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                document.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
                digest,
            )
        )
    report_df = personal_data_report(spark, corpus)
    assert rows(report_df.drop("spans")) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(report_df))
