"""Test PII detection and redaction. All names, numbers and credentials are fictitious."""

import random
import re

import numpy as np
import pytest

from hazeline.llm.pii.model import estimate_reliabilities, fit_span_classifier
from hazeline.llm.pii.redaction import with_pii_spans, redact
from tests.comparing import to_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_prose

CARD = "4111 1111-1111 1111"
HEX = "0cf1bbc67ab39b2ddebadc809bed189e"
REDACTIONS = {
    "\N{FOG} write to ann.7@mail.example.com.": "\N{FOG} write to [EMAIL].",
    f"10.0.0.255 paid by card {CARD}": "[IP] paid by card [CARD]",
    "Phone: +1 (202) 555-0199\nor (202) 555-0143": "Phone: [PHONE]\nor [LOCAL_PHONE]",
    "overlap a@10.1.2.3.example end": "overlap [EMAIL] end",
    "it is ann [at] mail [dot] org": "it is [SPELLED_EMAIL]",
    "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID], IBAN [IBAN]",
    f'token = "{HEX}"': 'token = "[SECRET]"',
    "Dear Maria Quill, ask Dr. Oble Tarn": "Dear [NAME], ask Dr. [NAME]",
    "who lives at 12 Quill Street": "who lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    f"commit {HEX} of version 2.0, on 2024-03-08",
    "the General Public License of Oble University",
    "order 4111111111111112 and 300.1.1.1 and +1 23",
    "so The The and Tarn Oble went",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_high_confidence_spans(docs_df, model):
    rows = sorted(with_pii_spans(docs_df, model).select("doc_id", "spans").collect())
    return [[span[:3] for span in spans if span.certain] for _, spans in rows]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_classifier(
        create_documents_df(
            spark, [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 5, "kind"
        )
    )


def test_high_confidence_spans_match_reference_rules(spark, model):
    rng = random.Random(1)
    fragments = [*"@@..++--  ()a\n", "\N{FOG}", "1", "25", "256", "0007", "b.c", "1.2."]
    fragments += ["555 0199", CARD]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0" * 30 + "1.2.3.4", None]
    expected = list(map(plain_spans, texts))
    assert (
        get_high_confidence_spans(create_documents_df(spark, texts, "spans"), model)
        == expected
    )
    assert {
        pii_type for spans in expected for pii_type, *_ in spans
    } == REFERENCE_RULES.keys()


def test_handles_long_runs_and_many_matches_without_truncation(spark, model):
    texts = [
        "1 " * 100_000,
        "x" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "é a@b.c" * 5000,
    ]
    email_spans = [("email", 7 * i + 2, 7 * i + 7) for i in range(5000)]
    assert get_high_confidence_spans(create_documents_df(spark, texts), model) == [
        [],
        [],
        [("email", 0, 100_003)],
        email_spans,
    ]


def test_redacts_pii_and_preserves_other_text(spark, model, capsys):
    clean_texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(2), 500),
    ]
    docs_df = create_documents_df(spark, [*REDACTIONS, *clean_texts], "spans")
    redacted_df = redact(docs_df.union(docs_df), model)
    expected = [
        (*row, "extra") for row in enumerate([*REDACTIONS.values(), *clean_texts])
    ]
    assert to_sorted_rows(redacted_df) == sorted(expected * 2, key=lambda row: row[0])
    redacted_df.explain()
    assert not re.findall("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_model_fit_on_empty_input_redacts_only_high_confidence_spans(spark):
    model = fit_span_classifier(create_documents_df(spark, []))
    docs_df = create_documents_df(spark, ["Dr. Oble Tarn, o@mail.example"])
    assert to_sorted_rows(redact(docs_df, model), "text") == [
        ("Dr. Oble Tarn, [EMAIL]",)
    ]


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(3)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((20_000, 4)) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts, np.full(4, 0.8))
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.02)
