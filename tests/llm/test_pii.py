"""All names, addresses, numbers and keys in this file are synthetic test data."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts
from trinket.llm import pii
from trinket.llm.label_model import fit_span_classifier
from trinket.llm.pii import find_personal_data, fit_pii_classifier, mask_personal_data

MASKING_CASES = {
    "Write to jo.doe@mail.example.org today.": "Write to [EMAIL] today.",
    "😀 10.0.0.255, not 10.0.0.256": "😀 [IP], not 10.0.0.256",
    "\ufeff4111 1111 1111 1111\ufeff!": "\ufeff[CARD]\ufeff!",
    "ring +1 (555) 010-9999 now": "ring [PHONE] now",
    "x a@10.1.2.3.example y": "x [EMAIL] y",
    "+1 (555) 010-9999 190.137.223.204": "[TEL] [IP]",
    "Mail jo [at] example [dot] com soon": "Mail [MAILBOX] soon",
    "Call 555-010-4477 or fax (555) 010 2323.": "Call [TEL] or fax [TEL].",
    "SSN: 078-05-1120": "SSN: [NUMBER]",
    "IBAN DE89 3704 0044 0532 0130 00, thanks": "IBAN [IBAN], thanks",
    'token = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c"': 'token = "[SECRET]"',
    "Their address is 12 Maple Street, upstairs": "Their address is [ADDRESS], upstairs",
    "Dear Maria Garcia, hello": "Dear [NAME], hello",
    "as John Smith said": "as [NAME] said",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The General Public License applies in New York.",
    "The The The Of Of Reanwh Reanwh",
    "commit 9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c of order 123456789012",
    "On 2024-01-31 some 25000000 people paid 3.14 euros",
    "see how-to-bake-bread-in-10-steps",
    "1234567812345678 fails its check digit",
    generate_text(1, 300),
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.sub("[^0-9]", "", value)]

    def is_valid_card(value):
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_pii_classifier(documents(spark, [*MASKING_CASES, *NON_PII_TEXTS]))


def test_base_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"a@..--+ (é😀\n01_",
        "255",
        "256",
        "007",
        "4111111111111111",
        "1.2.3.4",
        "a@b.c",
    ]
    fragments += ["+49 30 1234567", "0000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    spans_df = find_personal_data(
        documents(spark, texts + EDGE_CASE_TEXTS[:-1]), classifier
    )
    assert_no_python_udfs(spans_df)
    assert "Exchange" not in get_physical_plan(spans_df)
    for row in collect_dicts(spans_df):
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"]]
        assert spans == reference_base_spans(row["text"]), row["text"]


def test_masks_only_personal_data(spark, classifier):
    texts = [*MASKING_CASES, *MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, texts), "spans", "_record")
    masked = mask_personal_data(docs, classifier)
    assert masked.columns == docs.columns
    assert [row["text"] for row in collect_dicts(masked)] == [
        MASKING_CASES.get(text, text) for text in texts
    ]


def test_prefilter_hints_do_not_change_spans(spark, classifier, monkeypatch):
    at_variants = (" at ", "[at]", " (at) ")
    dot_variants = (".", " dot ", "(dot)", " [dot] ")
    obfuscated_emails = [
        f"email jane.doe{at}gmail{dot}com" for at in at_variants for dot in dot_variants
    ]
    docs = documents(
        spark,
        [*obfuscated_emails, *MASKING_CASES, *NON_PII_TEXTS, "look at example.org"],
    )
    rows_with_hints = collect_dicts(find_personal_data(docs, classifier))
    kinds = [[span["kind"] for span in row["spans"]] for row in rows_with_hints]
    assert (
        kinds[: len(obfuscated_emails)] == [["mailbox"]] * len(obfuscated_emails)
        and not kinds[-1]
    )

    monkeypatch.setattr(
        pii, "KINDS", tuple(replace(kind, hint="") for kind in pii.KINDS)
    )
    assert rows_with_hints == collect_dicts(find_personal_data(docs, classifier))


def test_handles_very_long_texts_and_repeated_patterns(spark, classifier):
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" * 50_000,
        "1." * 50_000 + "é",
    ]
    texts = ["é a@b.cd " * 20_000, "a@b" + ".c" * 50_000, *repetitive_texts]
    masked = [
        row["text"]
        for row in collect_dicts(
            mask_personal_data(documents(spark, texts), classifier)
        )
    ]
    assert masked == [
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
        *repetitive_texts[:-1],
        "[IP]." * 12_500 + "é",
    ]


def test_handles_empty_input_without_candidates(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_label_model_learns_reliabilities_unsupervised_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    features = np.eye(2)[rng.integers(2, size=4000)]
    labels = np.where(rng.random(4000) < features @ [0.15, 0.7], 1, -1)
    is_correct = rng.random((4000, 5)) < [0.97, 0.9, 0.62, 0.62, 0.62]
    votes = (
        np.where(is_correct, 1, -1) * labels[:, None] * (rng.random((4000, 5)) < 0.8)
    )

    model = fit_span_classifier(features[:3000], votes[:3000], np.ones(3000))
    assert model.reliabilities[:2].min() > model.reliabilities[2:].max() + 0.1
    assert model.trait_weights[1] > model.trait_weights[0]
    held_out_correct = (
        np.sign(model.probabilities(features[3000:], votes[3000:]) - 0.5)
        == labels[3000:]
    )
    assert (
        held_out_correct.mean()
        > (np.sign(votes[3000:].sum(1) - 0.5) == labels[3000:]).mean() + 0.02
    )

    upweighted_model = fit_span_classifier(
        features[:3000], votes[:3000], np.full(3000, 1e6)
    )
    assert upweighted_model.reliabilities == pytest.approx(model.reliabilities)
