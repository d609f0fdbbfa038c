"""Test rule-based PII spans against reference regexes, and the spans added by weak supervision.

Every name, address, number and token in this file is synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stayflow.llm import label_model
from stayflow.llm.pii import detect_pii
from tests.llm.corpora import build_edge_case_documents, create_documents_df

FRAGMENTS = """a.b@c.de @ . - _ + ( ) 1 25 256 007 10.0.0.1 4111111111111111 4111-1111-1111-1111
    4111111111111112 +1(555)555-0100 +49 😀 é x""".split() + [
    " ",
    " ",
    "\n",
]

EXTRA_PII_CASES = {
    "Please call (212) 555-0142 today": ("phone", "(212) 555-0142"),
    "😀 ssn: 321-54-9876.": ("ssn", "321-54-9876"),
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': (
        "secret",
        "0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    ),
    "Yesterday Jane Doe came by": ("name", "Jane Doe"),
    "ask Dr. Zorba Quillfeather now": ("name", "Zorba Quillfeather"),
    "write to jd [at] example [dot] org": ("email", "jd [at] example [dot] org"),
    "they live at 12 Imaginary Street now": ("address", "12 Imaginary Street"),
    "dial +1 (212) 555-0142 now": ("phone", "+1 (212) 555-0142"),
}
PII_FREE_TEXTS = [
    "The Purple Mountains are far",
    "Mary Mary",
    "see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    "part 000-12-3456 and card 4111111111111112",
    "released as 1.2.3.400 under version 3",
]


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_spans_reference(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(13)
    texts = [
        *EXTRA_PII_CASES,
        *PII_FREE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "x@" + "y." * 30_000,
        "a@b.cd é " * 3000,
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    return build_edge_case_documents() + list(enumerate(texts, 1000))


@pytest.fixture(scope="module")
def found(spark, corpus):
    return detect_pii(create_documents_df(spark, corpus)).collect()


def test_certain_spans_match_reference_regexes(corpus, found):
    certain_spans = Counter(
        (doc_id, tuple(s[:3] for s in spans if s.certain)) for doc_id, spans in found
    )
    assert certain_spans == Counter(
        (doc_id, find_spans_reference(text)) for doc_id, text in corpus
    )


@pytest.mark.parametrize("text", [*EXTRA_PII_CASES, *PII_FREE_TEXTS])
def test_classifier_detects_extra_pii_without_false_positives(corpus, found, text):
    spans = dict(found)[next(doc_id for doc_id, doc_text in corpus if doc_text == text)]
    expected = [EXTRA_PII_CASES[text]] if text in EXTRA_PII_CASES else []
    assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(14)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert label_model.fit_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.03
    )


def test_empty_table(spark):
    assert detect_pii(create_documents_df(spark, [])).count() == 0
