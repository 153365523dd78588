"""Test secret detection by known patterns and compression novelty. All credentials are fake, and most are random."""

import hashlib
import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import queries
from scoreloom.llm.secret_scan import SecretScanner, find_secrets
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.texts import (
    collect_column_by_doc_id,
    documents,
    generate_text,
    read_document_texts,
)

SCANNER = SecretScanner([], min_novelty=0.7)
TEXT_FRAGMENTS = [
    *"=: \"'é🙂\nſ",
    "Token",
    "to\N{KELVIN SIGN}en",
    "API_key",
    "passwd",
    "AKIA",
    "Q7" * 4,
    "0a1b2c3d",
    "x.y",
]
CODE_TEMPLATE = "def connect(settings):\n    client = Client(settings.endpoint_url)\n    {}\n    return client\n"


def generate_random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def novel(text):
    return [
        text[span.start : span.end]
        for span in SCANNER.spans(text)
        if span.kind == "novel"
    ]


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_known_patterns_match_reference_regexes(text):
    assert [
        span[:3] for span in SCANNER.spans(text) if span.kind != "novel"
    ] == brute_force.find_known_secrets(text)


@pytest.mark.parametrize(
    "line",
    ["Authorization: Bearer {}", "client.signing_key = '{}'", "the password is {}."],
)
def test_detects_random_strings_in_sensitive_context(line):
    secrets = [
        generate_random_string(seed, length)
        for seed in range(50)
        for length in (20, 32, 40, 64, 400)
    ]
    for template in (
        CODE_TEMPLATE,
        f"{generate_text(1, 80)} {{}} {generate_text(2, 80)}",
        "{}",
    ):
        assert [
            secret
            for secret in secrets
            if novel(template.format(line.format(secret))) != [secret]
        ] == []


@pytest.mark.parametrize(
    "value",
    [
        "YOUR_ACCESS_TOKEN_HERE",
        "default_session_timeout",
        "authenticationProviderFactory",
        "x" * 12 + "-" + "x" * 12,
        "settings/endpoint_url/connect",
        "0123456789abcdefghij",
    ],
)
def test_ignores_identifiers_and_placeholders(value):
    assert novel(CODE_TEMPLATE.format(f"auth({value})")) == []


def test_context_determines_novelty_candidates():
    secret = generate_random_string(1, 36)
    assert novel(f"the checksum is {secret}") == []
    assert novel(f"the key is below\n{secret}") == []
    assert novel(f"see ghp_{secret}") == [f"ghp_{secret}"]
    assert novel(f"key {secret}, again key {secret}") == [secret, secret]
    assert [span.kind for span in SCANNER.spans(f"token={secret}")] == ["assign"]


def test_frequent_corpus_identifiers_are_not_novel(spark):
    identifier = "qwyzx_vlokj_bumph_fjord"
    docs = documents(
        spark,
        [
            f"auth({identifier})",
            f"call {identifier}",
            f"🙂 key {generate_random_string(1, 30)}",
        ],
    )
    with_identifiers, without_identifiers = (
        collect_column_by_doc_id(find_secrets(docs, max_identifiers=count), "spans")
        for count in (10, 0)
    )
    assert [
        [(span["start"], span["end"]) for span in with_identifiers[doc_id]]
        for doc_id in range(3)
    ] == [[], [], [(6, 36)]]
    assert [span["kind"] for span in without_identifiers[0]] == ["novel"]


def test_query_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        spans = brute_force.find_known_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    columns = "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    assert (
        collect_sorted_tuples(queries.secret_spans(spark, sample_dir), *columns)
        == expected
    )
