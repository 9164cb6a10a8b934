"""Tests for the secret scanner against a per-pattern regex search. All credentials here are fake."""

import base64
import re
import zlib
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricesift.llm import checksums, queries
from pricesift.llm.secret_scan import (
    GENERIC_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.helpers import stored
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = "token secre PassWd api_KEY apikey ſecret toKen AKIA akia = : \" ' 0123abcd 0123456 ABCDEFG x İ 🚚".split()


def find_spans_by_regex(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def digits(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in reversed(range(width))
    )


def make_crc_token(prefix: str) -> str:
    body = "MadeUpForThisTestOnly".ljust(30, "Z")
    return f"{prefix}_{body}{digits(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def make_wallet_key() -> str:
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    return digits(
        int.from_bytes(raw + sha256(sha256(raw).digest()).digest()[:4]),
        checksums.BASE58,
        111,
    )


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, " ", "\n", "token=", "0123abcd" * 2]),
        max_size=25,
    )
)
def test_prefiltered_scan_matches_regex_reference(fragments):
    assert [
        span[:3] for span in SecretScanner(GENERIC_RULES).spans("".join(fragments))
    ] == find_spans_by_regex("".join(fragments))


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc_token("ghp")),
        ("npm", make_crc_token("npm")),
        ("wallet", make_wallet_key()),
    ],
)
def test_single_character_change_fails_checksum(kind, secret):
    assert SecretScanner().spans(f"🚚 {secret}.") == [(kind, 2, 2 + len(secret), True)]
    assert SecretScanner().spans(secret[:20] + "q" + secret[21:]) == []


def test_validates_bech32_checksum():
    # A valid test vector from the Bech32 specification.
    assert checksums.has_bech32_check("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not checksums.has_bech32_check(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxq"
    )
    assert SecretScanner().spans("AGE-SECRET-KEY-1" + "Q" * 58) == []


def test_detects_formats_without_checksum():
    def make_jwt(header: bytes) -> str:
        return f"{base64.urlsafe_b64encode(header).decode().rstrip('=')}.e30.{'s' * 20}"

    private_key = "\n".join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            "MadeUp" * 10,
            "-----END RSA PRIVATE KEY-----",
        ]
    )
    secrets = [
        make_jwt(b'{"alg":"x"}'),
        make_jwt(b'{"a":1}'),
        "xoxb-1" + "x" * 20,
        "sk_live_" + "x" * 24,
        private_key,
    ]
    assert [span[0] for span in SecretScanner().spans(" ".join(secrets))] == [
        "jwt",
        "slack",
        "stripe",
        "private_key",
    ]


@pytest.mark.parametrize(
    "piece", ["token=", "eyJ", "-----BEGIN PRIVATE KEY-----", "0", "secret    ", "AKIA"]
)
def test_handles_pathological_keyword_repetition(piece):
    assert len(SecretScanner().spans(piece * 100_000)) <= 1


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    long_text = prose(70_000, 1)
    expected_redactions = {
        f'🚚 TOKEN = "{"ab" * 10}" and AKIA{"X" * 14}': '🚚 [REDACTED]" and [REDACTED]',
        f"{long_text} passwd:{'x' * 12}": f"{long_text} [REDACTED]",
    }
    docs = [*EDGE_CASE_DOCS, *enumerate(expected_redactions)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "secrets", "n_secrets"
    )
    actual = [
        (row.doc_id, [span[:3] for span in row.secrets])
        for row in find_secrets(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_spans_by_regex(text)) for doc_id, text in docs
    )
    assert collect_sorted_tuples(
        redact_secrets(docs_df).select("doc_id", "text", "n_secrets")
    ) == sort_rows(
        (doc_id, expected_redactions.get(text, text), len(find_spans_by_regex(text)))
        for doc_id, text in docs
    )
    assert (
        find_secrets(docs_df.limit(0)).count()
        == redact_secrets(docs_df.limit(0)).count()
        == 0
    )


def test_secret_spans_query_matches_regex_reference(spark, data):
    expected = []
    for row in stored(data, "documents"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in find_spans_by_regex(row["text"])
        )
        expected.append(
            (
                row["doc_id"],
                *map(serialized_spans.count, PATTERNS),
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_tuples(queries.secret_spans(spark, data)) == sort_rows(
        expected
    )
