"""Detect and redact credentials using Aho-Corasick keyword search, regexes anchored at each hit, and checksums."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricesift.llm.checksums import (
    BASE58,
    BECH32,
    has_base58_check,
    has_bech32_check,
    has_crc32,
    has_token_header,
)
from pricesift.llm.rows import append_text_features

MARKER = "[REDACTED]"
# Translation tables applied before keyword search. Bare hex keys have no keyword, so they match on a character mask.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("h" if code in b"0123456789abcdef" else " ") for code in range(256)
)


class SecretRule(NamedTuple):
    """A secret detection rule. Each ``pattern`` match starts with one of ``keywords`` once translated by ``view``.

    The secret is the capture group, if any, or the whole match. It must meet ``min_length`` and pass ``check``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    check: Callable[[str], bool] | None = None
    view: bytes = LOWERCASE_TABLE


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", ("h" * 16,), r"[0-9a-f]+", min_length=16, view=HEX_MASK_TABLE),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        check=has_crc32,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", check=has_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{BASE58}]{{107}}",
        check=has_base58_check,
    ),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        check=has_bech32_check,
    ),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        check=has_token_header,
    ),
    SecretRule(
        "slack",
        ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-"),
        r"\bxox[abprs]-\d[A-Za-z0-9-]{19,}",
    ),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!-)){32,}+-----END [A-Z ]{11,40}-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Scans a single text for secrets in linear time."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self.rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.view: Automaton() for rule in rules}
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_index, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        ascii_bytes = text.encode("ascii", "replace")
        for table, automaton in self._automata.items():
            for last_pos, keywords in automaton.iter(
                ascii_bytes.translate(table).decode()
            ):
                yield from (
                    (last_pos + 1 - length, rule_index)
                    for rule_index, length in keywords
                )

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return each secret's kind, start, end and whether a check verified it, ordered by start and then rule."""
        spans, next_offsets = [], [0] * len(self.rules)
        for start, rule_index in sorted(self._hits(text)):
            if start >= next_offsets[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                next_offsets[rule_index] = match.end()
                rule = self.rules[rule_index]
                secret = match[match.lastindex or 0]
                if len(secret) >= rule.min_length and (
                    rule.check is None or rule.check(secret)
                ):
                    spans.append(
                        (rule.kind, start, match.end(), rule.check is not None)
                    )
        return spans


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Append a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``verified`` of every secret in ``text``.

    Offsets are zero-based code point positions covering the whole match, with an exclusive end. Spans are ordered by
    start, then by rule. Spans of the same kind never overlap: the leftmost match consumes its text even if it is too
    short or fails its checksum. Null or empty text has no spans. Each row is scanned in full and independently,
    regardless of other columns or duplicates. Empty input gives an empty result.
    """
    scanner = SecretScanner(rules)
    schema = (
        "secrets array<struct<kind: string, start: int, end: int, verified: boolean>>"
    )
    return append_text_features(
        docs,
        "text",
        schema,
        lambda text: (scanner.spans(text.decode(errors="replace")),),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = MARKER
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``marker``, and append the span count as ``n_secrets``.

    Overlapping spans share one marker. All rows are kept, and text without secrets, including null, is unchanged.
    """
    scanner = SecretScanner(rules)

    def redact(raw: bytes) -> tuple:
        text = raw.decode(errors="replace")
        spans = scanner.spans(text)
        clean_segments = []
        position = 0
        for _, start, end, _ in spans:
            if start >= position:
                clean_segments.append(text[position:start])
            position = max(position, end)
        return (
            (
                len(spans),
                marker.join([*clean_segments, text[position:]]) if spans else None,
            ),
        )

    # Python returns only modified texts, nested in the single new column to avoid column name collisions.
    scanned_df = append_text_features(
        docs, "text", "n_secrets struct<count: int, text: string>", redact
    )
    return scanned_df.withColumns(
        {
            "text": F.coalesce("n_secrets.text", "text"),
            "n_secrets": F.col("n_secrets.count"),
        }
    )
