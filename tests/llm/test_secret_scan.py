"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
import zlib
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase, digits

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, right

from tallybook.llm import queries
from tallybook.llm.secret_scan import (
    BASE_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import documents
from tests.support import to_multiset

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
FRAGMENTS = (
    *(
        "password",
        "PassWd",
        "secre",
        "token",
        "toKen",
        "API_KEY",
        "apikey",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
    ),
    *("AKIA", "akia", "ABCDEFGH", "0123456789ab", "0123456789ABCDEF", "f", "x-y"),
)


def brute_force_scan(text, assignment_group=2):
    assignments = [
        match for match in ASSIGNMENT_PATTERN.finditer(text) if len(match[2]) >= 6
    ]
    findings = [(*match.span(assignment_group), 0, "assign") for match in assignments]
    findings += [
        (*match.span(), 1, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        (*match.span(), 2, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        (kind, start, end)
        for start, end, _, kind in sorted(
            findings, key=lambda finding: (finding[0], finding[2])
        )
    ]


def checked_token(body):
    """Build a GitHub-style token ending in a valid base62-encoded CRC32 checksum."""
    checksum = zlib.crc32(body.encode())
    return (
        "ghp_"
        + body
        + "".join(
            (digits + ascii_uppercase + ascii_lowercase)[checksum // 62**p % 62]
            for p in range(6)
        )[::-1]
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_keyword_prefiltered_scan_matches_brute_force(text):
    assert SecretScanner(BASE_RULES).scan(text) == brute_force_scan(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_whole_match_spans_match_brute_force(text):
    assert SecretScanner(BASE_RULES, whole_matches=True).scan(text) == brute_force_scan(
        text, assignment_group=0
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    text = "😀 Token = '" + "ab12" * 6 + "' passwd=short secret:AKIA" + "Q" * 16
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:35,hex:11:35,assign:50:77,access:57:77"
    assert to_multiset(queries.secret_scan(spark, str(tmp_path))) == to_multiset(
        [
            (1, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans),
            (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
        ]
    )


def test_detects_only_tokens_and_card_numbers_with_valid_checksums():
    token = checked_token("Zz" * 15)
    text = f"{token} {token.replace('Z', 'Y', 1)} 4111 1111 1111 1111, 4111111111111112, 378282246310005"
    assert SecretScanner().scan(text) == [
        ("checked_token", 0, 40),
        ("card", 82, 101),
        ("card", 121, 136),
    ]


def test_finds_and_redacts_secrets_in_edge_case_rows(spark):
    overlap_text = "é token = '" + "ab12" * 6 + "' é"
    long_text = "word " * 400_000 + "AKIA" + "Q" * 16
    docs_df = documents(
        spark,
        [(1, None), (2, ""), (3, overlap_text), (3, overlap_text), (None, long_text)],
        clashing=True,
    )
    scanned_df = find_secrets(docs_df.withColumn("secrets", lit(0)))
    assert scanned_df.columns == [*docs_df.columns, "secrets"]
    overlapping_spans = (("assign", 11, 35), ("hex", 11, 35))
    assert to_multiset(
        (row.doc_id, *row.secrets) for row in scanned_df.collect()
    ) == to_multiset(
        [
            (1,),
            (2,),
            (3, *overlapping_spans),
            (3, *overlapping_spans),
            (None, ("access", 2_000_000, 2_000_020)),
        ]
    )
    redacted_df = scanned_df.select(
        right(redact_secrets(col("text"), col("secrets")), lit(22))
    ).distinct()
    assert to_multiset(redacted_df) == to_multiset(
        [(None,), ("",), ("é token = '[SECRET]' é",), ("ord word word [SECRET]",)]
    )


def test_redacts_every_secret_in_long_text(spark):
    scanned_df = find_secrets(documents(spark, [(1, "é token=made-up\n" * 100_000)]))
    assert (
        scanned_df.select(redact_secrets(col("text"), col("secrets"))).first()[0]
        == "é token=[SECRET]\n" * 100_000
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
