"""Detect credentials using an Aho-Corasick keyword prefilter, regex matching and checksum validation."""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Keywords are matched against a lowercase copy of the text with every hexadecimal digit mapped to "0". That lets one
# automaton pass find long runs of digits, which have no keyword, along with the real keywords.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in "0123456789abcdefABCDEF" else bytes([code]).lower()[0]
    for code in range(256)
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters of a ``prefix_body`` token are the base-62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    checksum = sum(
        _BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(body[-6:]))
    )
    return checksum == zlib.crc32(body[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Check that the last digit of ``number`` is a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(number) if digit in digits]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Each match of ``pattern`` must begin with one of ``keywords``, after case and hex digits are normalized. The secret
    is the named group ``secret`` if present, otherwise the full match. It must have at least ``min_length`` characters
    and pass ``check``. Matches of one rule are leftmost and non-overlapping, whether or not they pass validation.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None


# Secrets detected by pattern alone, with no checksum.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"(?<![0-9a-f])[0-9a-f]+", min_length=24),
)

# Secrets validated by a checksum: GitHub and npm tokens, and payment card numbers.
CHECKSUM_RULES = (
    SecretRule(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        check=has_crc32_suffix,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000", "0000-0000-0000"),
        r"\b(?:3[47]\d{13}|[2-6]\d{3}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4})\b",
        check=passes_luhn,
    ),
)

RULES = BASE_RULES + CHECKSUM_RULES


class SecretScanner:
    """A scanner compiled from ``rules``. With ``whole_matches``, findings span the full match, not just the secret."""

    def __init__(
        self, rules: Sequence[SecretRule] = RULES, whole_matches: bool = False
    ):
        self._whole_matches = whole_matches
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rules_by_keyword = defaultdict(set)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_text(keyword)].add(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword) - 1, rule_indices))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return the kind, start and end of each secret, sorted by start and then by rule order."""
        candidates_by_rule = defaultdict(list)
        for end_index, (offset, rule_indices) in self._keywords.iter(
            _normalize_text(text)
        ):
            for rule_index in rule_indices:
                candidates_by_rule[rule_index].append(end_index - offset)

        findings = []
        for rule_index, positions in candidates_by_rule.items():
            rule, pattern = self._rules[rule_index]
            prev_end = 0
            for pos in sorted(positions):
                if pos >= prev_end and (match := pattern.match(text, pos)):
                    prev_end = match.end()
                    start, end = match.span(pattern.groupindex.get("secret", 0))
                    if end - start >= rule.min_length and (
                        rule.check is None or rule.check(text[start:end])
                    ):
                        start, end = (
                            match.span() if self._whole_matches else (start, end)
                        )
                        findings.append((start, rule_index, end, rule.kind))
        return [(kind, start, end) for start, _, end, kind in sorted(findings)]


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end``, in code points, end exclusive.

    By default a finding spans only the secret, which suits redaction. With ``whole_matches`` it spans the rule's full
    match, so an assignment starts at its keyword.

    Findings of different kinds may overlap. Each row is scanned independently and in full, so there is no shuffle and
    duplicate rows get the same findings. A null or empty text gets an empty array. Other columns are passed through,
    and an existing ``secrets`` column is replaced. Empty input gives empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules, whole_matches)
        return pa.array(
            [scanner.scan(text) for text in _decode_texts(texts)], _SPANS_TYPE
        )

    return docs.withColumn(
        "secrets",
        arrow_udf(scan_batch, "array<struct<kind string, start long, end long>>")(
            "text"
        ),
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each of ``secrets`` in ``text`` with ``mask``, merging overlapping spans into a single mask.

    Each text is processed in one pass, regardless of the number of secrets. A null text stays null.
    """

    def redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        redacted = (
            _mask_spans(text, spans, mask)
            for text, spans in zip(_decode_texts(texts), findings.to_pylist())
        )
        return pa.array(
            list(redacted),
            pa.string(),
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        )

    return arrow_udf(redact_batch, "string")(text, secrets)


def _mask_spans(text: str, secrets: list[dict] | None, mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets or []:
        if secret["start"] >= cursor:
            parts += text[cursor : secret["start"]], mask
        cursor = max(cursor, secret["end"])
    return "".join([*parts, text[cursor:]])


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def _normalize_text(text: str) -> str:
    """Normalize ``text`` for keyword matching, mapping each code point to one ASCII character to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
