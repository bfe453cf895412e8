"""Detect and mask credentials. Encoded candidates are reported only if their structure parses."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import add_computed_columns, sanitize_text
from tickbars.llm.key_formats import (
    decode_base64,
    is_block_aligned,
    is_signed_jwt,
    detect_private_key_kind,
)

Span = tuple[str, int, int]
Finder = Callable[[str, int, int], Iterator[Span]]

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""

# Secret kinds detected by regex alone, mapped to (pattern, minimum secret length). Each pattern's
# capture group is the secret.
PATTERN_KINDS = {
    "assign": (
        re.compile(_ASSIGNMENT_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# The headers of a passphrase-protected key end with the cipher's initialization vector (RFC 1421).
_CIPHER_HEADERS_PATTERN = (
    r"[\s\\nr]+Proc-Type: 4,ENCRYPTED"
    r"[\s\\nr]+DEK-Info: [A-Z0-9-]+,(?P<vector>(?:[0-9A-Fa-f]{16}){1,2})"
)
_PEM_PATTERN = re.compile(
    rf"-----BEGIN (?P<label>[A-Z0-9 ]+)-----(?:{_CIPHER_HEADERS_PATTERN})?"
    r"(?P<body>[A-Za-z0-9+/=\s\\]+)-----END (?P=label)-----"
)
_WRAPPED_BASE64_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/])(?P<lines>(?:[A-Za-z0-9+/]{60,76}\r?\n[ \t]*)+)[A-Za-z0-9+/]*={0,2}"
)
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{8,}\.[\w-]+\.[\w-]{43,}))", re.ASCII
)
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{43,}={0,2}")
_HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{64,}")

# Every finding requires one of these patterns, so a single regex pass can prefilter the texts.
_CANDIDATE_PATTERN = "|".join(
    [_ASSIGNMENT_PATTERN, "AKIA", "-----BEGIN ", "[A-Za-z0-9+/_-]{24}"]
)


def scan_secrets(
    docs: DataFrame, text: str = "text", with_names: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` spans in code points (end exclusive).

    ``PATTERN_KINDS`` covers values assigned to names such as ``password``, cloud access key ids
    and long hex strings. The other kinds are validated by decoding: ``jwt`` by its header and
    signature length; ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key`` and
    ``openssh_key`` by their nested length fields. Keys may be PEM, bare base64 (single-line or
    wrapped), hex, or re-encoded PEM. A PEM key with cipher headers is an ``encrypted_key`` if its
    body is block-aligned. Certificates and public keys are not reported.

    With ``with_names``, an assignment's span runs from its name to the end of its value.

    Spans of different kinds may overlap. They are sorted by start, then by kind as listed above.
    Null or empty text produces no spans, and duplicate rows are scanned independently.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        spans = [[]] * len(texts)
        for index, value in _filter_candidate_texts(texts):
            spans[index] = find_secrets(value, with_names)
        return [spans]

    added_schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return add_computed_columns(docs, sanitize_text(text), added_schema, scan_batch)


def mask_secrets(
    docs: DataFrame, text: str = "text", mask: str = "<SECRET>"
) -> DataFrame:
    """Replace the spans found by ``scan_secrets`` with ``mask`` and add the count as ``n_secrets``.

    Overlapping spans are merged into one mask. Texts with no secrets, and nulls, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> tuple[list, list]:
        masked = texts.to_pylist()
        counts = [0] * len(texts)
        for index, value in _filter_candidate_texts(texts):
            segments = _split_around_spans(value, find_secrets(value))
            masked[index], counts[index] = mask.join(segments), len(segments) - 1
        return masked, counts

    input_col = F.when(F.col(text).isNotNull(), sanitize_text(text))
    return add_computed_columns(
        docs, input_col, f"`{text}` string, n_secrets long", mask_batch
    )


def find_secrets(text: str, with_names: bool = False) -> list[Span]:
    """Return all secret spans in one text, sorted as described in ``scan_secrets``."""
    spans = [
        (kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in PATTERN_KINDS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted([*spans, *_find_validated_secrets(text)], key=lambda span: span[1])


def _filter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _CANDIDATE_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _find_validated_secrets(text: str) -> Iterator[Span]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(match[1]):
            yield "jwt", *match.span(1)
    yield from _chain_finders(
        text, 0, len(text), _find_pem_keys, _find_wrapped_keys, _find_bare_keys
    )


def _chain_finders(text: str, start: int, end: int, *finders: Finder) -> Iterator[Span]:
    """Apply finders in priority order, each searching only the ranges not already matched."""
    if not finders:
        return
    for kind, span_start, span_end in finders[0](text, start, end):
        yield from _chain_finders(text, start, span_start, *finders[1:])
        yield kind, span_start, span_end
        start = span_end
    yield from _chain_finders(text, start, end, *finders[1:])


def _find_pem_keys(text: str, start: int, end: int) -> Iterator[Span]:
    for match in _PEM_PATTERN.finditer(text, start, end):
        data = decode_base64(match["body"])
        iv = bytes.fromhex(match["vector"] or "")
        if kind := detect_private_key_kind(data):
            yield kind, *match.span()
        elif match["label"].endswith("PRIVATE KEY") and is_block_aligned(data, iv):
            yield "encrypted_key", *match.span()


def _find_wrapped_keys(text: str, start: int, end: int) -> Iterator[Span]:
    """Find private keys in line-wrapped base64.

    The text after the full lines may be the key's last line or an unrelated word, so try both.
    """
    for match in _WRAPPED_BASE64_PATTERN.finditer(text, start, end):
        for encoded in (match["lines"].rstrip(), match[0]):
            if kind := _detect_decoded_key_kind(decode_base64(encoded)):
                yield kind, match.start(), match.start() + len(encoded)
                break


def _find_bare_keys(text: str, start: int, end: int) -> Iterator[Span]:
    for match in _BASE64_PATTERN.finditer(text, start, end):
        if kind := _detect_decoded_key_kind(decode_base64(match[0])):
            yield kind, *match.span()
        for hex_match in _HEX_PATTERN.finditer(text, *match.span()):
            if len(hex_match[0]) % 2 == 0 and (
                kind := _detect_decoded_key_kind(bytes.fromhex(hex_match[0]))
            ):
                yield kind, *hex_match.span()


def _detect_decoded_key_kind(data: bytes) -> str | None:
    pem_kinds = (
        kind for kind, _, _ in _find_pem_keys(data.decode("latin-1"), 0, len(data))
    )
    return detect_private_key_kind(data) or next(pem_kinds, None)


def _split_around_spans(text: str, spans: list[Span]) -> list[str]:
    """Return the text segments before, between and after spans, which must be sorted by start."""
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*segments, text[cursor:]]
