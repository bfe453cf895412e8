"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import base64
import re
import textwrap
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows
from tests.llm.odd_corpus import collect_row_counts, create_docs_df
from tickbars.llm.key_formats import detect_private_key_kind
from tickbars.llm.queries import document_secrets
from tickbars.llm.secret_scan import find_secrets, mask_secrets, scan_secrets

ASSIGNMENT = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def plain_spans(text: str, group: int = 1) -> list[tuple]:
    matches = [
        (match.start(group), rank, kind, match.end(1))
        for rank, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def fields(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{textwrap.fill(encode_base64(data), 64)}\n-----END {label}-----"


def encode_encrypted_pem(ciphertext: bytes, label: str = "RSA PRIVATE KEY") -> str:
    headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
    return encode_pem(ciphertext, label).replace("\n", headers, 1)


def make_jwt(header: bytes, signature: bytes) -> str:
    parts = (header, b'{"sub":"nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_OID = encode_der(0x06, b"\x2b\x65\x70")
OPENSSH_HEADER = b"openssh-key-v1\0" + fields(b"none", b"none", b"") + b"\0\0\0\1"
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, b"made up!" * 5)] * 8
    ),
    "dsa_key": encode_der(
        0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, b"made up!" * 5)] * 5
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, b"made up!" * 4),
        encode_der(0xA0, ALGORITHM_OID),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        encode_der(0x30, ALGORITHM_OID),
        encode_der(0x04, b"made up!" * 4),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, ALGORITHM_OID, encode_der(0x30)),
        encode_der(0x04, b"made up!" * 6),
    ),
    "openssh_key": OPENSSH_HEADER + fields(b"a", b"b"),
}
TOKEN = make_jwt(b'{"alg":"HS256"}', b"made up!" * 4)


def test_detects_keys_in_every_encoding(spark):
    cases = [("jwt", TOKEN)]
    for kind, key in KEYS.items():
        pem = encode_pem(key)
        escaped = pem.replace("\n", "\\n")
        encodings = (
            pem,
            escaped,
            encode_base64(key),
            key.hex().upper(),
            encode_base64(pem.encode()),
        )
        cases += [(kind, encoded) for encoded in encodings]
    scanned = scan_secrets(
        create_docs_df(spark, [f"🙂 ({encoded}) end" for _, encoded in cases])
    )
    expected = [
        [(kind, 3, 3 + len(encoded)), *plain_spans(f"   {encoded}")]
        for kind, encoded in cases
    ]
    assert collect_sorted_rows(scanned.select("doc_id", "secrets")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("width", [60, 64, 76])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    "])
def test_detects_multiline_keys_without_pem_headers(width, line_break):
    for kind, key in KEYS.items():
        for data in (key, encode_pem(key).encode()):
            encoded = line_break.join(textwrap.wrap(encode_base64(data), width))
            for suffix in ("", "\n", "\nthen more"):
                assert find_secrets(f"key:\n{encoded}{suffix}") == [
                    (kind, 5, 5 + len(encoded))
                ]


def test_detects_encrypted_pem_keys_by_cipher_blocks():
    pem = encode_encrypted_pem(b"made up!" * 20)
    for encoded in (pem, pem.replace("\n", "\\n"), encode_base64(pem.encode())):
        assert find_secrets(encoded) == [("encrypted_key", 0, len(encoded))]


def test_detects_key_after_large_base64_attachment():
    attachment = base64.encodebytes(b"made up!" * 300_000).decode()
    key = encode_pem(KEYS["ec_key"])
    text = f"{attachment}\n{key}"
    assert find_secrets(text) == [("ec_key", len(text) - len(key), len(text))]


@pytest.mark.parametrize(
    "text",
    [
        encode_encrypted_pem(b"made up!" * 21),
        encode_encrypted_pem(b""),
        encode_encrypted_pem(b"made up!" * 20, "MESSAGE"),
        encode_pem(KEYS["rsa_key"][:-1]),
        encode_pem(KEYS["rsa_key"] + b"\0"),
        encode_pem(KEYS["openssh_key"] + b"\0"),
        encode_pem(
            encode_der(
                0x30,
                encode_der(0x02, b"\0"),
                b"\x30\x02\x06\x09",
                encode_der(0x04, b"made up!" * 4),
            )
        ),
        encode_pem(
            encode_der(
                0x30, encode_der(0x30, ALGORITHM_OID), encode_der(0x03, b"made up!" * 4)
            ),
            "PUBLIC KEY",
        ),
        encode_base64(b"an ordinary sentence that merely happens to be encoded"),
        make_jwt(b'{"alg":"none"}', b"made up!" * 4),
        make_jwt(b'{"alg":"RS256"}', b"made up!" * 4),
        make_jwt(b'{"alg":["HS256"]}', b"made up!" * 4),
        make_jwt(b'{"alg":"HS256"', b"made up!" * 4),
    ],
    ids=range(13),
)
def test_reports_no_false_positives(text):
    assert find_secrets(text) == []


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 30), st.binary(max_size=3))
def test_parser_handles_corrupted_keys(key, offset, replacement):
    assert detect_private_key_kind(key[:offset] + replacement + key[offset + 1 :]) in {
        None,
        *KEYS,
    }


def test_pattern_matches_are_leftmost_and_non_overlapping(spark):
    texts = [
        "PassWord : 'hunter22' token=short secret=token=abcdef apikey\"=\"a.b-c_d",
        "token=token = abcdefg ſecret=abcdefg toKen=abcdefg token\t=abcdefg".replace(
            "K", "\u212a"
        ),
        "é AKIA" + "A" * 15 + " AKIAAKIA" + "0" * 12 + " " + "f" * 23 + "G" + "0" * 24,
        "api_key=AKIA" + "1" * 24,
        "passwd=" + "ab" * 12,
    ]
    scanned = scan_secrets(create_docs_df(spark, texts)).select("doc_id", "secrets")
    assert collect_sorted_rows(scanned) == list(enumerate(map(plain_spans, texts)))


def test_report_matches_reference_on_edge_case_corpus(spark, corpus_dir, corpus):
    expected = Counter()
    for row in corpus:
        spans = plain_spans(row["text"] or "", group=0)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, _, _ in REFERENCE_PATTERNS
        )
        expected[
            row["doc_id"], *counts, sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert collect_row_counts(document_secrets(spark, corpus_dir)) == expected


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    cases = [
        ("🙂 PassWord : 'hunter22' token=short", (1, 0, 0), "assign:2:22"),
        (f'token = "{"ab" * 12}"', (1, 0, 1), "assign:0:33,hex:9:33"),
        ("api_key=AKIA" + "1" * 24, (1, 1, 1), "assign:0:36,access:8:36,hex:12:36"),
        ("0" * 23 + "apikey=madeup", (1, 0, 1), "hex:0:24,assign:23:36"),
        (None, (0, 0, 0), ""),
    ]
    create_docs_df(spark, [text for text, _, _ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(document_secrets(spark, str(tmp_path))) == [
        (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        for doc_id, (_, counts, serialized) in enumerate(cases)
    ]


def test_merges_overlapping_secrets_into_one_mask(spark):
    texts = [f"token={TOKEN} and {'ab' * 20}!", "nothing here", "", None]
    assert collect_sorted_rows(mask_secrets(create_docs_df(spark, texts))) == [
        (0, "token=<SECRET> and <SECRET>!", 2),
        (1, "nothing here", 0),
        (2, "", 0),
        (3, None, 0),
    ]
