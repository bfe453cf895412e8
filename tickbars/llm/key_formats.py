"""Structural validation of private keys and signed tokens."""

import base64
import binascii
import json
import re

# ASN.1 tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING_DEPTH = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Minimum signature length in bytes for each JSON Web Signature algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
    "EdDSA": 64,
    **{f"{padding}{bits}": 128 for padding in ("RS", "PS") for bits in (256, 384, 512)},
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring literal and escaped line breaks.

    Return empty bytes if the text cannot be decoded.
    """
    encoded = re.sub(r"\\[nr]|[\s=]", "", text)
    try:
        return base64.b64decode(encoded + "=" * (-len(encoded) % 4), altchars=b"-_")
    except (binascii.Error, ValueError):
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key format that matches the entire input, or None."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_body(data[len(_OPENSSH_MAGIC) :]) else None
    outer = _parse_der_elements(data)
    if not outer or len(outer) > 1 or outer[0][0] != _SEQUENCE or not outer[0][1]:
        return None
    tags, contents = zip(*_parse_der_elements(outer[0][1]))
    has_version = tags[0] == _INTEGER and contents[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "rsa_key"
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa_key"
    if (
        has_version
        and tags[1:2] == (_OCTETS,)
        and contents[0] == b"\1"
        and len(contents[1]) >= 20
    ):
        return "ec_key"
    if (
        has_version
        and tags[1:3] == (_SEQUENCE, _OCTETS)
        and _is_algorithm_identifier(contents[1])
    ):
        return "pkcs8_key"
    if tags == (_SEQUENCE, _OCTETS) and _is_cipher_identifier(contents[0]):
        return "encrypted_key"
    return None


def is_block_aligned(data: bytes, iv: bytes) -> bool:
    """Check for two or more complete cipher blocks, using the IV length as the block size."""
    return 0 < len(iv) < len(data) and len(data) % len(iv) == 0


def is_signed_jwt(text: str) -> bool:
    """Check whether ``header.claims.signature`` has the structure of a signed JSON Web Token."""
    header, claims, signature = map(decode_base64, text.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    min_length = _SIGNATURE_BYTES.get(algorithm) if isinstance(algorithm, str) else None
    return bool(claims) and min_length is not None and len(signature) >= min_length


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Parse DER into ``(tag, content)`` pairs; return None on bad lengths or excessive nesting."""
    elements, offset = [], 0
    while offset < len(data):
        if offset + 2 > len(data) or depth > _MAX_NESTING_DEPTH:
            return None
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            end = offset + (length & 0x7F)
            length = int.from_bytes(data[offset:end], "big")
            offset = end
        if offset + length > len(data):
            return None
        content = data[offset : offset + length]
        offset = offset + length
        if (
            tag & _DER_CONSTRUCTED_BIT
            and _parse_der_elements(content, depth + 1) is None
        ):
            return None
        elements.append((tag, content))
    return elements


def _is_algorithm_identifier(identifier: bytes) -> bool:
    return identifier[:1] == bytes([_OBJECT_ID])


def _is_cipher_identifier(identifier: bytes) -> bool:
    """Check for an OID plus a parameter sequence, which distinguishes ciphers from digests."""
    return [tag for tag, _ in _parse_der_elements(identifier)] == [
        _OBJECT_ID,
        _SEQUENCE,
    ]


def _is_openssh_body(data: bytes) -> bool:
    """Validate the layout: cipher, KDF, KDF options, key count of one, public key, private key."""

    def skip_fields(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        return offset

    offset = skip_fields(0, 3)
    return data[offset : offset + 4] == b"\0\0\0\1" and skip_fields(
        offset + 4, 2
    ) == len(data)
