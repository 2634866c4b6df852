"""Secrets in texts: pattern matches, and encoded keys and tokens confirmed by their structure.

Base matches are assignments to secret-like names, access key ids and long hexadecimal
runs. Beyond them, any long base64 or hexadecimal run is decoded and parsed: DER
structures must nest with exactly matching lengths, key encodings must start with a
known layout, and signed tokens must carry a JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: First characters of base64 that may hold a DER structure, an OpenSSH key or a whole key file.
ENCODED = re.compile(r"(?:M(?=[A-P])|b(?=3BlbnNzaC1rZXkt)|L(?=S0tLS1CRUdJT))(?=[A-Za-z0-9+/_-]{39})")
#: What may lie between two lines of base64: blanks and line breaks, also written ones as in JSON strings.
GAP = re.compile(r"(?:[\x20\t\r\n]|\\+[rnt])+")
#: Standard or URL-safe base64 over one or more lines; text may follow after it.
BASE64 = re.compile(rf"[A-Za-z0-9+/_-]+(?:{GAP.pattern}[A-Za-z0-9+/_-]+)*")
#: Lines of base64 with nothing but a line break between them.
PLAIN_LINES = re.compile(r"[A-Za-z0-9+/]+(?:\r?\n[A-Za-z0-9+/]+)*")
KEY_FILE_END = re.compile(rb"-----END [A-Z0-9 ]+-----(?:\r?\n)*")
LONG_HEX = re.compile(r"(?:[0-9a-f]{2}){24,}", re.I | re.A)
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
#: Markers of the binary OpenSSH private key layout.
OPENSSH = b"openssh-key-v1\0"

Span = tuple[int, int, int]


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size == 0x80 or size > 0x84:
            return None
        if size > 0x80:
            width = size - 0x80
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """A DER key with nested lengths that add up (PKCS#1, PKCS#8, encrypted PKCS#8, SEC 1), or an OpenSSH key."""
    if data.startswith(OPENSSH):
        return True
    outer = der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags == [0x30, 0x04]:  # encryption algorithm, encrypted key
        return _starts_with_identifier(inner[0][1])
    if tags[0] != 0x02 or len(inner[0][1]) != 1:  # version
        return False
    if tags[1] == 0x30:  # algorithm, then the wrapped key
        return len(tags) > 2 and tags[2] == 0x04 and _starts_with_identifier(inner[1][1])
    if tags[1] == 0x04:  # elliptic curve key
        return len(inner[1][1]) in (20, 24, 28, 32, 48, 66)
    return len(tags) >= 6 and set(tags[:6]) == {0x02}  # numbers of an RSA or DSA key


def _starts_with_identifier(data: bytes) -> bool:
    items = der_items(data)
    return bool(items) and items[0][0] == 0x06


def is_signed_token(text: str) -> bool:
    """Header and payload are JSON objects, and the header names an algorithm."""
    try:
        header, payload = (json.loads(decode_base64(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(payload, dict) and isinstance(header.get("alg"), str)


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding and line breaks."""
    text = re.sub(r"[\r\n=]", "", text).translate(str.maketrans("-_", "+/"))
    if len(text) % 4 == 1:
        raise binascii.Error("incomplete base64")
    return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)


def openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH key that ``data`` starts with; 0 if it is cut off."""
    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    for _ in range(keys + 1):  # public keys, private part
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if at <= len(data) else 0


def encoded_key_end(text: str, start: int) -> int:
    """End of the base64 from ``start`` on that encodes a private key or a file with one; 0 if it encodes neither."""
    head = decode_base64(text[start:start + 40])
    if head[0] == 0x30 and head[2 + (head[1] & 0x7F if head[1] > 0x80 else 0):][:1] not in (b"\x02", b"\x30"):
        return 0
    run = BASE64.match(text, start)[0]
    digits = GAP.sub("", run)
    data = decode_base64(digits[:len(digits) - (len(digits) % 4 == 1)])
    if data.startswith(OPENSSH):
        size = openssh_size(data)
        if not size:
            return PLAIN_LINES.match(text, start).end()
    elif data[0] == 0x30:
        width = data[1] & 0x7F if data[1] > 0x80 else 0
        size = 2 + width + (int.from_bytes(data[2:2 + width], "big") if width else data[1])
        if not is_private_key(data[:size]):
            return 0
    else:
        ends = [m.end() for m in KEY_FILE_END.finditer(data)]
        size = ends[-1] if ends else len(data)
        if not key_spans(data[:size].decode("latin-1")):
            return 0
    needed, at = -(-size * 4 // 3), 0
    for gap in GAP.finditer(run):
        if needed <= gap.start() - at:
            break
        needed -= gap.start() - at
        at = gap.end()
    end = start + at + needed
    return end + len(text[end:end + 2]) - len(text[end:end + 2].lstrip("="))


def key_spans(text: str) -> list[Span]:
    """Start, kind and end of private keys in base64."""
    spans, done = [], 0
    for match in ENCODED.finditer(text):
        start = match.start()
        inside = start and re.match(r"[A-Za-z0-9+/]", text[start - 1]) and not re.search(r"\\[rnt]\Z", text[max(start - 2, 0):start])
        if start >= done and not inside and (end := encoded_key_end(text, start)):
            spans.append((start, 4, end))
            done = end
    return spans


def base_spans(text: str) -> list[Span]:
    """Start, kind and end of the pattern matches."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def confirmed_spans(text: str) -> list[Span]:
    """Start, kind and end of encoded secrets that parse as what they claim to be."""
    spans = []
    if "eyJ" in text:
        spans += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return spans + key_spans(text) + [(m.start(), 4, m.end()) for m in LONG_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0]))]


def describe(spans: list[Span]) -> str:
    """kind:start:end of each span, in order of start and kind, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(set(spans)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts per base kind, the digest of the base spans, and all spans.

    Offsets count code points; ends are exclusive. NULL and empty texts have no spans.
    Repeated rows and NULL ids pass through, other columns are ignored, and every row is
    handled on its own, so there is no shuffle.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, range(3)), hashlib.sha256(describe(base).encode()).hexdigest(),
                             describe(base + confirmed_spans(text))))
            arrays = [pa.array(values) for values in zip(*rows)] if rows else []
            if arrays:
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[id_col, *columns])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
