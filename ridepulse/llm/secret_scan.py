"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure.

Three plain patterns catch assignments, access key ids and long hex strings.
Other secrets look like any run of base64 or hex, so a candidate is decoded and
parsed before it is reported: a key must be a DER structure whose nested lengths
all add up, or an OpenSSH structure of length-prefixed fields, and a signed token
must have a JSON header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.texts import values

#: In this order where spans start at the same place.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Lines of base64 as in a key file, or one run of base64 or hex characters.
_ENCODED = re.compile(
    r"(?<![A-Za-z0-9+/_-])"
    r"(?:(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]{1,76}={0,2}|[A-Za-z0-9+/_-]{40,}={0,2})"
)
# Where a key in base64 may begin, also after an escaped line break; its lines; and what may part them.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))(?:M[A-P]|b3BlbnNz|AAAA)")
_LINE = re.compile(r"([A-Za-z0-9+/]+)={0,2}")
_BREAK = re.compile(r"[ \t]*(?:(?:\r?\n|(?:\\+r)?\\+n)[ \t]*)+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

_SEQUENCE, _INTEGER, _BIT_STRING, _OCTET_STRING, _OBJECT_ID, _NULL = 0x30, 0x02, 0x03, 0x04, 0x06, 0x05


def _decoded(text: str) -> bytes | None:
    """The bytes of a hex or base64 string of either alphabet, if it is one."""
    text = re.sub(r"\s", "", text)
    if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", text):
        return bytes.fromhex(text)
    text = text.rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _is_der_key(data: bytes) -> bool:
    """Whether ``data`` is a private or public key of one of the usual DER layouts."""
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    fields = _elements(outer[0][1])
    if not fields:
        return False
    tags = [tag for tag, _ in fields]
    if len(tags) >= 6 and set(tags[:6]) == {_INTEGER}:  # version or modulus, exponents and primes
        return True
    if tags[:2] == [_INTEGER, _OCTET_STRING]:  # an elliptic curve key
        return len(fields[0][1]) == 1 and len(fields[1][1]) >= 20
    # An algorithm and a key of it; a private one has a version before them.
    rest = fields[1:] if tags[0] == _INTEGER else fields
    if len(rest) < 2 or rest[0][0] != _SEQUENCE or rest[1][0] not in (_OCTET_STRING, _BIT_STRING):
        return False
    algorithm = _elements(rest[0][1])
    return bool(algorithm) and algorithm[0][0] == _OBJECT_ID and len(rest[1][1]) >= 20


def _is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key, or fields with their lengths of which the first names a key type."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def _lines(text: str, at: int, least: int) -> tuple[bytes, dict[int, int]]:
    """Bytes of the base64 lines from ``at`` on, at least so many if there are, and where each line ends by characters so far."""
    lines, ends, count = [], {}, 0
    while count * 3 < least * 4 and (line := _LINE.match(text, at)):
        lines.append(line[1])
        count += len(line[1])
        ends[count] = line.end()
        if line.end() > line.end(1) or not (gap := _BREAK.match(text, line.end())):
            break
        at = gap.end()
    whole = "".join(lines)
    if len(whole) % 4 == 1:  # no bytes end here
        whole = whole[:-1]
    return base64.b64decode(whole + "=" * (-len(whole) % 4)), ends


def _ssh_sizes(data: bytes) -> Iterator[int]:
    """Sizes at which an OpenSSH key that starts ``data`` may end."""
    private = data.startswith(b"openssh-key-v1\0")
    at, fields, last = (15, 0, 5) if private else (0, 0, 0)
    while at + 4 <= len(data):
        if private and fields == 3:  # the number of public keys, which come before the private ones
            last = 4 + int.from_bytes(data[at : at + 4], "big")
            at, fields = at + 4, fields + 1
            continue
        at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields + 1
        if at <= len(data) and (fields == last + 1 if private else fields >= 2):
            yield at


def _key_at(text: str, start: int) -> tuple[int, str] | None:
    """End and kind of the key whose base64 starts here, in lines of any width. Its own lengths tell where it ends."""
    head, _ = _lines(text, start, 20)
    if len(head) < 20:
        return None
    if head[0] == _SEQUENCE:
        n = head[1] & 0x7F if head[1] & 0x80 else 0
        if n > 4 or head[2 + n] not in (_INTEGER, _SEQUENCE):
            return None
        sizes = [2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1])]
        data, ends = _lines(text, start, sizes[0])
        kind, confirmed = "der_key", _is_der_key
    elif head.startswith(b"openssh-key-v1\0") or head[4:].startswith((b"ssh-", b"ecdsa-", b"sk-")):
        data, ends = _lines(text, start, len(text))
        sizes, kind, confirmed = _ssh_sizes(data), "ssh_key", _is_ssh_key
    else:
        return None
    for size in sizes:
        if (end := ends.get(-(-size * 4 // 3))) and confirmed(data[:size]):
            return end, kind
    return None


def _is_signed(header: str) -> bool:
    data = _decoded(header)
    try:
        return data is not None and "alg" in (found := json.loads(data)) and isinstance(found, dict)
    except (ValueError, TypeError, RecursionError):
        return False


def secrets_in(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind; ends are exclusive. Kinds may overlap."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    keys, at = [], 0
    while m := _KEY_START.search(text, at):
        at = m.end()
        if key := _key_at(text, m.start()):
            at = key[0]
            keys.append((m.start(), *key))
    found += keys
    for m in _ENCODED.finditer(text):
        if any(start < m.end() and m.start() < end for start, end, _ in keys):
            continue
        data = _decoded(m[0])
        if data and _is_der_key(data):
            found.append((*m.span(), "der_key"))
        elif data and _is_ssh_key(data):
            found.append((*m.span(), "ssh_key"))
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in _SIGNED.finditer(text) if _is_signed(m[1])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_SPANS = "array<struct<start: int, end: int, kind: string>>"


def secret_spans(text: str | Column) -> Column:
    """The secrets of a text column as (start, end, kind) in characters; none for a null text."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}))
        for batch in batches:
            rows = [secrets_in(t or "") for t in values(batch)]
            yield pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in row] for row in rows], kind)

    return F.arrow_udf(scan, _SPANS)(F.col(text) if isinstance(text, str) else text)


def _hidden(text: str, spans: list[dict], mark: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def hide_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret, or run of overlapping ones, replaced by ``mark``. Other texts, nulls too, stay as they are."""

    def hide(texts: pa.Array) -> pa.Array:
        found = ((t, secrets_in(t or "")) for t in values(texts))
        return pa.array(
            [_hidden(t, [{"start": a, "end": b} for a, b, _ in s], mark) if s else t for t, s in found], pa.string()
        )

    return docs.withColumn(text, F.arrow_udf(hide, "string")(F.col(text)))
