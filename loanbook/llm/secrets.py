"""Finds secrets in texts and confirms them by their structure.

Patterns alone report three kinds: ``assign`` (a password, token or key that is
assigned a value), ``access`` (cloud access key ids) and ``hex`` (long hex runs).
Encoded candidates are decoded and reported as a further kind only if their
structure holds:

- ``jwt``: a signed token whose header and claims are JSON objects, with an algorithm;
- ``der``: base64 or hex of an ASN.1 key whose nested lengths fill it exactly;
- ``ssh``: base64 of an SSH key blob, a chain of length-prefixed fields, or of an OpenSSH private key.

Base64 may be wrapped, also by line breaks written as a backslash and n. A key
ends where its own lengths say, whatever follows it.

A stretch of base64 is decoded once for each of the four places it can start at.
Every candidate in it is then read by its lengths alone, so the time grows with
the text also if it consists of nothing but beginnings of keys.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.scratch import documents

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "jwt", "der", "ssh")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A run of token characters that claims and a signature follow; each run is tried from its start only.
_JWT = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=(\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+))")
_HEADER = re.compile(r"\beyJ[A-Za-z0-9_-]")
#: How base64 of a sequence, of a blob that starts with the name of an SSH key type, and of an OpenSSH private key begins.
_KEY = re.compile(r"(?:M[A-I]|AAAA[A-K][GHWXmn23]|b3BlbnNzaC1rZXktdjEA)(?=[A-Za-z0-9+/]{10})")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
_SSH_TYPE = re.compile(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+$")
_OPENSSH = b"openssh-key-v1\0"
LEAST_BYTES = 24  # of an encoded key
MOST_FIELDS = 64  # of one level of a key; real ones have up to ten
_HEX_DER = re.compile(r"30[0-9a-fA-F]{46,}")


def _json_part(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_signed_token(text: str) -> bool:
    header, claims, signature = text.split(".")
    head = _json_part(header)
    return head is not None and isinstance(head.get("alg"), str) and _json_part(claims) is not None and (
        bool(signature) or head["alg"].lower() == "none")


def _fields(data: bytes, lo: int, hi: int) -> list[tuple[int, int, int]] | None:
    """Tag, start and end of consecutive ASN.1 values that fill ``data[lo:hi]`` exactly."""
    found: list[tuple[int, int, int]] = []
    while lo < hi:
        if lo + 2 > hi or len(found) == MOST_FIELDS:
            return None
        tag, size, lo = data[lo], data[lo + 1], lo + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or lo + wide > hi:
                return None
            size, lo = int.from_bytes(data[lo:lo + wide]), lo + wide
        if lo + size > hi:
            return None
        found.append((tag, lo, lo + size))
        lo += size
    return found


def is_der_key(data: bytes, lo: int = 0, hi: int | None = None) -> bool:
    """One sequence that fills the data and starts as keys do: with a version
    number and a number, key bytes or algorithm, or with an algorithm and a bit string."""
    outer = _fields(data, lo, len(data) if hi is None else hi)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _fields(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    (first, start, end), (second, *_) = inner[:2]
    if first == 0x02:
        return second in (0x02, 0x04, 0x30) and (end - start == 1 or len(inner) == 2)
    return first == 0x30 and second == 0x03 and (_fields(data, start, end) or [(0, 0, 0)])[0][0] == 0x06


def _der_end(data: bytes, lo: int) -> int:
    """Where the ASN.1 sequence at ``lo`` ends by its own length; 0 if no key starts like it."""
    if len(data) < lo + 7 or data[lo] != 0x30:
        return 0
    wide = data[lo + 1] & 0x7F if data[lo + 1] >= 0x80 else 0
    if wide > 4 or data[lo + 1] == 0x80 or data[lo + 2 + wide] not in (0x02, 0x30):
        return 0
    return lo + 2 + wide + (int.from_bytes(data[lo + 2:lo + 2 + wide]) if wide else data[lo + 1])


def _ssh_end(data: bytes, lo: int) -> int:
    """Where the SSH key at ``lo`` ends by the lengths of its fields; 0 if there is none."""
    def field(start: int) -> tuple[int, int] | None:
        end = start + 4 + int.from_bytes(data[start:start + 4])
        return (start + 4, end) if start + 4 <= len(data) and end <= len(data) else None

    def is_type(start: int, end: int) -> bool:
        return end - start <= 64 and bool(_SSH_TYPE.match(data[start:end]))

    if data.startswith(_OPENSSH, lo):
        end = lo + len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            end = (field(end) or (0, 0))[1] if end else 0
        keys = int.from_bytes(data[end:end + 4]) if end else 0
        if not 0 < keys <= MOST_FIELDS:
            return 0
        end += 4
        for _ in range(keys + 1):  # public keys, and the private ones together
            found = field(end)
            if not found:
                return 0
            end = found[1]
        return end
    kind = field(lo)
    if not kind or not is_type(*kind):
        return 0
    name, end, fields = data[kind[0]:kind[1]], kind[1], 0
    least = 4 if name == b"ssh-dss" else 3 if name.startswith(b"sk-ecdsa") else 1 if name.startswith(b"ssh-ed") else 2
    while fields < MOST_FIELDS and (found := field(end)) and not (fields >= least and (found[0] == found[1] or is_type(*found))):
        fields, end = fields + 1, found[1]
    return end if fields >= least else 0


class _Stretch:
    """Base64 from a place in a text on, over line breaks, as far as it goes."""

    def __init__(self, text: str, at: int) -> None:
        self.starts, self.before, lines, size = [], [], [], 0  # of each line: its place in the text and the characters before it
        while line := _BASE64.match(text, at):
            self.starts.append(at)
            self.before.append(size)
            lines.append(line[0])
            size, self.end = size + len(line[0]), line.end()
            gap = _BREAK.match(text, self.end)
            if not gap:
                break
            at = gap.end()
        self.encoded, self.data = "".join(lines), {}

    def decoded(self, at: int) -> tuple[bytes, int]:
        """The bytes that are encoded from some place before ``at`` on, and which of them ``at`` encodes."""
        line = bisect_right(self.starts, at) - 1
        char = self.before[line] + at - self.starts[line]
        first = char % 4
        if first not in self.data:
            part = self.encoded[first:len(self.encoded) - ((len(self.encoded) - first) % 4 == 1)]
            self.data[first] = base64.b64decode(part + "=" * (-len(part) % 4))
        return self.data[first], char // 4 * 3

    def place(self, at: int, size: int) -> int:
        """Where in the text the encoding of ``size`` bytes ends that starts at ``at``."""
        line = bisect_right(self.starts, at) - 1
        last = self.before[line] + at - self.starts[line] - (-size * 4 // 3) - 1
        line = bisect_right(self.before, last) - 1
        return self.starts[line] + last - self.before[line] + 1


def _encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    at, stretch = 0, None
    while start := _KEY.search(text, at):
        first, at = start.start(), start.start() + 1
        if stretch is None or first >= stretch.end:
            stretch = _Stretch(text, first)
        data, lo = stretch.decoded(first)
        kind = "der" if text[first] == "M" else "ssh"
        hi = _der_end(data, lo) if kind == "der" else _ssh_end(data, lo)
        if not lo + LEAST_BYTES <= hi <= len(data):
            continue
        end = stretch.place(first, hi - lo)
        if kind == "der" and not is_der_key(data, lo, hi):
            outer = _fields(data, lo, hi)
            at = end if outer and _fields(data, *outer[0][1:]) else at  # a certificate, say: what it holds is no key of its own
            continue
        padding = -(hi - lo) % 3
        at = end + padding if text.startswith("=" * padding, end) else end
        yield kind, first, at


def _signed_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    at = 0
    for run in _JWT.finditer(text):
        header = _HEADER.search(run[1])
        if header and run.start() + header.start() >= at and is_signed_token(run[1][header.start():] + run[2]):
            at = run.end(2)
            yield "jwt", run.start() + header.start(), at


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind; positions are code points, end exclusive."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += _signed_tokens(text) if "eyJ" in text else []
    found += _encoded_keys(text)
    found += [("der", *m.span()) for m in _HEX_DER.finditer(text) if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0]))]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), x)) for x in secret_spans(t.as_py() or "")] for t in batch.column(1)]
        yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, pa.list_(kind))})


def secret_scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: the secrets of its whole text, an array of
    (kind, start, end) that is empty for a null or clean text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        _scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [[(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans] for spans in batch.column(1).to_pylist()]
        base = [",".join(x for kind, x in r if kind in BASE_KINDS) for r in rows]
        yield pa.record_batch({
            "doc_id": batch.column(0),
            **{f"n_{k}": pa.array([sum(kind == k for kind, _ in r) for r in rows], pa.int64()) for k in BASE_KINDS},
            "base_sha256": pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]),
            "spans": pa.array([",".join(x for _, x in r) for r in rows])})


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many secrets of each pattern kind it holds, a digest of their places, and all spans."""
    found = secret_scan(documents(spark, data_dir))
    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(_joined, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
