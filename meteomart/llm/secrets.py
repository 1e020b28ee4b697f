"""Secrets in texts: known patterns, and random strings that a tokenizer can't shorten."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

#: How a byte-level vocabulary cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
PART = re.compile(r"[A-Za-z0-9]+")
LEAST_RANDOM = 16
#: Prose has about four characters a token, random letters and digits fewer than two.
MOST_CHARS_PER_TOKEN = 2.2
#: For letters of one case, as long words of languages that the vocabulary knows less well come down to two.
MOST_IN_WORDS = 2.0
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Parts up to this length can stand inside a random string by chance, whatever they spell.
SHORT_PART = 3

#: Lengths in hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def random_parts(value: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Start and end of what looks random in a run of letters, digits and separators.

    That is the whole run, or else each stretch of it between the words and
    numbers of a name. A part is a word if the vocabulary covers it in few
    tokens. Digests are not random.
    """
    if len(value) in DIGEST_LENGTHS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        return []
    parts = [(m.start(), m.end(), len(encoding.encode_ordinary(m[0])), WORD.fullmatch(m[0]) is not None) for m in PART.finditer(value)]

    def few_chars_a_token(some: list[tuple[int, int, int, bool]]) -> bool:
        most = MOST_IN_WORDS if all(word for *_, word in some) else MOST_CHARS_PER_TOKEN
        return sum(e - s for s, e, *_ in some) < most * sum(n for _, _, n, _ in some)

    odd = [k for k, p in enumerate(parts) if p[2] > 1 and few_chars_a_token([p]) and not value[p[0] : p[1]].isdigit()]
    if odd and few_chars_a_token(parts):
        return [(0, len(value))]
    stretches: list[list[int]] = []
    for k in odd:
        if stretches and all(e - s <= SHORT_PART for s, e, *_ in parts[stretches[-1][1] + 1 : k]):
            stretches[-1][1] = k
        else:
            stretches.append([k, k])
    spans = [(parts[a][0], parts[b][1]) for a, b in stretches if few_chars_a_token(parts[a : b + 1])]
    return [(s, e) for s, e in spans if e - s >= LEAST_RANDOM]


def blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with spaces in place of ``spans``, so that all else keeps its position."""
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            out += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*out, text[at:]])


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of every secret, by start and then kind.

    Patterns match from the left without overlap within a kind. Random
    strings are added where neither a pattern nor a UUID has matched.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    rest = blanked(text, [(s, e) for _, s, e in found] + [m.span() for m in UUID.finditer(text)])
    for m in CANDIDATE.finditer(rest):
        found += [("random", m.start() + s, m.start() + e) for s, e in random_parts(m[0], encoding)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def scan_secrets(docs: DataFrame, ranks: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Numbers and places of the secrets in every text; null texts have none.

    One row for each row of ``docs``: ``id_column``, ``n_assign``,
    ``n_access``, ``n_hex``, ``n_random``, ``base_sha256`` (a digest of the
    pattern matches) and ``spans`` (all). ``ranks`` is the path of a tiktoken
    rank file on the driver.
    """
    with open(ranks, "rb") as f:
        table = f.read()
    kind = docs.schema[id_column].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(table)
        for b in batches:
            all_spans = [find_secrets(t.as_py() or "", encoding) for t in b.column(1)]
            numbers = [pa.array([sum(s[0] == k for s in spans) for spans in all_spans], pa.int64()) for k in KINDS]
            base = [joined([s for s in spans if s[0] != "random"]) for spans in all_spans]
            digests = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string())
            columns = [b.column(0), *numbers, digests, pa.array([joined(s) for s in all_spans], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    schema = f"id {kind}, {', '.join(f'n_{k} bigint' for k in KINDS)}, base_sha256 string, spans string"
    return docs.select(id_column, text).mapInArrow(each, schema).withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, by the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")
