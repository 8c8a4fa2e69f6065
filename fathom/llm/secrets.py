"""Find credentials in texts.

A keyword automaton (Aho-Corasick) walks each text once. Only where one of its keywords occurs
is the anchored pattern of that credential tried. Token formats that embed a checksum are
reported only when the checksum is right. Runs of hexadecimal digits have no keyword, so a
plain scan finds them.

Null texts count as empty and give no spans. Texts are read whole. Spans of different kinds
may overlap; spans of one kind never do.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.columns import text_function
from fathom.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A prefix, 30 random characters and the CRC-32 of those in 6 digits of base 62.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("spans", pa.list_(_SPAN)), ("redacted", pa.string())])


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def base_62(number: int, digits: int) -> str:
    out = ""
    for _ in range(digits):
        number, rest = divmod(number, 62)
        out = BASE_62[rest] + out
    return out


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every credential in ``text``, in listing order."""
    found = []
    # Lower-casing the UTF-8 bytes changes A-Z only, so positions stay those of the text.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in _keywords().iter(lowered))
    free = {"assign": 0, "access": 0, "github": 0, "npm": 0}
    for start, kind in hits:
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[1]) >= 8
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and match.end() - start >= 16
        else:
            match = CHECKED.match(text, start)
            good = match and base_62(zlib.crc32(match[1].encode()), 6) == match[2]
        if match:
            free[kind] = match.end()
        if good:
            found.append((start, kind, match.end()))
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def redact(text: str, spans: list[tuple[int, str, int]], mark: str = "[secret]") -> str:
    """``text`` with every stretch covered by spans replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _evaluate(texts: list[str]):
    for text in texts:
        spans = find_spans(text)
        yield {
            "spans": [{"kind": k, "start": s, "end": e} for s, k, e in spans],
            "redacted": redact(text, spans) if spans else None,
        }


#: Column function: a text to its ``spans`` (code points, end exclusive) and, where it has any,
#: its ``redacted`` form.
scan_text = text_function(_evaluate, _FOUND)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with credentials in ``text_col`` replaced by ``[secret]``; all rows stay.

    A column ``n_chars`` is brought up to date where the text changed.
    """
    redacted = docs.withColumn("__found", scan_text(F.col(text_col)))
    clean = F.col("__found.redacted")
    columns = {text_col: F.coalesce(clean, F.col(text_col))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(clean.isNull(), F.col("n_chars")).otherwise(
            F.length(clean).cast(docs.schema["n_chars"].dataType)
        )
    return redacted.withColumns(columns).drop("__found")


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, the list of spans and its digest."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.col("found.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")

    return docs.select("doc_id", scan_text("text").alias("found")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listing(F.filter(spans, lambda s: s.kind.isin(*BASE_KINDS))), 256).alias(
            "base_sha256"
        ),
        _listing(spans).alias("spans"),
    )
