"""Secrets in texts: keyword automaton, anchored patterns at its hits, and embedded checksums."""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclim.llm.texts import map_batches

#: Kinds of secrets, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "card", "token")

#: Words before an assigned secret, and prefixes of keys with a fixed form.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
PREFIXED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
    "card": re.compile("(?<![0-9A-Za-z])[3-6][0-9]{12,18}(?![0-9A-Za-z])"),
    "token": re.compile("(?<![0-9A-Za-z])(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def base62(number: int, length: int) -> str:
    digits = ""
    for _ in range(length):
        number, digit = divmod(number, 62)
        digits = BASE62[digit] + digits
    return digits


#: What a match must fulfil to be a secret.
HOLDS = {
    "assign": lambda m: len(m[2]) >= 12,
    "access": lambda m: len(m[0]) >= 18,
    "hex": lambda m: len(m[0]) >= 16,
    "card": lambda m: luhn(m[0]),
    "token": lambda m: base62(zlib.crc32(m[1].encode()), 6) == m[2],
}


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """Keywords in lower case with the kinds they announce. A run of
    hexadecimal digits announces itself by its first three."""
    found: dict[str, tuple[str, ...]] = {"akia": ("access",)}
    found |= {word: ("assign",) for word in ASSIGNED} | {prefix: ("token",) for prefix in PREFIXED}
    for digits in map("".join, product("0123456789abcdef", repeat=3)):
        found[digits] = ("hex", "card") if digits.isdigit() else ("hex",)
    words = ahocorasick.Automaton()
    for word, kinds in found.items():
        words.add_word(word, (len(word), kinds))
    words.make_automaton()
    return words


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then kind.

    Matches of one kind don't overlap: as in a search from the left, a match
    takes its characters even if it turns out to be no secret.
    """
    lower = text.lower()
    if len(lower) != len(text):  # some letters become two
        lower = "".join(c.lower() if c.isascii() else c for c in text)
    free, spans = dict.fromkeys(KINDS, 0), []
    for last, (length, kinds) in automaton().iter(lower):
        start = last - length + 1
        for kind in kinds:
            if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
                free[kind] = match.end()
                if HOLDS[kind](match):
                    spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of each text: ``id_column`` and ``secrets``, an array of ``start, end, kind``.

    - ``assign``: a value of 12 characters or more after password, secret,
      token or API key and a colon or equals sign.
    - ``access``: an access key id (AKIA...) of 18 characters or more.
    - ``hex``: 16 hexadecimal digits or more in lower case.
    - ``card``: a payment card number whose check digit holds.
    - ``token``: a code-host or package-host token whose embedded CRC-32 holds.

    Whole texts are read, whatever their length. A null or empty text has an
    empty array. Rows with a null or repeated id keep their rows; other columns
    are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def scanned(batch: pa.RecordBatch) -> dict:
        spans = [find_secrets(t) if t else [] for t in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "secrets": [[{"start": s, "end": e, "kind": k} for s, e, k in x] for x in spans]}

    kind = source.schema["id"].dataType.simpleString()
    found = map_batches(source, scanned, f"id {kind}, secrets array<struct<start: int, end: int, kind: string>>", "text")
    return found.withColumnRenamed("id", id_column)


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the keyword and pattern kinds, a digest of their spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
