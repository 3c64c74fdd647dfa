"""Personal data by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes and words that
announce an identifier. A local parser then expands each anchor to both sides and validates what
it finds. Every parser remembers how far it has read, so a text is read a bounded number of times,
also if it is one endless run of digits or at-signs.

Kinds and their patterns; matches of one kind never overlap, and one that fails its check is
skipped as a whole:

* ``email``: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
* ``ip``: four numbers of at most 255 joined by dots
* ``card``: 14 to 19 digits, single blanks or dashes between them, with a valid Luhn digit
* ``phone``: a plus sign and 10 to 15 digits, with blanks, dots, dashes or brackets between them
* ``url``: a web address that carries a user name or password
* ``account``: an IBAN with valid check digits, or the number after a word such as ``account no``
* ``secret``: the value after ``password=``, ``token =`` and the like, or an access key id

Null texts have no spans. Rows keep their count.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
BASE_KINDS = KINDS[:4]
# Words that announce an account number, and those that announce a secret.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")
ACCESS_KEY_CUE = "AKIA"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_URL = re.compile(r"://[^\s/@<>\"']+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s<>\"']*)?")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?i:(?:[ ]?(?:no|nr|number|id)\b\.?)?)\s{0,3}[:#=]?\s{0,3}([0-9](?:[ -]?[0-9]){5,19})(?![0-9A-Za-z])")
_SECRET_SIGN = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?")
_SECRET = re.compile(r"[^\s\"',;]{8,}")
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("scheme", 3))
    found.add_word(ACCESS_KEY_CUE, ("key", len(ACCESS_KEY_CUE)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for word in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """All spans as (start, kind, end) in code points, by start and then in the order of ``KINDS``."""
    spans: list[tuple[int, str, int]] = []
    read = dict.fromkeys((*KINDS, "value"), 0)
    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= read["card"]:
                match = _DIGITS.match(text, at)
                read["card"] = match.end()
                if match.end() - at >= 14:
                    digits = match.group().replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, "card", match.end()))
            if at >= read["ip"]:
                match = _NUMBERS.match(text, at)
                read["ip"] = match.end()
                parts = match.group().split(".")
                if len(parts) == 4 and all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in parts):
                    spans.append((at, "ip", match.end()))
        elif anchor == "at":
            start = at
            while start > read["email"] and text[start - 1] in _LOCAL:
                start -= 1
            match = _DOMAIN.match(text, at + 1) if start < at else None
            if match:
                spans.append((start, "email", match.end()))
                read["email"] = match.end()
            else:
                read["email"] = max(read["email"], at + 1)
        elif anchor == "plus":
            match = _PHONE.match(text, at)
            if match and 10 <= sum("0" <= c <= "9" for c in match.group()) <= 15:
                spans.append((at, "phone", match.end()))
        elif anchor == "scheme":
            start = at
            while start > max(read["url"], at - 12) and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            match = _USER_URL.match(text, at) if start < at else None
            if match:
                spans.append((start, "url", match.end()))
                read["url"] = match.end()
        elif anchor == "key":
            match = _ACCESS_KEY.match(text, at)
            if match and at >= read["secret"] and not (at and text[at - 1].isalnum()):
                spans.append((at, "secret", match.end()))
                read["secret"] = match.end()
        elif anchor == "secret":
            sign = _SECRET_SIGN.match(text, last + 1)
            match = _SECRET.match(text, sign.end()) if sign and sign.end() >= max(read["secret"], read["value"]) else None
            if match:
                read["value"] = match.end()
                if any("0" <= c <= "9" for c in match.group()):
                    spans.append((match.start(), "secret", match.end()))
                    read["secret"] = match.end()
        elif at >= read["account"] and not (at and text[at - 1].isalnum()):
            start = last + 1
            while start < min(len(text), last + 5) and text[start] in " :#=":
                start += 1
            match = _IBAN.match(text, start)
            if match and valid_iban(match.group()):
                spans.append((start, "account", match.end()))
                read["account"] = match.end()
            elif match := _ACCOUNT.match(text, last + 1):
                spans.append((match.start(1), "account", match.end()))
                read["account"] = match.end()
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def find_personal_data(docs: DataFrame, *, text: str = "text", name: str = "spans") -> DataFrame:
    """Add the spans of every text: an array of ``kind, start, end`` in code points, end exclusive."""
    columns = [f for f in docs.schema if f.name != name]
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*columns, T.StructField(name, T.ArrayType(span))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in find_spans(value.as_py() or "")] for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [f.name for f in schema])

    return docs.select(*[f.name for f in columns]).mapInArrow(find, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the number of spans of each base kind, their digest, and all spans as text."""
    found = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
