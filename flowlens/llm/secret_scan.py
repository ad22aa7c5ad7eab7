"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. From it follows which trigrams a matching text must
hold, as a Boolean query. Every block of texts gets an index from those trigrams to the
texts that hold them; a rule's query intersects the postings, and only the candidates are
searched with the expression. Rules that no trigram follows from search all texts.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.chunks import slices
from flowlens.llm.tables import read_table

# A clause is a list of alternatives, each a set of trigrams; one alternative of every
# clause must lie in a matching text.
Clause = frozenset[frozenset[str]]

# Literal strings followed at once while reading an expression.
MOST_STRINGS = 64

REPLACEMENT = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least_chars`` characters.

    Matches are taken leftmost and without overlap before their length is looked at.
    """

    kind: str
    pattern: str
    least_chars: int = 1
    group: int = 0
    any_case: bool = False

    @functools.cached_property
    def regex(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @functools.cached_property
    def query(self) -> list[Clause]:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.regex.finditer(text):
            start, end = match.span(self.group)
            if end - start >= self.least_chars:
                yield match.span()


# What may stand between the lines of a key: white space, escaped line ends, quotes and the like.
_BETWEEN = r"(?:\\+[nrt]?|[^A-Za-z0-9\\-]|-(?!----))*+"

# Fields of an encrypted key, such as DEK-Info, and the first line of its base64 body.
_KEY_STARTS = rf"(?:{_BETWEEN}[A-Za-z][A-Za-z-]*+:\x20*+[^\s\\]++)*+{_BETWEEN}[A-Za-z0-9+/]{{16}}"

# A key runs to the END line of its kind. Without one it runs to its last base64 line, which
# may be short. A header that prose mentions has no body.
_PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----(?:"
    rf"(?:{_KEY_STARTS}(?:[^-]|-(?!----))*+|[A-Za-z0-9+/=\s\\\"]*+)-{{5,}}END \1PRIVATE KEY-----"
    rf"|{_KEY_STARTS}[A-Za-z0-9+/]*+=*+(?:{_BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    r"(?:(?:\r?\n|\\+n)[\x20\t>]*+[A-Za-z0-9+/]++=*+(?![^\s\\\"'])(?!\x20)|\x20[A-Za-z0-9+/]++={1,2}(?!\S))?"
    r")?"
)

# Published formats of credentials; the first three are the base kinds.
RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least_chars=6,
        group=2,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least_chars=20),
    SecretRule("hex", r"[0-9a-f]+", least_chars=24),
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,255}"),
    SecretRule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("maps", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("payment", r"[rs]k_live_[0-9A-Za-z]{16,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    SecretRule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]++:[^\s/@]++@"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that the lower-case form of every matching text fulfils; none if nothing follows."""
    clauses: list[Clause] = []

    def close(strings: set[str]) -> set[str]:
        # Each string adds its trigrams; one that is too short says nothing.
        if all(len(string) >= 3 for string in strings):
            clauses.append(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))
        return {""}

    def exact(node: Iterable) -> set[str] | None:
        """All strings that a part matches, if they are few."""
        strings = {""}
        for op, value in node:
            if op is ops.LITERAL:
                own = {chr(value).lower()}
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
                own = {chr(v).lower() for _, v in value}
            elif op is ops.BRANCH:
                branches = [exact(branch) for branch in value[1]]
                own = None if None in branches else set().union(*branches)
            elif op is ops.SUBPATTERN:
                own = exact(value[-1])
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
                own = exact(value[2])
                own = own if own is None or value[0] else own | {""}
            else:
                return None
            if own is None or len(strings) * len(own) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in own}
        return strings

    def read(node: Iterable, strings: set[str]) -> set[str]:
        for part in node:
            own = exact([part])
            if own is not None and len(strings) * len(own) <= MOST_STRINGS:
                strings = {a + b for a in strings for b in own}
                continue
            strings = close(strings)
            op, value = part
            if op is ops.SUBPATTERN:
                strings = read(value[-1], strings)
            elif own is not None:
                strings = own
        return strings

    close(read(_parser.parse(pattern), {""}))
    return clauses


class TrigramIndex:
    """Which texts of a block hold each trigram that some rule asks for."""

    def __init__(self, texts: list[str], trigrams: Iterable[str]) -> None:
        self._size = len(texts)
        lower = [text.lower() for text in texts]
        self._postings = {
            trigram: np.fromiter((trigram in text for text in lower), bool, len(lower)) for trigram in trigrams
        }

    def candidates(self, query: list[Clause]) -> np.ndarray:
        """Numbers of the texts that fulfil every clause."""
        held = np.ones(self._size, bool)
        for clause in query:
            one = np.zeros(self._size, bool)
            for trigrams in clause:
                one |= np.logical_and.reduce([self._postings[t] for t in trigrams])
            held &= one
        return np.flatnonzero(held)


def find_spans(texts: list[str], rules: tuple[SecretRule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text, start, rule number and end of every secret, by start, then rule."""
    index = TrigramIndex(texts, {t for rule in rules for clause in rule.query for own in clause for t in own})
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, rule in enumerate(rules):
        for at in index.candidates(rule.query):
            found[at] += [(start, number, end) for start, end in rule.spans(texts[at])]
    return [sorted(own) for own in found]


def secret_spans(text: Column | str, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Array of the secrets of a text: kind, start and end in code points, by start, then rule."""

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [
                [{"kind": rules[number].kind, "start": start, "end": end} for start, number, end in own]
                for part in slices(value.as_py() for value in batch)
                for own in find_spans(part, rules)
            ]
            yield pa.array(rows, kind)

    return search(text)


def hide_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each secret replaced; overlapping ones are replaced as one."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(text: Column | str, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The text without its secrets; a text without any, or a missing one, is left as it is."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    hide_spans(own, spans) if spans else None
                    for part in slices(value.as_py() for value in batch)
                    for own, spans in zip(part, find_spans(part, rules))
                ],
                pa.string(),
            )

    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(redact(text), text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the secrets of every document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(of_kind, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
