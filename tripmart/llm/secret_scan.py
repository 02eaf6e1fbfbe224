"""Finding secrets by patterns, with a trigram index in front of them.

Each rule's pattern is read for texts that every match must hold. Their trigrams
form a Boolean query. The index has one posting column for each trigram that some
query names: which documents hold it. Intersecting the columns leaves a few
candidates, and only these are matched against the pattern. A rule whose matches
need hold no trigram scans every document.
"""

from __future__ import annotations

import functools
import operator
import re._constants as op
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import spans


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group ``value`` has ``least`` characters; a failing match is dropped."""

    kind: str
    pattern: str
    least: int = 1
    value: int = 0


BASE = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
_KEY_LABEL = r"[A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"(?:\s|\\[nrt])"  # line breaks may be escaped, as in JSON
# Up to the END line if no other such line comes first. A key that is cut off ends with its
# last line of base64; where lines were joined by spaces, long runs count as lines.
_KEY_BODY = (
    rf"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:{_BREAK}*+(?:[A-Za-z0-9+/]{{40,}}+={{0,2}}+|[A-Za-z0-9+/]++={{0,2}}+(?![^\r\n\\\"'])))*+)"
)
#: Further public token formats.
MORE = (
    Rule("private_key", rf"-----BEGIN {_KEY_LABEL}{_KEY_BODY}"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)


def required_texts(pattern: str) -> list[set[str]]:
    """Texts in lower case of which every match holds one, for each part of the pattern that fixes them.

    Literals in a row are joined. Choices and optional letters give alternatives.
    Anything else ends a row.
    """
    rows: list[set[str]] = [{""}]

    def read(items, rows: list[set[str]]) -> None:
        for kind, value in items:
            if kind is op.LITERAL:
                rows[-1] = {r + chr(value).lower() for r in rows[-1]}
            elif kind is op.SUBPATTERN and (inner := alternatives(value[3])):
                rows[-1] = {r + i for r in rows[-1] for i in inner}
            elif kind is op.BRANCH and (inner := set().union(*(a if (a := alternatives(v)) else {None} for v in value[1]))) and None not in inner:
                rows[-1] = {r + i for r in rows[-1] for i in inner}
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and (inner := alternatives(value[2])):
                rows[-1] = {r + i for r in rows[-1] for i in {"", *inner}}
            else:
                rows.append({""})

    def alternatives(items) -> set[str] | None:
        """All texts that ``items`` can match, if they are few and fixed."""
        inner: list[set[str]] = [{""}]
        read(items, inner)
        return inner[0] if len(inner) == 1 and len(inner[0]) <= 32 else None

    read(parser.parse(pattern.replace("(?i)", "")), rows)
    return [r for r in rows if min(map(len, r)) >= 3]


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """All of these must hold; each holds if one of its sets of trigrams is complete. Empty: nothing is required."""
    return [{frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in row} for row in required_texts(pattern)]


def _candidates(query: list[set[frozenset[str]]], posting: dict[str, Column]) -> Column:
    """Intersects the posting columns that a query names."""
    both, either = functools.partial(functools.reduce, operator.and_), functools.partial(functools.reduce, operator.or_)
    return both([either([both([posting[t] for t in sorted(grams)]) for grams in sorted(row, key=sorted)]) for row in query])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE) -> DataFrame:
    """Returns doc_id, text and ``spans`` for every document.

    Spans hold kind, start, end (code points, end exclusive) and match, by start
    and then in the order of the rules; those of one kind never overlap. A NULL or
    empty text has none. Repeated rows are each returned; other columns are left out.
    """
    return _scan(docs.select("doc_id", "text"), rules).select("doc_id", "text", "spans")


def _scan(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Adds ``spans`` to a table with a text column."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    grams = sorted({t for query in queries.values() for row in query for need in row for t in need})
    folded = docs.withColumn("folded", F.lower("text"))
    indexed = folded.withColumn("index", F.struct(*(F.contains("folded", F.lit(t)).alias(f"t{i}") for i, t in enumerate(grams)))) if grams else folded
    posting = {t: F.col("index")[f"t{i}"] for i, t in enumerate(grams)}
    none = F.array().cast(f"array<{spans.SPAN}>")
    found = []
    for rule in rules:
        whole = rule.pattern if rule.value else _long_only(rule)
        each = spans.matches(F.col("text"), whole, rule.kind)
        if rule.value:
            each = F.filter(each, functools.partial(_long_enough, rule))
        found.append(F.when(_candidates(queries[rule.kind], posting), each).otherwise(none) if queries[rule.kind] else each)
    merged = indexed.withColumn("spans", F.concat(*found)).drop("folded", "index")
    return merged.withColumn("spans", F.when(F.size("spans") > 1, spans.ordered(F.col("spans"), [r.kind for r in rules], by_start=True)).otherwise(F.col("spans")))


def _long_enough(rule: Rule, span: Column) -> Column:
    return F.length(F.regexp_extract(span["match"], rule.pattern, rule.value)) >= rule.least


def _long_only(rule: Rule) -> str:
    """A pattern that ends in a repeated letter class matches whole runs, so it may ask for the least length itself."""
    fixed = len(rule.pattern.split("[")[0])
    return f"{rule.pattern[:-1]}{{{rule.least - fixed},}}" if rule.least > 1 else rule.pattern


def redact(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets, all other columns unchanged."""
    rows = _scan(docs.select("text", F.struct("*").alias("row")), rules)
    clean = spans.redact(F.col("text"), F.col("spans"))
    return rows.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
