"""Finding secrets in texts with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams: any
text the rule can match must contain all trigrams of at least one alternative.
``index_trigrams`` lists, for every trigram that some rule asks for, the documents
that contain it; ``candidates`` intersects these postings, and only candidates
are searched with the expression itself.  A rule without mandatory trigrams, such
as a run of hexadecimal digits, is searched in every text.

A null text counts as empty and has no secrets.  Rows that share a doc_id share
candidates, and each is searched in its own text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = "\0"
MOST_STRINGS = 200


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long a match's ``group`` must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _strings(nodes) -> set[str]:
    """The strings a parsed expression can match, with GAP for any part left open."""
    parts = []
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "SUBPATTERN":
            part = _strings(value[-1])
        elif name == "BRANCH":
            part = set().union(*map(_strings, value[1]))
        elif name == "MAX_REPEAT":
            least, most, inner = value
            part = _strings(inner) if least else {""}
            part |= _strings(inner) if most == 1 else set()
            part = part if most == 1 else {s + GAP for s in part}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            part = {chr(v) for _, v in value}
        else:
            part = {GAP}
        parts.append(part)
        if len(parts) > 1 and len(parts[-2]) * len(parts[-1]) > MOST_STRINGS:
            parts[-1] = {GAP}
        parts = [{a + b for a, b in product(*parts)}] if len(parts) > 1 else parts
    return parts[0] if parts else {""}


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Alternatives of which a match must contain one in full, in lower case; None if
    a match need not contain any trigram."""
    from re import _parser

    alternatives = set()
    for string in _strings(_parser.parse(pattern)):
        grams = {run[i:i + 3].lower() for run in string.split(GAP) for i in range(len(run) - 2)}
        if not grams:
            return None
        alternatives.add(frozenset(grams))
    return sorted(sorted(a) for a in alternatives if not any(b < a for b in alternatives))


def index_trigrams(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Postings of the trigrams that the rules ask for: rows of trigram and doc_id."""
    asked = sorted({gram for rule in rules for alternative in trigram_query(rule.pattern) or []
                    for gram in alternative})
    lowered = documents.select("doc_id", F.lower("text").alias("lowered"))
    found = [F.when(F.contains("lowered", F.lit(gram)), F.lit(gram)) for gram in asked]
    return lowered.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that may match, with the kinds of rule in ``may_hold``."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("grams"))
    kinds = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        if query:
            holds = [F.forall(F.array(*map(F.lit, grams)), lambda g: F.array_contains("grams", g))
                     for grams in query]
            kinds.append(F.when(F.exists(F.array(*holds), lambda x: x), F.lit(rule.kind)))
    return (held.select("doc_id", F.array_compact(F.array(*kinds)).alias("may_hold"))
            .where(F.size("may_hold") > 0))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's leftmost matches in order, without those whose group is too short.

    The lengths of matches and of the texts between them give the places."""
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("kept"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + F.char_length(s["gap"])
        end = start + F.coalesce(F.char_length(s["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.char_length(s["kept"]) >= rule.least,
                                                F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern),
                  F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step,
                              lambda s: s["found"])).otherwise(empty)


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row's doc_id with ``secrets``: kind, start and end (exclusive, in code
    points) of each match, by start and then in the order of ``rules``."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(index_trigrams(texts, rules), rules).withColumnRenamed("doc_id", "held_by")
    joined = texts.join(found, texts["doc_id"].eqNullSafe(found["held_by"]), "left")
    spans = []
    for rank, rule in enumerate(rules):
        search = _spans(F.col("text"), rule, rank)
        if trigram_query(rule.pattern):
            search = F.when(F.array_contains("may_hold", rule.kind), search)
        spans.append(F.coalesce(search, F.array()))
    return (joined.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
                .alias("secrets")))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
