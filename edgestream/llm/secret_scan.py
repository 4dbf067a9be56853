"""Finding secrets in texts with regular expressions and an index of trigrams.

From each rule's expression a Boolean query over trigrams is derived: alternatives, each a set
of trigrams that every match must hold.  Posting rows say which of the wanted trigrams a text
has; intersecting them leaves the few texts in which a rule can match, and only these are
matched.  A rule without such trigrams is matched against every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .frames import numbered


@dataclass(frozen=True)
class Rule:
    """``group`` is the part that must have ``min_chars`` characters; 0 is the whole match."""
    name: str
    pattern: str
    group: int = 0
    min_chars: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams; a match holds all of at least one set.  None: no such sets."""
    ways = _extend([("", frozenset())], re._parser.parse(pattern))
    sets = [found | _trigrams(run) for run, found in ways]
    return sorted(set(sets), key=sorted) if all(sets) else None


def _trigrams(run: str) -> frozenset[str]:
    return frozenset(run[i:i + 3] for i in range(len(run) - 2))


def _extend(ways: list[tuple[str, frozenset[str]]], parsed) -> list[tuple[str, frozenset[str]]]:
    """Follow an expression: each way is the literal run it ends with and the trigrams so far."""
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            ways = [(run + chr(value).lower(), found) for run, found in ways]
        elif name == "SUBPATTERN":
            ways = _extend(ways, value[3])
        elif name == "BRANCH":
            ways = [w for option in value[1] for w in _extend(ways, option)]
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            ways = ways + _extend(ways, value[2])
        else:  # anything else ends the literal run
            ways = [("", found | _trigrams(run)) for run, found in ways]
        ways = list(dict.fromkeys(ways))
    return ways


def _pieces(text: Column, rule: Rule, number: int) -> Column:
    """Array of a rule's matches in order, each with the characters since the one before and its own."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    return F.when(text.rlike(rule.pattern), F.transform(pieces, lambda piece, place: F.struct(
        F.lit(number).alias("kind"), place.alias("place"), F.length(piece["gap"]).alias("gap"),
        F.length(piece["hit"]).alias("chars"), (F.length(piece["part"]) >= max(rule.min_chars, 1)).alias("good"))))


def _matches(texts: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """One narrow row for each match of ``rules``, by their numbers."""
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,chars:int,good:boolean>>")
    return texts.select("row", F.inline(F.concat(*[F.coalesce(_pieces(F.col("text"), r, i), none) for i, r in rules.items()])))


def _able(texts: DataFrame, queries: list[list[frozenset[str]]]) -> DataFrame:
    """The texts that hold all trigrams of some set, found by intersecting the trigrams' postings.

    The lengths of the posting lists tell the rarest trigram of each set.  A text without any of
    these is left out where it is read, so that few texts are sent to meet the intersection.
    """
    shared_dir(texts.sparkSession)
    sets = sorted({s for q in queries for s in q}, key=sorted)
    wanted = sorted(frozenset().union(*sets))
    lower = F.lower("text")
    postings = texts.select("row", F.explode(F.array_compact(F.array(
        *[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in wanted]))).alias("trigram")).checkpoint()
    sizes = {r["trigram"]: r["n"] for r in postings.groupBy("trigram").agg(F.count(F.lit(1)).alias("n")).collect()}
    rarest = sorted({min(sorted(s), key=lambda t: sizes.get(t, 0)) for s in sets})
    has = {t: F.max(F.col("trigram") == t) for t in wanted}
    able = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [has[t] for t in sorted(s)]) for s in sets])
    rows = postings.groupBy("row").agg(able.alias("able")).where("able").select("row")
    return texts.where(reduce(lambda a, b: a | b, [F.contains(lower, F.lit(t)) for t in rarest])).join(rows, "row")


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end) in order, kind being the rule's place in ``rules``.

    Positions count characters, ends are exclusive, and matches of one rule don't overlap.
    Null and empty texts have no secrets; repeated rows each get their own.  A column named
    ``secrets`` is replaced.
    """
    docs, row = numbered(docs.drop("secrets"))
    texts = docs.select(F.col(row).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    queries = {i: trigram_query(r.pattern) for i, r in enumerate(rules)}
    everywhere = {i: rules[i] for i, q in queries.items() if q is None}
    indexed = {i: rules[i] for i, q in queries.items() if q is not None}
    found = []
    if everywhere:
        found.append(_matches(texts, everywhere))
    if indexed:
        found.append(_matches(_able(texts, [queries[i] for i in indexed]), indexed))
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("chars", F.lit(0))).over(so_far).cast("int")  # the last piece has no match
    spans = reduce(DataFrame.unionByName, found).repartition("row").withColumn("end", end).where("good").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("chars")).alias("start"), "kind", "end"))).alias("secrets"))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return docs.join(spans.withColumnRenamed("row", row), row, "left").withColumn(
        "secrets", F.coalesce("secrets", nothing)).drop(row)


def redact(text: Column, secrets: Column) -> Column:
    """The text with every found span replaced by ``[secret]``; overlapping spans count as one."""
    step = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda s, x: F.when(
        x["end"] <= s["at"], s).otherwise(F.struct(x["end"].alias("at"), F.concat(
            s["out"], F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))),
            F.when(x["start"] < s["at"], F.lit("")).otherwise(F.lit("[secret]"))).alias("out"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, step).otherwise(text)
