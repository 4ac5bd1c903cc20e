"""Allowing and blocking web addresses by rules that are found through their rarest word.

A rule is a regular expression with the words (runs of ASCII letters and
digits) that any address it fits must contain.  Rules are indexed by the word
that is rarest among the addresses at hand.  Each address looks up its own words and
runs only the expressions it finds there, so the cost per address hardly
grows with the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlog.llm.columns import free_names

WORD = re.compile("[a-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TO_LOWER = str.maketrans(UPPER, LOWER)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The rules travel to every task.
MAX_RULES_BYTES = 64 << 20


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; of the rules that fit, the largest ``weight`` decides."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    weight: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, such as ``example.com/en/``; longer ones win."""
    host, slash, rest = site.partition("/")
    words = WORD.findall(host.translate(TO_LOWER))
    # The last word of a prefix that stops within a word may go on in the address.
    words += WORD.findall(re.sub("[A-Za-z0-9]+$", "", rest).translate(TO_LOWER))
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host.translate(TO_LOWER))}{re.escape(slash + rest)}"
    return UrlRule(site, verdict, pattern, tuple(words), len(site))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for a word anywhere in host or path, in either case."""
    return UrlRule(word, verdict, rf"(?ai)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), len(word))


def read_rules(table: DataFrame) -> list[UrlRule]:
    """Rules kept in a table of ``name``, ``verdict``, ``pattern``, ``words`` and ``weight``.

    ``words`` are words that any address the pattern fits must hold, in either case; with
    none (or null), every address tries the pattern.  A null ``weight`` is the length of the name.
    Rows without a name, verdict or pattern are left out, and repeated rows count once.
    """
    size = table.agg(F.sum(F.octet_length("pattern") + F.octet_length("name"))).first()[0] or 0
    _check_size(size)
    whole = table.select("name", "verdict", "pattern", "words", "weight").where("name is not null and verdict is not null and pattern is not null")
    return sorted(
        {
            UrlRule(r["name"], r["verdict"], r["pattern"], tuple(w.translate(TO_LOWER) for w in r["words"] or () if w), len(r["name"]) if r["weight"] is None else r["weight"])
            for r in whole.collect()
        },
        key=lambda r: (r.name, r.pattern),
    )


def _check_size(size: int) -> None:
    if size > MAX_RULES_BYTES:
        raise ValueError(f"rules of over {MAX_RULES_BYTES} bytes: judge with parts of them in turn")


def address_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column; both empty for a null or a url without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, ADDRESS, n), F.lit("")) for n in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def word_counts(address: Column, urls: DataFrame, words: Iterable[str]) -> dict[str, int]:
    """How many times each of the given words occurs in the addresses; at most one row per word comes back."""
    found = urls.select(F.explode(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")).alias("word"))
    return {r["word"]: r["count"] for r in found.where(F.col("word").isin(*words)).groupBy("word").count().collect()}


def index_rules(rules: list[UrlRule], counts: dict[str, int]) -> tuple[dict[str, list[UrlRule]], list[UrlRule]]:
    """Rules by their rarest word, and those without any word, which every address must try."""
    index, always = defaultdict(list), []
    for rule in rules:
        if rule.words:
            index[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(rule)
        else:
            always.append(rule)
    return dict(index), always


@cache
def expression(pattern: str) -> re.Pattern:
    """Compiled when an address first needs it, and kept for as long as the worker lives."""
    return re.compile(pattern)


def judge(address: str, index: dict[str, list[UrlRule]], always: list[UrlRule]) -> UrlRule | None:
    """The heaviest rule that fits; of equally heavy ones a blocking one, then the first by name."""
    tried = [*always, *(r for w in set(WORD.findall(address.translate(TO_LOWER))) for r in index.get(w, ()))]
    fits = [r for r in tried if expression(r.pattern).search(address)]
    return min(fits, key=lambda r: (-r.weight, r.verdict != "block", r.name), default=None)


def filter_urls(pages: DataFrame, sites: list[UrlRule], patterns: list[UrlRule], url_col: str = "url") -> DataFrame:
    """Judge every address by site rules and, where none fits, by pattern rules.

    Adds ``host``, ``path``, ``rule`` (the site rule that fits, else null),
    ``pattern`` (else the pattern rule, or null) and ``verdict``: that of the rule found, or
    ``allow``.  A null or malformed address has an empty host and path, fits
    no rule and is allowed.  Columns of these names are replaced.
    """
    rules = [*sites, *patterns]
    _check_size(sum(len(r.pattern) + len(r.name) for r in rules))
    host, path = address_parts(url_col)
    counts = word_counts(F.concat(host, path), pages, {w for r in rules for w in r.words}) if rules else {}
    indexes = [index_rules(group, counts) for group in (sites, patterns)]

    @F.pandas_udf("rule string, pattern string, verdict string")
    def verdicts(address: pd.Series) -> pd.DataFrame:
        out = []
        for a in address:
            site = judge(a, *indexes[0])
            pattern = None if site else judge(a, *indexes[1])
            found = site or pattern
            out.append((site and site.name, pattern and pattern.name, found.verdict if found else "allow"))
        return pd.DataFrame(out, columns=["rule", "pattern", "verdict"])

    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "pattern", "verdict"}]
    (found,) = free_names(pages, "judged")
    judged = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn(found, verdicts(F.concat("host", "path")))
    return judged.select(*kept, "host", "path", f"{found}.rule", f"{found}.pattern", f"{found}.verdict")
