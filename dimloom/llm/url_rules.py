"""Filtering web addresses by host rules and by indexed pattern rules.

A host rule names a host and the start of a path; it covers all subdomains and
the longest that fits decides. Addresses that no host rule covers are checked
against patterns: each is filed under its rarest literal word, counted over all
addresses, so an address runs only the regular expressions filed under its words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.llm.texts import map_texts

# Verdict and host with path start.
HOST_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
# Words of gambling, adult, piracy and pharmacy pages, wherever they stand in an address.
BLOCK_WORDS = ["casino", "poker", "roulette", "blackjack", "jackpot", "gambling", "betting", "sportsbook", "bookmaker",
               "porn", "porno", "xxx", "hentai", "milf", "camgirls", "warez", "viagra", "cialis", "levitra"]
# Words that also stand in titles of harmless pages; they count in a host or as a whole path segment.
BLOCK_SITES = ["bet", "bets", "slots", "wager", "adult", "adults", "sex", "sexy", "nude", "nudes", "escort", "escorts", "erotic",
               "pills", "meds", "steroids", "ad", "ads", "adserver", "adserv", "advert", "adverts", "banners", "popunder",
               "spam", "spammer", "linkfarm", "clickbait"]
# "*" stands for any text, "^" for the edge of a word; a pattern after "||" must fit the host.
BLOCK_PATTERNS = [*(f"^{w}^" for w in BLOCK_WORDS), *(f"||^{w}^" for w in BLOCK_SITES), *(f"/{w}/" for w in BLOCK_SITES),
                  "/torrent/*.torrent", "/wp-login.php", "/cgi-bin/*.cgi", "/calendar/*/day/", "?phpsessid=", "&sessionid="]
_PARTS = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}


def read_patterns(path: str) -> list[str]:
    """Patterns from a text file, one a line; blank lines and those after "#" are left out."""
    with open(path, encoding="utf-8") as f:
        return [line for raw in f if (line := raw.strip()) and not line.startswith("#")]


def literal_words(pattern: str) -> list[str]:
    """Words that stand whole in every address the pattern fits."""
    return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern.lower())


class UrlRules:
    """Host rules and patterns, ready to judge addresses."""

    def __init__(self, host_rules: Sequence[tuple[str, str]], patterns: Sequence[str], frequency: dict[str, int]):
        self.hosts: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in host_rules:
            host, slash, path = rule.partition("/")
            self.hosts.setdefault(host, []).append((slash + path, rule, verdict))
        self.filed: dict[str, list[tuple[re.Pattern, bool]]] = {}
        for p in patterns:
            if not (words := literal_words(p)):
                raise ValueError(f"pattern {p!r} has no whole word to file it under")
            rarest = min(words, key=lambda w: (frequency.get(w, 0), w))
            text = p.lower().removeprefix("||")
            regex = re.compile("".join(_PARTS.get(c) or re.escape(c) for c in text), re.S)
            self.filed.setdefault(rarest, []).append((regex, p.startswith("||")))

    def __call__(self, url: str | None) -> tuple[str, str, str | None, str]:
        """``(host, path, rule, verdict)`` of one address."""
        _, found, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub(r"[A-Z]+", lambda m: m[0].lower(), host)
        fits, parent = [], host
        while parent:
            fits += [(len(rule), rule, verdict) for start, rule, verdict in self.hosts.get(parent, ())
                     if path.startswith(start)]
            parent = parent.partition(".")[2]
        if fits:
            return host, path, *max(fits)[1:]
        lower = (url or "").lower()
        blocked = any(p.search(host if in_host else lower) for w in set(re.findall(r"[a-z0-9]+", lower))
                      for p, in_host in self.filed.get(w, ()))
        return host, path, None, "block" if blocked else "allow"


def judge_urls(pages: DataFrame, url_col: str = "url", host_rules: Sequence[tuple[str, str]] = HOST_RULES,
               patterns: Sequence[str] = BLOCK_PATTERNS, keep=None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the host ``rule`` that decided (if any) and
    ``verdict``, allow or block. A missing or relative address has an empty host
    and path, and is allowed unless a pattern fits it. Of host rules that fit, the longest
    decides, and of equally long ones the last by alphabet."""
    words = sorted({w for p in patterns for w in literal_words(p)})
    seen = (pages.select(F.explode(F.array_distinct(F.split(F.lower(F.col(url_col)), "[^a-z0-9]+"))).alias("word"))
            .where(F.col("word").isin(words)).groupBy("word").count())
    frequency = {r["word"]: r["count"] for r in seen.collect()}  # one row per word of the rules

    def make():
        judge = UrlRules(host_rules, patterns, frequency)
        return lambda urls: list(zip(*map(judge, urls.to_pylist()))) if len(urls) else [[]] * 4
    return map_texts(pages, url_col, [T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")],
                     make, keep)
