"""URL filter rules matched by a bit-parallel wildcard automaton.

All glob patterns are laid side by side in the bits of a few 64-bit words.  One shift and two masks
per character advance every pattern at once, for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.storage import table


class UrlRule(NamedTuple):
    """``site`` is a host and the start of a path, like ``example.com/en/``; subdomains are included."""

    site: str
    verdict: str


RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)
UNMATCHED = "allow"


class GlobAutomaton:
    """Simulates globs over byte strings: ``*`` stands for any run without '/', ``**`` for any run, ``?`` for one byte."""

    def __init__(self, globs: Sequence[str]):
        layout = [self._parse(g) for g in globs]
        bits = sum(len(literals) + 1 for literals, _ in layout)
        self.words = max(1, -(-bits // 64))
        self.advance = np.zeros((256, self.words), np.uint64)  # states that the byte moves one further
        self.stay = np.zeros((256, self.words), np.uint64)  # states in a wildcard that takes the byte
        self.first = np.zeros(self.words, np.uint64)
        self.finals, bit = [], 0
        for literals, loops in layout:
            self.first[bit // 64] |= self._flag(bit)
            for at, literal in enumerate([*literals, None]):
                word, flag = (bit + at) // 64, self._flag(bit + at)
                if literal is not None:
                    self.advance[:, word][literal] |= flag
                if at in loops:
                    self.stay[:, word][loops[at]] |= flag
            bit += len(literals) + 1
            self.finals.append(((bit - 1) // 64, self._flag(bit - 1)))

    @staticmethod
    def _flag(bit: int) -> np.uint64:
        return np.uint64(1 << bit % 64)

    @staticmethod
    def _parse(glob: str) -> tuple[list, dict]:
        """Accepted bytes of each literal, and of the wildcard standing before it, by position."""
        every = np.arange(256)
        literals, loops, data, at = [], {}, glob.encode(), 0
        while at < len(data):
            if data[at : at + 2] == b"**":
                loops[len(literals)], at = every, at + 1
            elif data[at : at + 1] == b"*":
                loops.setdefault(len(literals), every[every != ord("/")])
            else:
                literals.append(every if data[at : at + 1] == b"?" else every[data[at] : data[at] + 1])
            at += 1
        return literals, loops

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text and a column for each glob, true where the glob fits the whole text."""
        data = [t.encode() for t in texts]
        sizes = np.array([len(x) for x in data], np.int64)
        order = np.argsort(-sizes, kind="stable")
        joined = np.frombuffer(b"".join(data), np.uint8)
        offsets = np.cumsum(sizes) - sizes
        states = np.tile(self.first, (len(data), 1))
        active = int((sizes > 0).sum())
        for step in range(int(sizes.max(initial=0))):
            while sizes[order[active - 1]] <= step:
                active -= 1
            rows = order[:active]
            byte = joined[offsets[rows] + step]
            now = states[rows]
            moved = now & self.advance[byte]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            states[rows] = shifted | now & self.stay[byte]
        return np.stack([states[:, word] & flag != 0 for word, flag in self.finals], axis=1) if self.finals else np.zeros((len(data), 0), bool)


def fitting_rule(canonical: Column, rules: Sequence[UrlRule]) -> Column:
    """Number of the longest rule that fits a canonical URL (host and path), or null."""
    ranked = sorted(range(len(rules)), key=lambda i: -len(rules[i].site))

    @F.pandas_udf("int")
    def fitted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # The leading dot lets one glob stand for the host itself and for its subdomains.
        automaton = GlobAutomaton([f"*.{rules[i].site}**" for i in ranked])
        numbers = np.array([*ranked, -1])
        for urls in batches:
            hits = automaton.matches(["." + u for u in urls])
            best = np.where(hits.any(1), hits.argmax(1), len(ranked)) if len(ranked) else np.zeros(len(urls), int)
            yield pd.Series(numbers[best]).astype("Int32").mask(numbers[best] < 0)

    return fitted(canonical)


def judged_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, unmatched: str = UNMATCHED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url, ...)``.

    A url that is null or lacks ``://`` has an empty host and path.  The longest fitting rule gives
    the verdict; without one the rule is null and the verdict is ``unmatched``.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parts = pages.withColumns({"host": lowered, "path": path}).withColumn("_rule", fitting_rule(F.concat("host", "path"), rules))
    sites, verdicts = (F.array(*(F.lit(r[k]) for r in rules)) if rules else F.array().cast("array<string>") for k in (0, 1))
    return parts.withColumns(
        {"rule": F.get(sites, F.col("_rule")), "verdict": F.coalesce(F.get(verdicts, F.col("_rule")), F.lit(unmatched))}
    ).drop("_rule")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return judged_urls(table(spark, sf_dir, "pages").select("page_id", "url")).drop("url")
