"""URL filtering by rules, of which each URL tries only a few.

Every rule is filed under one of its literal tokens: the one that the fewest URLs hold. A URL
fetches the rules filed under its own tokens, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[a-z0-9]+")
_UPPER = {65 + k: 97 + k for k in range(26)}


@dataclass(frozen=True)
class Rule:
    """`site` is host/path: it fits that host and its subdomains, for paths that start so.

    With a `*` in it, it is a pattern instead, found anywhere in host and path in any case; a `*`
    stands for any characters.
    """

    site: str
    allow: bool = False

    @property
    def is_pattern(self) -> bool:
        return "*" in self.site

    def expression(self) -> re.Pattern:
        if self.is_pattern:
            return re.compile(".*".join(map(re.escape, self.site.strip("*").split("*"))), re.IGNORECASE | re.DOTALL)
        return re.compile(rf"(?:[^/]*\.)?{re.escape(self.site)}", re.DOTALL)

    def tokens(self) -> list[str]:
        """The literal tokens that a fitting URL is sure to hold whole."""
        text, whole = self.site.translate(_UPPER), []
        for found in _TOKEN.finditer(text):
            before, after = text[: found.start()][-1:], text[found.end() :][:1]
            if after not in ("", "*") and (before not in ("", "*") or not self.is_pattern):
                whole.append(found[0])
        return whole


UNWANTED_PATHS = tuple(
    Rule(f"*/{part}/*") for part in ("ads", "banner", "cart", "checkout", "login", "logout", "signup", "tracking")
)
"""Pages without prose of their own."""


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


def judge(urls: DataFrame, rules: Sequence[Rule], url: str = "url", allow: bool = True) -> DataFrame:
    """`urls` with `host`, `path`, `rule`, `pattern` and `verdict` (allow or block).

    The longest fitting host/path rule decides, then the longest fitting pattern, then `allow`. Of
    equally long ones the first in the alphabet decides, allowing before blocking. Columns of these
    names are replaced. The rules are a list in the program, which every task gets whole.
    """
    literal = sorted({token for rule in rules for token in rule.tokens()})
    tokens = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit("([a-z0-9]+)"))))
    seen = urls.select(tokens.alias("token")).where(F.col("token").isin(literal)) if literal else None
    counts = {row.token: row["count"] for row in seen.groupBy("token").count().collect()} if literal else {}
    filed = defaultdict(list)
    for rule in sorted(set(rules), key=lambda r: (r.is_pattern, -len(r.site), r.site, not r.allow)):
        entry = (rule.is_pattern, -len(rule.site), rule.site, not rule.allow, rule.expression())
        filed[min(rule.tokens(), key=lambda token: (counts.get(token, 0), token), default="")].append(entry)
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "pattern", "verdict")]
    source = urls.select(*kept)
    at = kept.index(url)

    def decide(value: str | None) -> tuple:
        host, path = split_url(value)
        near = [e for token in {"", *_TOKEN.findall((host + path).translate(_UPPER))} for e in filed.get(token, ())]
        fitting = [e for e in near if (e[4].search if e[0] else e[4].match)(host + path)]
        site, pattern = (min((e[:4] for e in fitting if e[0] == k), default=None) for k in (False, True))
        first = site or pattern
        verdict = "allow" if (not first[3] if first else allow) else "block"
        return host, path, site and site[2], pattern and pattern[2], verdict

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(decide, batch.column(at).to_pylist()))) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.string()) for x in found)],
                names=[*kept, "host", "path", "rule", "pattern", "verdict"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(run, f"{schema}, host string, path string, rule string, pattern string, verdict string")
