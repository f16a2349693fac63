"""URL filtering by host and path rules, falling back to a weighted term blocklist."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.llm.tables import (
    pack_documents,
    text_or_empty,
    unpack_documents,
    with_computed_columns,
)

# Terms that on their own identify adult, gambling, pharmacy spam and piracy sites.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "sexcam",
    "livesex",
    "casino",
    "casinos",
    "onlinecasino",
    "sportsbook",
    "viagra",
    "cialis",
    "levitra",
    "warez",
    "keygen",
)
# Weighted terms that are common on such sites and link farms but also have legitimate uses.
SOFT_TERMS = {
    "adult": 0.7,
    "sex": 0.7,
    "sexy": 0.7,
    "nude": 0.7,
    "erotic": 0.7,
    "escort": 0.7,
    "fetish": 0.7,
    "webcam": 0.4,
    "dating": 0.4,
    "girls": 0.3,
    "hot": 0.3,
    "x": 0.3,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "gambling": 0.7,
    "poker": 0.6,
    "slots": 0.6,
    "jackpot": 0.7,
    "lottery": 0.5,
    "bonus": 0.4,
    "prize": 0.4,
    "win": 0.3,
    "pills": 0.7,
    "pharmacy": 0.5,
    "meds": 0.6,
    "replica": 0.6,
    "payday": 0.6,
    "loans": 0.4,
    "cheap": 0.4,
    "free": 0.3,
    "crack": 0.5,
    "torrent": 0.6,
    "serial": 0.3,
    "spam": 0.7,
    "backlinks": 0.7,
    "seo": 0.4,
    "farm": 0.3,
    "ads": 0.6,
    "popup": 0.5,
    "track": 0.4,
    "tracker": 0.4,
    "click": 0.4,
}

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds. A URL is blocked by any strict term, or by at least
    ``min_soft_terms`` distinct soft terms with a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    def count_hits(self, urls: pa.Array) -> list[list]:
        """Return each URL's distinct strict terms, distinct soft terms and total soft weight."""
        strict_terms = {term.lower() for term in self.strict}
        soft_weights = {term.lower(): weight for term, weight in self.soft.items()}
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        hits = [_find_whole_word_terms(automaton, url) for url in urls.to_pylist()]
        soft_hits = [sorted(terms - strict_terms) for terms in hits]
        total_weights = [
            round(sum(soft_weights[term] for term in terms), 9) for terms in soft_hits
        ]
        return [
            [sorted(terms & strict_terms) for terms in hits],
            soft_hits,
            total_weights,
        ]


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by list order. If none matches,
    the verdict comes from the vocabulary, whose hits are reported in ``strict_terms``,
    ``soft_terms`` and ``soft_weight``. Terms are matched against the full percent-decoded,
    lowercased URL and must not be adjacent to a letter: ``sex`` does not match ``essex``.

    A URL that is null or lacks ``://`` has an empty host and path, and null URLs are allowed.
    Rows are classified independently, without a shuffle.
    """
    url = text_or_empty("url")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    packed_pages = pack_documents(pages, url=url, host=host, path=path)
    packed_pages = with_computed_columns(
        packed_pages, F.col("url"), vocabulary.count_hits, schema
    )

    meets_min_terms = F.size("soft_terms") >= vocabulary.min_soft_terms
    meets_min_weight = F.col("soft_weight") >= vocabulary.min_soft_weight
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | (meets_min_terms & meets_min_weight), "block"
    ).otherwise("allow")
    return unpack_documents(
        packed_pages.withColumn("rule", _matching_rule(rules)),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.concat("rule.host", "rule.path"),
        verdict=F.coalesce("rule.verdict", term_verdict),
        **{name: F.col(name) for name in ("strict_terms", "soft_terms", "soft_weight")},
    )


def _matching_rule(rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule must allow or block, not: {', '.join(sorted(invalid_verdicts))}"
        )
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = collection_literal(
        [rule._replace(host=rule.host.lower())._asdict() for rule in longest_first],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches_url(rule: Column) -> Column:
        host, domain = (
            F.concat(F.lit("."), name) for name in (F.col("host"), rule["host"])
        )
        return host.endswith(domain) & F.col("path").startswith(rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    if not len(automaton):
        return set()
    text = f" {unquote(url).lower()} "
    return {
        term
        for end_index, term in automaton.iter(text)
        if not (text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha())
    }
