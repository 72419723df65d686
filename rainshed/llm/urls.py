"""URL filtering: allow or block pages using host and path rules, falling back to weighted keyword matching."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.llm.batches import map_columns
from rainshed.llm.corpus import sanitise_text

ALLOW, BLOCK = "allow", "block"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Blocklist terms by site category. Strict terms rarely appear outside their category; soft terms often do.
# Only whole words match, so plurals and common compounds are listed separately.
STRICT_BY_KIND = {
    "adult": """bdsm blowjob blowjobs camgirl camgirls camsex cumshot cumshots freeporn gangbang hentai livesex milf
        milfs porn porno pornos pornstar pornstars sexcam sexcams sexchat sextape sextapes sexvideo sexvideos xxx""",
    "gambling": """casino casinos freespins kasino livecasino onlinebetting onlinecasino onlinecasinos onlinepoker
        onlineslots pokies slotmachine slotmachines sportsbetting sportsbook sportsbooks sportwetten""",
    "pills": "cialis dietpills kamagra levitra noprescription viagra",
    "piracy": "camrip dvdrip keygen keygens serialz warez",
    "spam": "autosurf buybacklinks buyfollowers clickfarm getrichquick linkfarm makemoneyfast popunder popunders",
}
SOFT_BY_KIND = {
    "adult": """adult adults babes cams dating erotic erotica escort escorts fetish hardcore hookup hookups naked nsfw
        nude nudes sex sexy stripper strippers swingers topless webcam webcams""",
    "gambling": """baccarat bet bets betting bingo blackjack bonus bonuses bookie bookies bookmaker bookmakers gamble
        gambling jackpot jackpots keno lotteries lottery lotto odds poker roulette slots spins wager wagering wagers
        win winnings""",
    "pills": """anabolic erectile meds pharmacy phentermine pill pills rx sildenafil slimming steroids tadalafil
        tramadol valium xanax""",
    "piracy": "counterfeit crack cracked cracks nulled pirated replica replicas torrent torrents",
    "spam": """ads adserver adware affiliate backlinks cheap cheapest clickbait forex free giveaway giveaways loans
        payday popup popups prize prizes spam sweepstakes track tracker""",
}
STRICT_TERMS = frozenset(" ".join(STRICT_BY_KIND.values()).split())
SOFT_TERMS = frozenset(" ".join(SOFT_BY_KIND.values()).split())


class Rule(NamedTuple):
    """Allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms. Each distinct strict term has weight 1, and each soft term ``1 / soft_hits``."""

    strict: frozenset[str] = STRICT_TERMS
    soft: frozenset[str] = SOFT_TERMS
    soft_hits: int = 2

    def hits(self, urls: pa.Array) -> Iterable[list]:
        """Return the distinct strict terms and soft terms in each URL. Matches must be delimited by non-letters."""
        automaton = ahocorasick.Automaton()
        for term in self.strict | self.soft:
            automaton.add_word(term, term)
        automaton.make_automaton()
        terms_per_url = []
        for url in urls.to_pylist():
            text = f" {unquote(url).lower()} "
            matches = automaton.iter(text) if len(automaton) else ()
            terms_per_url.append(
                {
                    t
                    for end, t in matches
                    if not (text[end - len(t)].isalpha() or text[end + 1].isalpha())
                }
            )
        return [sorted(terms & self.strict) for terms in terms_per_url], [
            sorted(terms - self.strict) for terms in terms_per_url
        ]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if ``://`` is missing."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()), path


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a (length, verdict, rule) struct, or null. Block rules win ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}."
        )
    field_arrays = (
        F.lit([rule[i] for rule in rules]).cast("array<string>").alias(field)
        for i, field in enumerate(Rule._fields)
    )

    def match_rule(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        rule_name = F.concat(rule.host, rule.path)
        candidate = F.struct(
            F.length(rule_name).alias("length"),
            rule.verdict.alias("verdict"),
            rule_name.alias("rule"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), candidate)

    return F.array_max(F.transform(F.arrays_zip(*field_arrays), match_rule))


def judge_urls(
    pages: DataFrame,
    url_rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict``, matched terms and term weight.

    If no rule matches, a URL is blocked when its total term weight is at least 1. Terms are matched
    case-insensitively against the full percent-decoded URL. Null URLs are treated as empty and allowed.
    No shuffle is needed: rules and terms are serialised with the job, so limit the rules to a small, curated list.
    """
    host, path = parse_host_and_path(sanitise_text("url"))
    parsed_urls = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        sanitise_text("url").alias("url"),
    )
    urls_with_terms = map_columns(
        parsed_urls,
        vocabulary.hits,
        ["url"],
        "strict_terms array<string>, soft_terms array<string>",
    )
    term_weight = F.size("strict_terms") + F.size("soft_terms") / vocabulary.soft_hits
    scored_urls = urls_with_terms.withColumns(
        {"fitting": _match_longest_rule(url_rules), "term_weight": term_weight}
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("term_weight") >= 1, BLOCK).otherwise(ALLOW)
    )
    term_columns = "strict_terms", "soft_terms", "term_weight"
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        *term_columns,
    )
