"""Judging URLs by many wildcard rules at once with a bit-parallel automaton.

All rules are packed into the bits of a few 64-bit words, a bit for each rule position. Reading
one character shifts the whole set of reached positions and masks it with the positions that
accept the character (Shift-And), for all URLs of a batch together.

In a rule ``*`` stands for any run of characters without a slash, ``**`` for any run at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.texts import slices

VERDICTS = "page_id long, host string, path string, rule string, verdict string"


@dataclass(frozen=True)
class Rule:
    """``name`` is reported (None: not), the longest matching named rule wins over the others.

    With ``host`` the pattern is for the host alone, see ``host_words``."""

    pattern: str
    verdict: str
    name: str | None = None
    host: bool = False


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, and every path that starts with ``path``."""
    return Rule(f"*.{host}{path}**", verdict, host + path)


# Hosts that no training corpus wants. A dot stands for any end of a word, so ``*.bet.*`` is in free-bet.com but not in alphabet.com.
UNWANTED_HOSTS = {
    "gambling": "*casino* *.betting* *sportsbetting* *gambling* *sportsbook* *sportsbet* *bookmaker* *roulette* *jackpot* *blackjack* *baccarat* *slotmachine* "
                "*.bet.* *.bets.* *.bookie.* *.bookies.* *.gamble* *.poker* *.slot.* *.slots.* *.wager* *.lotto.* *.bingo.*",
    "pharmacy": "*viagra* *levitra* *kamagra* *tramadol* *phentermine* *onlinepharm* *canadianpharm* *cheapmeds* *cheappills* "
                "*.cialis.* *.xanax.* *.valium.* *.pill.* *.pills.* *.cheap.meds.* *.online.meds.* *.rx.* *.steroids.* *.online.pharmacy.* *.cheap.pharmacy.* *.canadian.pharmacy.*",
    "adult": "*adultvideo* *adultdating* *adultchat* *adultcam* *adultsex* *adultfriend* *.adult.video* *.adult.dating* *.adult.chat* *.adult.cam* *.adult.sex* *porn* *xxx* *hentai* *xvideo* *camgirl* *sexcam* *sexchat* *callgirl* *erotic* *fetish* "
             "*.sex.* *.sexy.* *.nude.* *.nudes.* *.milf.* *.escorts.* *.nsfw.* *.hookup.* *.hookups.*",
    "advertising": "*doubleclick* *googlesyndication* *popunder* *clicktrack* *taboola* *outbrain* "
                   "*.ads.* *.adserv* *.adtrack* *.adclick* *.adnetwork* *.adsystem* *.adtech.* *.advert.* *.adverts.* *.banners.* *.popup.* *.popups.* *affiliatelink* *.affiliate.link* *.affiliate.track*",
    "spam": "*linkfarm* *backlink* *clickbait* *paydayloan* *getrich* *makemoney* *replicawatch* *freemoney* "
            "*.spam.* *.spammer* *.link.farm.* *.payday.* *.get.rich.* *.make.money.* *.free.money.* *.replica.watches.* *.warez.* *.keygen* *.doorway.*",
}
UNWANTED = tuple(Rule(pattern, "block", host=True) for patterns in UNWANTED_HOSTS.values() for pattern in patterns.split())


def host_words(host: str) -> str:
    """The words of a host with a dot before, between and after them."""
    return f".{host.replace('-', '.').replace(':', '.')}."


def canonical(url: str | None) -> tuple[str, str]:
    """Host in lower case and path, both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


class Automaton:
    """Positions of all rules side by side; position k of a rule is reached after k of its letters."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        letters, loops, starts, self.ends = [], [], [], []
        for rule in rules:
            starts.append(len(letters))
            letters.append(None)
            loops.append(None)
            rest = rule.pattern
            while rest:
                if rest.startswith("*"):
                    loops[-1] = "any" if rest.startswith("**") or loops[-1] == "any" else "part"
                    rest = rest.lstrip("*") if rest.startswith("**") else rest[1:]
                else:
                    letters.append(rest[0])
                    loops.append(None)
                    rest = rest[1:]
            self.ends.append(len(letters) - 1)
        self.words = (len(letters) + 63) // 64
        self.start = self._mask(starts)
        self.step = {c: self._mask([i for i, x in enumerate(letters) if x == c]) for c in set(letters) - {None}}
        self.any = self._mask([i for i, x in enumerate(loops) if x])
        self.slash = self._mask([i for i, x in enumerate(loops) if x == "any"])

    def _mask(self, places: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for place in places:
            mask[place // 64] |= np.uint64(1 << place % 64)
        return mask

    def matches(self, texts: list[str]) -> np.ndarray:
        """For each text and rule whether the whole text matches."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], np.int64)
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le"), np.uint32)
        known, which = np.unique(codes, return_inverse=True)
        steps = np.array([self.step.get(chr(c), np.zeros(self.words, np.uint64)) for c in known], np.uint64).reshape(-1, self.words)
        stays = np.array([self.slash if c == ord("/") else self.any for c in known], np.uint64).reshape(-1, self.words)
        begins = np.cumsum(lengths) - lengths
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            going = np.searchsorted(-lengths, -at)  # texts longer than ``at`` come first
            letter, now = which[begins[:going] + at], state[:going]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:going] = moved & steps[letter] | now & stays[letter]
        ends = np.array(self.ends)
        found = (state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        out = np.empty_like(found)
        out[order] = found
        return out


@lru_cache(maxsize=4)
def automaton(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton(rules)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Host, path, matching rule and verdict for every url of ``pages`` (page_id, url).

    A null url or one without ``://`` has an empty host and path. Of the named rules that match,
    the longest decides; without one, any other match blocks and the rest is allowed. Repeated
    rows are judged alike; other columns are ignored."""

    def run(batches):
        own = tuple(r for r in rules if not r.host) or (Rule("/", "allow"),)  # matches nothing, as texts start with a dot
        machine, sites = automaton(own), automaton(tuple(r for r in rules if r.host))
        length = np.array([len(r.name) if r.name else 0 for r in own])
        for batch in slices(batches, 1 << 20):
            parts = [canonical(u) for u in batch.column(1).to_pylist()]
            found = machine.matches([f".{host}{path}" for host, path in parts])
            best = (found * length).argmax(1)
            named = (found * length).max(1) > 0
            hosts = list({h for h, _ in parts})
            unwanted = dict(zip(hosts, sites.matches([host_words(h) for h in hosts]).any(1).tolist())) if sites.rules else {}
            blocked = (found & (length == 0)).any(1) | np.array([unwanted.get(h, False) for h, _ in parts], np.bool_)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                pa.array([own[b].name if n else None for b, n in zip(best, named)], pa.string()),
                pa.array([own[b].verdict if n else "block" if x else "allow" for b, n, x in zip(best, named, blocked)], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(run, VERDICTS)
