"""Finding licence notices in texts with a suffix automaton.

One automaton recognises every run of words of every known notice. A text is
streamed through it word by word; at each word the automaton knows the longest
run of notice words that ends there. Runs that cannot be extended are placed in
the notices they come from, and runs that follow each other in both text and
notice are chained, so a notice is found even with words changed or left out.
Phrases that name a licence are notices too, which count wherever they stand in
full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.llm.license_notices import NOTICES, PHRASES
from pmforge.llm.words import ascii_words

# Shorter runs occur by chance and are not placed in notices.
MIN_RUN = 3
# Words of the text that may stand between two runs of one chain.
MAX_GAP = 20
# Share of a notice that has to be covered for its label.
MIN_COVERED = 0.75


@dataclass
class State:
    length: int = 0
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    # Notices that the state's words stand in, with the place of the last word.
    places: set[tuple[int, int]] = field(default_factory=set)
    # Phrases that end with the state's last word: (words, phrase).
    phrases: list[tuple[int, int]] = field(default_factory=list)


@dataclass
class Chain:
    """Words ``first`` to ``last`` of a text that cover ``words`` words of a notice up to ``place``."""

    first: int
    last: int
    place: int
    words: int


class NoticeScanner:
    """Generalised suffix automaton over the words of notices and phrases."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES):
        self.phrases = [(ascii_words(text.encode()), label) for text, label in phrases.items()]
        self.notices = [(ascii_words(text.encode()), label) for label, texts in notices.items() for text in texts]
        self.numbers: dict[bytes, int] = {}
        self.states = [State()]
        for number, (words, _) in enumerate(self.notices):
            self._add(words, number)
        for words, _ in self.phrases:
            self._add(words, None)
        by_length = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in by_length:
            self.states[self.states[s].link].places |= self.states[s].places
        for number, (words, _) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.states[state].following[self.numbers[word]]
            self.states[state].phrases.append((len(words), number))
        for s in reversed(by_length):
            self.states[s].phrases = self.states[s].phrases + self.states[self.states[s].link].phrases

    def _add(self, words: list[bytes], notice: int | None) -> None:
        last = 0
        for place, word in enumerate(words):
            last = self._extend(last, self.numbers.setdefault(word, len(self.numbers)))
            if notice is not None:
                self.states[last].places.add((notice, place))

    def _extend(self, last: int, word: int) -> int:
        """State of the run that ends with ``word`` after the run of ``last``."""
        states = self.states
        known = states[last].following.get(word)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, known, word)
        states.append(State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].following:
            states[at].following[word] = new
            at = states[at].link
        if at >= 0:
            known = states[at].following[word]
            fits = states[known].length == states[at].length + 1
            states[new].link = known if fits else self._split(at, known, word)
        return new

    def _split(self, at: int, known: int, word: int) -> int:
        """A state of its own for the shorter runs of ``known``, those that end after the run of ``at``."""
        states = self.states
        old = states[known]
        states.append(State(states[at].length + 1, old.link, dict(old.following)))
        copy = old.link = len(states) - 1
        while at >= 0 and states[at].following.get(word) == known:
            states[at].following[word] = copy
            at = states[at].link
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], dict[int, list[Chain]]]:
        """Phrases as (first word, phrase), and the chains of each notice, in the order of the text."""
        states, number = self.states, self.numbers.get
        phrases: list[tuple[int, int]] = []
        chains: dict[int, list[Chain]] = {}
        state = length = 0
        for at, word in enumerate(map(number, words)):
            if word is None:
                if length >= MIN_RUN:
                    self._place(chains, state, length, at - 1)
                state = length = 0
                continue
            if length >= MIN_RUN and word not in states[state].following:
                self._place(chains, state, length, at - 1)
            while state and word not in states[state].following:
                state = states[state].link
                length = states[state].length
            state = states[state].following.get(word, 0)
            length = length + 1 if state else 0
            for n, phrase in states[state].phrases:
                if n <= length:
                    phrases.append((at - n + 1, phrase))
        if length >= MIN_RUN:
            self._place(chains, state, length, len(words) - 1)
        return phrases, chains

    def _place(self, chains: dict[int, list[Chain]], state: int, length: int, last: int) -> None:
        """Continue or begin a chain in every notice that has the run of ``length`` words up to ``last``."""
        for notice, place in sorted(self.states[state].places):
            known = chains.setdefault(notice, [])
            chain = known[-1] if known else None
            first = last - length + 1
            if chain and place > chain.place and first - chain.last <= MAX_GAP:
                new = min(length, last - chain.last, place - chain.place)
                chain.last, chain.place, chain.words = last, place, chain.words + new
            elif not chain or first > chain.last or length > chain.words:
                known.append(Chain(first, last, place, length))

    def describe(self, text: bytes | None) -> dict:
        """Counts, labels, spans and score of one text; see :func:`scan_licenses`."""
        words = ascii_words(text)
        phrases, chains = self.scan(words)
        base = {self.phrases[phrase][1] for _, phrase in phrases}
        spans = [
            (self.notices[notice][1], chain.first, chain.last, chain.words / len(self.notices[notice][0]))
            for notice, found in chains.items() for chain in found
        ]
        covered = [span for span in spans if span[3] >= MIN_COVERED]
        starts = [first for first, _ in phrases]
        return {
            "n_words": len(words),
            "n_base": len(phrases),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {span[0] for span in covered})),
            "score": 1.0 if phrases else max((span[3] for span in spans), default=0.0),
            "spans": [dict(zip(("label", "first_word", "last_word", "covered"), span)) for span in sorted(covered)],
        }


RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first_word: long, last_word: long, covered: double>>"
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences that each document names or quotes.

    One row per document row: ``doc_id``; ``n_words``; ``n_base``, the places
    where a phrase of :data:`PHRASES` stands, with the ``first_word`` and
    ``last_word`` at which one begins (from 0); ``base_labels`` from phrases;
    ``labels``, with those of notices covered to :data:`MIN_COVERED`; ``spans``
    of these notices; and ``score``, the share covered of the best notice (a
    phrase counts as 1). Null texts count as empty; other columns are ignored.
    """
    scanner = NoticeScanner()

    @F.pandas_udf(RESULT)
    def described(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner.describe(text) for text in texts], columns=[c.split()[0] for c in RESULT.split(", ")[:8]])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", described(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
