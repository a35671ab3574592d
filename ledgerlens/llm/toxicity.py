"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

Scoring needs no shuffle. The lexicon can be written by hand or learned (see ``lexicon_learning``).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerlens.llm.batches import batch_udf
from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.folding import fold

# Added to every word count to limit the impact of a single match in a very short text.
SMOOTHING_WORDS = 20

# Common abusive English terms, weighted from 0 to 1, for use until labeled data is available.
STARTER_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.8,
    "dumbass*": 0.9,
    "fuck*": 0.9,
    "go to hell": 0.8,
    "idiot*": 0.8,
    "imbecile*": 0.8,
    "kill yourself": 1.0,
    "moron*": 0.8,
    "piece of shit": 1.0,
    "scumbag*": 0.9,
    "shut up": 0.4,
}
# Allowlist of harmless words and phrases that contain one of the terms above.
STARTER_EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "bastardis*",
    "bastardiz*",
    "cretinism",
    "idiot light",
    "idiot proof",
    "idiotyp*",
    "moroni",
    "shut up shop",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exceptions used to score toxicity.

    Attributes:
        weights: Weight of each word or phrase. Terms match whole words; a trailing ``*`` makes the
            last word a prefix match. Unaccented terms are accent-insensitive. Accented terms need
            the same accents, since those may be all that separates an insult from a harmless word.
        exceptions: Allowlisted phrases in the same syntax. Matches inside them are ignored.
        midpoint: The weight per word at which a text scores 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=STARTER_TERMS.copy)
    exceptions: Sequence[str] = STARTER_EXCEPTIONS
    midpoint: float = 0.004


def toxicity_score(lexicon: Lexicon, column: str = "text") -> Column:
    """Score the full text from 0 to 1 based on matched term weight per word.

    Texts with no matches, including null and empty ones, score 0. Only the text affects the score.
    """
    return batch_udf(LexiconMatcher(lexicon).scores, "double")(utf8_bytes(column))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows are scored independently."""
    return documents.filter(toxicity_score(lexicon) < threshold)


class LexiconMatcher:
    """Matches lexicon terms in a single pass over a text, regardless of lexicon size."""

    _EXCEPTION = -1

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._weights = list(lexicon.weights.values())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each UTF-8 text."""
        odds = (self.densities(texts) / self._lexicon.midpoint) ** 2
        return odds / (1 + odds)

    def densities(self, texts: pa.Array) -> np.ndarray:
        """Return the smoothed term weight per word of each UTF-8 text."""
        totals = [
            (sum(self._weights[term_id] for term_id in term_ids), n)
            for n, term_ids in self.hits(texts)
        ]
        return np.array(
            [weight / (n_words + SMOOTHING_WORDS) for weight, n_words in totals]
        )

    def hits(
        self, texts: pa.Array, overlapping: bool = False
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each text's word count and the lexicon indices of its matched terms.

        Unless ``overlapping`` is set, keep only the highest-weighted term starting at each word.
        """
        decoded = [data.decode(errors="replace") for data in texts.to_pylist()]
        unaccented = fold(decoded)
        accented = (
            fold(decoded, keep_accents=True) if True in self._automata else unaccented
        )
        for text, accented_text in zip(unaccented, accented):
            matches = list(self._outside_exceptions(text, accented_text))
            if not overlapping:
                matches = dict(
                    sorted(matches, key=lambda hit: self._weights[hit[1]])
                ).items()
            yield text.count(" ") - 1, [term_id for _, term_id in matches]

    def _outside_exceptions(
        self, text: str, accented_text: str
    ) -> Iterator[tuple[int, int]]:
        """Yield the start offset and term index of each match not covered by an exception."""
        matches = (
            (last_idx - length, term_id, last_idx)
            for has_accents, automaton in self._automata.items()
            for last_idx, (term_id, length) in automaton.iter(
                accented_text if has_accents else text
            )
        )
        exception_end = 0
        for start, term_id, last_idx in sorted(matches):
            end = text.index(" ", last_idx)
            if term_id == self._EXCEPTION:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield start, term_id

    @cached_property
    def _automata(self) -> dict[bool, ahocorasick.Automaton]:
        """Build one automaton for accented entries, if any, and one for unaccented entries."""
        # If two entries normalize to the same pattern, the later one overwrites the earlier, so
        # higher weights and exceptions take precedence.
        entries = sorted(
            enumerate(self._lexicon.weights), key=lambda entry: self._weights[entry[0]]
        )
        entries += [(self._EXCEPTION, phrase) for phrase in self._lexicon.exceptions]
        phrases = [phrase for _, phrase in entries]
        normalized_forms = zip(fold(phrases, keep_accents=True), fold(phrases))
        automata = defaultdict(ahocorasick.Automaton)
        for (term_id, phrase), (accented, unaccented) in zip(entries, normalized_forms):
            pattern = accented[:-1] if phrase.endswith("*") else accented
            if pattern.strip():
                automata[accented != unaccented].add_word(
                    pattern, (term_id, len(pattern))
                )
        for automaton in automata.values():
            automaton.make_automaton()
        return dict(automata)
