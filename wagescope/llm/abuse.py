"""Abuse scoring for text, based on lexicon matches weighted by edit distance and surrounding context."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagescope.llm.lexicon import Lexicon

# Multiplier applied to a match's score for each edit.
EDIT_DISCOUNT = 0.8

# Window sizes in words. A cue's weight decays over CUE_WINDOW; a quotation must close within QUOTATION_WINDOW.
CUE_WINDOW = 8
QUOTATION_WINDOW = 40

# Log-scale adjustment to a match's score for each type of context.
ADDRESSED = 0.7
REPORTED = -1.5
DENIED = -1.0
QUOTED = -3.0

# Cue words for direct address, reported or discussed speech, and negation.
SECOND_PERSON_WORDS = frozenset("u ur you your youre yours yourself yourselves".split())
REPORTING_WORDS = frozenset(
    "accused alleged called calling described insult insults labeled labelled quote quoted reported said says shouted "
    "slur slurs term terms testified word words wrote yelled".split()
)
NEGATION_WORDS = frozenset("aren hardly isn never nobody not wasn".split())

MAX_CACHED_TOKENS = 300_000

_ADDRESSES, _REPORTS, _DENIES, _OPENS, _CLOSES = (1 << bit for bit in range(5))
_CUES = {
    **dict.fromkeys(SECOND_PERSON_WORDS, _ADDRESSES),
    **dict.fromkeys(REPORTING_WORDS, _REPORTS),
    **dict.fromkeys(NEGATION_WORDS, _DENIES),
}
_WORD = re.compile(r"[^\W_]+")
_OPENING_MARKS = tuple("\"'“‘„«")
_CLOSING_MARKS = tuple("\"'”’“»")
# Leetspeak digit-to-letter substitutions.
_LEET_DIGITS = str.maketrans("013457", "oieast")
# Leetspeak symbol substitutions within a word. Any other mask character, such as an asterisk, counts as an edit.
_LEET_SYMBOLS = str.maketrans("@$!|", "asil")
_MASKED = re.compile(r"[^\W_]++(?:[@$!|*#]++[^\W_]++)++")
_SPELLED_OUT = re.compile(r"[^\W_](?:[.*_-][^\W_]){2,}+")
_ELONGATED = re.compile(r"([^\W\d_])\1\1++")
_EMAIL_ADDRESS = re.compile(r"[\w.%+-]++@[\w-]++(?:\.[\w-]++)++")
_EDGE_PUNCTUATION = "".join([*_OPENING_MARKS, *_CLOSING_MARKS, "([.,;:!?)]"])
_NEUTRAL = (0.0, 0)


class AbuseScorer:
    """Scores texts against a lexicon. Allowlisted words and email addresses never match, however close to a term."""

    def __init__(self, lexicon: Lexicon, allowlist: Iterable[str] = ()):
        self.lexicon = lexicon
        self.innocent = frozenset(allowlist)
        self._readings: dict[str, tuple[float, int]] = {}

    def evidence(self, texts: pa.StringArray) -> np.ndarray:
        """Sum the match scores per text. Texts must be non-null. An exact match without cues scores its term weight."""
        tokens = split_tokens(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = tokens.offsets.to_numpy()
        get_cached = self._readings.get
        features = [
            get_cached(token) or self._read(token)
            for token in encoded.dictionary.to_numpy(False)
        ]
        scores = np.fromiter((entry[0] for entry in features), np.float64)[
            encoded.indices.to_numpy()
        ]
        cues = np.fromiter((entry[1] for entry in features), np.uint8)[
            encoded.indices.to_numpy()
        ]

        matches = np.flatnonzero(scores)
        text_idx = np.searchsorted(offsets, matches, side="right") - 1
        context = _context_scores(
            matches, offsets[text_idx], offsets[text_idx + 1], cues
        )
        return np.bincount(
            text_idx, scores[matches] * np.exp(context), len(texts)
        ).astype(np.float64)

    def _read(self, token: str) -> tuple[float, int]:
        """Return a token's match score and cue bitmask."""
        score = 0.0
        cues = _OPENS * token.lstrip("([").startswith(_OPENING_MARKS)
        cues |= _CLOSES * token.rstrip(".,;:!?)]").endswith(_CLOSING_MARKS)
        for word in extract_words(token):
            cues |= _CUES.get(word, 0)
            if (terms := self.lexicon.match(word)) and word not in self.innocent:
                score += max(
                    term.weight * EDIT_DISCOUNT**edits for term, edits in terms.items()
                )
        if candidates := deobfuscate(token):
            score = max(
                score, *map(self._as_whole_term, candidates)
            ) * self.innocent.isdisjoint(candidates)
        if score and _EMAIL_ADDRESS.fullmatch(token.strip(_EDGE_PUNCTUATION)):
            score = 0.0
        features = (score, cues) if score or cues else _NEUTRAL
        if len(self._readings) < MAX_CACHED_TOKENS and len(token) <= 64:
            self._readings[token] = features
        return features

    def _as_whole_term(self, word: str) -> float:
        """Score a deobfuscated candidate. Stem matches are ignored because a shared prefix is too weak a signal."""
        terms = self.lexicon.match(word)
        return max(
            (
                term.weight * EDIT_DISCOUNT**edits
                for term, edits in terms.items()
                if not term.is_stem
            ),
            default=0,
        )


def split_tokens(texts: pa.StringArray) -> pa.ListArray:
    """Lowercase each text and split it on whitespace."""
    return pc.utf8_split_whitespace(pc.utf8_lower(texts))


def extract_words(lowercase_text: str) -> list[str]:
    """Extract alphanumeric words, dropping plain numbers and mapping leetspeak digits to letters."""
    words = _WORD.findall(lowercase_text)
    return [
        word if word.isalpha() else word.translate(_LEET_DIGITS)
        for word in words
        if not word.isdigit()
    ]


def deobfuscate(token: str) -> set[str]:
    """Return candidate words for a token that is spelled out ("w.o.r.d"), masked ("w*rd") or elongated."""
    word = token.strip(_EDGE_PUNCTUATION)
    if word.isalnum():
        if not _ELONGATED.search(word):
            return set()
    elif _SPELLED_OUT.fullmatch(word):
        word = word[::2]
    elif not _MASKED.fullmatch(word):
        return set()
    normalized = word.translate(_LEET_SYMBOLS | _LEET_DIGITS)
    return {_ELONGATED.sub(replacement, normalized) for replacement in (r"\1", r"\1\1")}


def _context_scores(
    matches: np.ndarray, starts: np.ndarray, ends: np.ndarray, cues: np.ndarray
) -> np.ndarray:
    """Score the context window around each match, clipped to the bounds of its text."""

    def find_cue_positions(cue: int) -> np.ndarray:
        return np.concatenate(([-1], np.flatnonzero(cues & cue), [len(cues)]))

    def find_previous(cue: int) -> np.ndarray:
        return (cue_positions := find_cue_positions(cue))[
            np.searchsorted(cue_positions, matches, side="right") - 1
        ]

    def find_next(cue: int, positions: np.ndarray) -> np.ndarray:
        return (cue_positions := find_cue_positions(cue))[
            np.searchsorted(cue_positions, positions)
        ]

    def proximity(positions: np.ndarray) -> np.ndarray:
        decay = np.clip(1 - (np.abs(positions - matches) - 1) / CUE_WINDOW, 0, 1)
        return decay * (positions >= starts) * (positions < ends)

    opening = find_previous(_OPENS)
    closing = find_next(_CLOSES, opening)
    is_quoted = (
        (opening >= starts)
        & (matches <= closing)
        & (closing < ends)
        & (closing - opening < QUOTATION_WINDOW)
    )
    address_weight = np.maximum(
        proximity(find_previous(_ADDRESSES)), proximity(find_next(_ADDRESSES, matches))
    )
    discount = REPORTED * proximity(find_previous(_REPORTS)) + DENIED * proximity(
        find_previous(_DENIES)
    )
    return discount + np.where(is_quoted, QUOTED, ADDRESSED * address_weight)
