"""Extract a web page's main text as the maximum-scoring subsequence of its tokens (Pasternack and Roth, 2009).

Words have positive scores and tags negative. The score for each token kind is learned from labelled pages as the
log-odds that it belongs to the main text. A linear scan then finds the contiguous region with the highest sum.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wagescope.llm.html_tokens import (
    ARTICLE,
    BLOCK_TAGS,
    FURNITURE,
    LINKED_WORDS,
    MAIN,
    UNMARKED,
    WORDS,
    Token,
    text_size,
    tokenize,
)
from wagescope.llm.tasks import map_texts

# Zone for unmarked content on a page whose article is marked elsewhere.
BESIDE_ARTICLE = "beside"
HEADLINE_WORDS = "#headline"

# Tags in the same family share a weight. Unlisted tags fall into the "other" family.
TAG_FAMILIES = {
    "paragraph": "p br blockquote pre h1 h2 h3 h4 h5 h6",
    "emphasis": "abbr b cite code em i mark q s small span strong sub sup time u",
    "list": "ul ol li dl dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "picture": "img figure figcaption picture source",
    "link": "a",
    "frame": "article main section div header",
}
_FAMILY_BY_TAG = {
    tag: family for family, tags in TAG_FAMILIES.items() for tag in tags.split()
}

# Lower bounds on the word score and the tag penalty, applied regardless of the training labels.
MIN_WORD_SCORE = 1e-3
MIN_TAG_COST = 1e-2

type Kind = tuple[str, str]


@dataclass(frozen=True)
class TokenWeights:
    """The log-odds that a token belongs to the main text, keyed by zone and family."""

    log_odds: Mapping[Kind, float]

    @classmethod
    def from_counts(cls, counts: Mapping[tuple[str, str, bool], int]) -> Self:
        """Estimate weights with add-one smoothing from token counts keyed by (zone, family, in main text)."""
        counter = Counter(counts)
        kinds = {(zone, family) for zone, family, _ in counts}
        return cls(
            {
                kind: math.log((counter[*kind, True] + 1) / (counter[*kind, False] + 1))
                for kind in kinds
            }
        )

    def score(self, kind: Kind) -> float:
        """Return the score of a single word or tag of the given kind."""
        log_odds = self.log_odds.get(kind, 0.0)
        return (
            max(log_odds, MIN_WORD_SCORE)
            if kind[1].startswith("#")
            else min(log_odds, -MIN_TAG_COST)
        )


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on all pages, using the columns ``html`` and ``text`` (the main text, one line per block).

    Rows with a null in either column are ignored. Tasks emit only counts, which are small as there are few token kinds.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if counts := count_tokens(
                zip(batch["html"].to_pylist(), batch["text"].to_pylist())
            ):
                columns = [*map(list, zip(*counts)), list(counts.values())]
                yield pa.record_batch(
                    columns, names=["zone", "family", "inside", "tokens"]
                )

    pages = labelled_pages.select("html", "text").dropna()
    partial_counts = pages.mapInArrow(
        count_partition, "zone string, family string, inside boolean, tokens bigint"
    )
    totals = partial_counts.groupBy("zone", "family", "inside").sum("tokens").collect()
    return TokenWeights.from_counts(
        {(zone, family, inside): count for zone, family, inside, count in totals}
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html", output: str = "text"
) -> DataFrame:
    """Extract each full page's main text into the ``output`` column, replacing it if present. Requires no shuffle.

    HTML entities are decoded, whitespace within a block is collapsed, and each block becomes a line. The text is empty
    if the HTML is null, empty or only boilerplate such as menus, adverts and comments. If regions tie on score, the
    first is used.
    """

    def extract_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in texts.to_pylist()], pa.string()
        )

    return pages.withColumn(output, map_texts(extract_batch, col(html), "string"))


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring region."""
    tokens = tokenize(html)
    region = max_sum_region(
        weights.score(kind) * count for kind, count in _classify_tokens(tokens)
    )
    return "\n".join(line for line, _ in _lines(tokens[region]))


def max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first, shortest maximum-sum slice (Kadane's algorithm). It is empty if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, position + 1)
            best_sum = running_sum
    return best_region


def count_tokens(labelled_pages: Iterable[tuple[str, str]]) -> Counter:
    """Count words and tags by kind and by whether they fall between the first and last line of the main text."""
    counts = Counter()
    for html, text in labelled_pages:
        tokens, main_lines = tokenize(html), set(text.split("\n"))
        matched_spans = [span for line, span in _lines(tokens) if line in main_lines]
        region = (
            range(matched_spans[0].start, matched_spans[-1].stop)
            if matched_spans
            else range(0)
        )
        for position, (kind, count) in enumerate(_classify_tokens(tokens)):
            counts[*kind, position in region] += count
    return +counts


def _classify_tokens(tokens: Sequence[Token]) -> Iterator[tuple[Kind, int]]:
    """Yield each token's kind and count: 1 for a tag, or the word count for text.

    Boilerplate has a count of 0, so an advert in the middle of an article does not split it.
    """
    zone_mapping = _scored_zones(tokens)
    in_headline = False
    for zone, name, text in tokens:
        if name in BLOCK_TAGS:
            in_headline = name == "h1" and not in_headline
        if name in (WORDS, LINKED_WORDS):
            family = HEADLINE_WORDS if in_headline else name
            count = _word_count(text)
        else:
            family = _FAMILY_BY_TAG.get(name, "other")
            count = 1
        yield (zone_mapping.get(zone, zone), family), count * (zone != FURNITURE)


def _scored_zones(tokens: Sequence[Token]) -> dict[str, str]:
    """Map ``MAIN`` and ``UNMARKED`` to scoring zones. ``MAIN`` scores as the article unless that has a headline."""
    has_headline = Token(ARTICLE, "h1") in tokens
    return {
        MAIN: BESIDE_ARTICLE if has_headline else ARTICLE,
        UNMARKED: BESIDE_ARTICLE if text_size(tokens, ARTICLE, MAIN) else UNMARKED,
    }


def _word_count(text: str) -> int:
    """Count words, with a minimum of one per 12 characters to handle languages written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 12)


def _lines(tokens: Sequence[Token]) -> Iterator[tuple[str, range]]:
    """Yield each block's non-boilerplate text and its token range, skipping empty blocks."""
    text_positions = []
    for position, token in enumerate([*tokens, Token(UNMARKED, "p")]):
        if token.text and token.zone != FURNITURE:
            text_positions.append(position)
        elif token.name in BLOCK_TAGS and text_positions:
            if line := " ".join(
                "".join(tokens[i].text for i in text_positions).split()
            ):
                yield line, range(text_positions[0], text_positions[-1] + 1)
            text_positions = []
