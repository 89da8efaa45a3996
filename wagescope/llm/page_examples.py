"""Synthetic labelled pages in common layouts, for training token weights when a corpus has no labelled pages.

The pages use placeholder words, since the weights depend on a word's position in the page and not on its content.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from wagescope.runtime.bounded import create_local_df

EXAMPLE_PAGES = 600

# Ordered from fully semantic markup to no semantic markup.
LAYOUTS = (
    "<header>{short}<nav>{links}</nav></header><div class='ad'>{short}</div><main><article>{headline}{body}</article>"
    "<section id='comments'>{remarks}</section></main><aside>{teasers}</aside><footer>{short}{links}</footer>",
    "<div>{links}</div><div><p>{sentence}</p></div><div><article><header>{headline}</header>{body}<footer>{links}"
    "</footer></article><div>{remarks}</div><div>{teasers}</div></div><div><p>{short}</p></div>",
    "<div id='header'>{short}</div><div class='menu'>{links}</div><div class='post'>{headline}<div class='post-body'>"
    "{body}</div></div><div class='sidebar'>{teasers}</div><div>{short}</div><div id='footer'>{short}</div>",
    "<div class='cookie-notice'>{sentence}</div><div>{links}</div><div id='content'>{headline}{body}</div>"
    "<div>{teasers}</div><div class='comments'>{remarks}</div><div>{short}</div>",
    "<div><div>{short}</div><div>{links}</div></div><div><div>{headline}{body}</div><div>{teasers}</div></div>"
    "<div>{remarks}</div><hr><div><span>{short}</span>{links}</div>",
    "<table><tr><td><img src='top.png'>{short}</td></tr><tr><td>{links}</td><td>{headline}{body}</td><td>{teasers}</td>"
    "</tr><tr><td><center><font>{short}</font></center></td></tr></table>",
)


def example_pages(
    spark: SparkSession, count: int = EXAMPLE_PAGES, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of pages with their ``html`` and main-content ``text``."""
    rng = random.Random(seed)
    pages = [_generate_page(rng, LAYOUTS[i % len(LAYOUTS)]) for i in range(count)]
    return create_local_df(spark, pages, "html string, text string")


def _generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    headline = _words(rng, 2, 9)
    blocks = [
        _generate_paragraph(rng),
        *(_generate_block(rng) for _ in range(rng.randint(0, 9))),
        _generate_paragraph(rng),
    ]
    teasers = (
        f"<div><div>{_generate_link(rng)}</div><div>{_words(rng, 3, 8)}</div></div>"
        for _ in range(rng.randint(1, 3))
    )
    comments = (
        f"<div><div>{_generate_link(rng)}</div><p>{_words(rng, 3, 15)}</p></div>"
        for _ in range(rng.randint(0, 3))
    )
    body = layout.format(
        headline=f"<h1>{headline}</h1>",
        body="".join(html for html, _ in blocks),
        links=f"<ul>{''.join(f'<li>{_generate_link(rng)}</li>' for _ in range(rng.randint(3, 8)))}</ul>",
        teasers="".join(teasers),
        remarks="".join(comments),
        short=_words(rng, 2, 7),
        sentence=_words(rng, 8, 20),
    )
    html = f"<html><head><meta charset='utf-8'><title>{headline}</title></head><body>{body}</body></html>"
    return html, "\n".join([headline, *(text for _, text in blocks if text)])


def _generate_block(rng: random.Random) -> tuple[str, str]:
    """Return the HTML and main-content text of a random article block."""
    if rng.random() < 0.7:
        return _generate_paragraph(rng)
    first = _words(rng, 2, 10)
    second = _words(rng, 2, 10)
    return rng.choice(
        [
            (f"<h2>{first}</h2>", first),
            (
                f"<blockquote><p>{first}<br>{second}</p></blockquote>",
                f"{first}\n{second}",
            ),
            (f"<ul><li>{first}</li><li>{second}</li></ul>", f"{first}\n{second}"),
            (
                f"<table><tr><td>{first}</td><td>{second}</td></tr></table>",
                f"{first}\n{second}",
            ),
            (
                f"<figure><img src='picture.png'><figcaption>{first}</figcaption></figure>",
                first,
            ),
            (f"<section><div><p>{first}</p></div></section>", first),
            (f"<div class='advert'>{first}</div>", ""),
        ]
    )


def _generate_paragraph(rng: random.Random) -> tuple[str, str]:
    before = _words(rng, 1, 40)
    tagged = _words(rng, 1, 3)
    after = _words(rng, 1, 40)
    tag = rng.choice(["a", "b", "em", "span"])
    return (
        f"<p>{before} <{tag}>{tagged}</{tag}> {after}</p>",
        f"{before} {tagged} {after}",
    )


def _generate_link(rng: random.Random) -> str:
    return f"<a href='/more'>{_words(rng, 1, 3)}</a>"


def _words(rng: random.Random, min_words: int, max_words: int) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in rng.choices(range(1000), k=rng.randint(min_words, max_words))
    )
