"""Extraction of main text from layouts other than the one that the training pages have."""

from __future__ import annotations

import pytest

from bascule.llm.main_text import extract_main_text, fit_field, labelled_pages, leaf_blocks, page_sample
from llm.documents import prose


def training_page(k: int) -> str:
    """A made-up page with one article."""
    return (f"<html><head><title>{prose(k, 4)}</title></head><body><nav><ul><li><a>{prose(k, 1)}</a></li><li><a>{prose(k + 1, 1)}</a></li></ul>"
            f"</nav><div class='ad'>{prose(k + 2, 7)}.</div><article><h1>{prose(k + 3, 6)}</h1><p>{prose(k + 4, 30)}.</p>"
            f"<p>{prose(k + 5, 50)}.</p></article><footer>&copy; {prose(k + 6, 5)}.</footer></body></html>")


@pytest.fixture(scope="module")
def model():
    return fit_field(labelled_pages([training_page(10 * k) for k in range(200)]))


A, B, C = (prose(9000 + k, 30) + "." for k in range(3))
ITEMS = [prose(9100 + k, 2) for k in range(3)]
CASES = {
    "no end of head": (f"<html><head><title>t</title><meta charset=utf-8><body><nav><a>Home</a></nav><article><p>{A}</p><p>{B}</p></article>", [A, B]),
    "neither head end nor body": (f"<head><title>t</title><article><p>{A}<p>{B}</article><footer>end</footer>", [A, B]),
    "comments in the article": (f"<body><article><p>{A}</p><p>{B}</p><div class='comments'><p>{C}</p></div></article></body>", [A, B]),
    "form in the article": (f"<body><article><p>{A}</p><form class='newsletter'><p>{C}</p><label>mail</label></form><p>{B}</p></article>", [A, B]),
    "advert in the article": (f"<body><article><p>{A}</p><div class='ad'>{C}</div><p>{B}</p></article>", [A, B]),
    "list in the article": (f"<body><nav><ul><li><a>Home</a></li></ul></nav><article><p>{A}</p><ul><li>{ITEMS[0]}</li><li>{ITEMS[1]}</li></ul>"
                            f"<p>{B}</p></article>", [A, *ITEMS[:2], B]),
    "quote and table in the article": (f"<body><article><p>{A}</p><blockquote>{C}</blockquote><table><tr><td>{ITEMS[2]}</td></tr></table><p>{B}</p>"
                                       "</article>", [A, C, ITEMS[2], B]),
}


@pytest.mark.parametrize("name", CASES)
def test_layout(model, name):
    html, want = CASES[name]
    blocks = leaf_blocks(html)
    labels = model.decode(model.scores(blocks, {}))
    assert [b.text for b, y in zip(blocks, labels) if y] == want


def test_sample_holds_distinct_pages_and_empty_tables_have_no_text(spark, model):
    rows = [(k % 7, training_page(k % 7), "x") for k in range(60)] + [(99, None, None), (100, "x" * 200_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, h string")
    assert sorted(page_sample(pages)) == sorted(training_page(k) for k in range(7)) and len(page_sample(pages, 3)) == 3
    assert page_sample(pages.limit(0)) == [] and extract_main_text(pages.limit(0), fit_field([])).collect() == []
