"""Main text of made-up pages whose markup is easy to misread."""

import pytest

from keyflow.llm.page_text import page_texts

TEXT = "The river rose in the night and by morning the lower road was under water, so the market moved up to the old square."
MORE = "Traders carried their tables up the hill, and the bridge stayed closed until the water fell again two days later."

PAGES = {
    "a layout class isn't a sidebar": (f'<div class="content has-sidebar"><p>{TEXT}</p><p>{MORE}</p></div>', [TEXT, MORE]),
    "open comments aren't comments": (f'<article><div class="entry comments-open"><p>{TEXT}</p></div></article>', [TEXT]),
    "a closed svg hides nothing": (f'<article><p>{TEXT}</p><svg class="i"/><p>{MORE}</p></article>', [TEXT, MORE]),
    "an open svg hides its text": (f"<article><p>{TEXT}</p><svg><text>icon</text></svg><p>{MORE}</p></article>", [TEXT, MORE]),
    "a script's attribute may hold a tag": (f'<article><p>{TEXT}</p><script data-x="<b>">var a = 1;</script></article>', [TEXT]),
    "a script with a stray quote": (f'<article><script data-x=">var a = 1;</script><p>{TEXT}</p></article>', [TEXT]),
    "a marked paragraph": (f'<article><p>{TEXT}</p><p class="advertisement">{MORE}</p><p>{MORE}</p></article>', [TEXT, MORE]),
    "a marked item without an end tag": (f'<article><ul><li class="ad">{MORE}<li>{TEXT}</ul></article>', [TEXT]),
    "a marked row": (f'<article><table><tr class="promo"><td>{MORE}<td>{MORE}<tr><td>{TEXT}</table></article>', [TEXT]),
    "a list in an item": (f'<article><ul><li class="ad">x<ul><li>{MORE}</ul>{MORE}<li>{TEXT}</ul></article>', [TEXT]),
    "real furniture": (f'<article><p>{TEXT}</p></article><div class="site-footer">{MORE}</div><div id="comments">{MORE}</div>', [TEXT]),
}


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, "u", f"<html><body>{page}</body></html>") for i, (page, _) in enumerate(PAGES.values())]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in found}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(texts, name):
    assert texts[list(PAGES).index(name)] == "\n\n".join(PAGES[name][1])
