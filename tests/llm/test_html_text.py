import pytest

from reelhouse.llm.html_text import main_text

# Pages made up for the test.
PARAGRAPH = "A paragraph of the story, with some commas, and enough words to count as text."


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("just words", "just words"),
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PARAGRAPH}<br><p>Two &amp; three&nbsp;four</article>"
     "<footer>Imprint</footer>", f"Title\n{PARAGRAPH}\nTwo & three four"),
    (f"<div class=sidebar><p>{PARAGRAPH * 3}</div><div id=content><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>"
     f"<div class='comments'><p>{PARAGRAPH}</div><form>Search</form><script>'</p>'</script></div>",
     f"{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<div><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><p>{PARAGRAPH}<p>Short end.</div>",
     f"{PARAGRAPH}\nShort end."),
    (f"<article><p>{PARAGRAPH}<svg-icon name=a></svg-icon><svg/></p><p>{PARAGRAPH}</p><svg><text>no</text></svg></article>",
     f"{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<article><p>{PARAGRAPH}</p><figure><img src=a><figcaption>A caption</figcaption></figure>"
     "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>"
     "<h2>Sources</h2><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></article>",
     f"{PARAGRAPH}\nA caption\nSo x=2 holds.\nSources\nOne\nTwo"),
    *[(f"<div class=header>Site name</div>{start}<h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>{end}"
       "<div class=site-footer>Imprint</div>", f"Title\n{PARAGRAPH}\n{PARAGRAPH}") for start, end in (
        ("<div class='no-sidebar'>", "</div>"), ("<div class='layout-with-sidebar'>", "</div>"),
        ("<article class='post category-social'>", "</article>"), ("<div class='widget'>", "</div>"),
        ("<article><div class=header>", "</div></article>"))],
    *[(f"<div {name}>Site name and slogan</div><article><p>{PARAGRAPH}</p></article>", PARAGRAPH) for name in (
        "id='header'", "class='header'", "class='site-header'", "class='main-menu'", "hidden", "style='display: none'")],
    (f"<article><p id='share-prices'>{PARAGRAPH}</p><p title='the hidden valley'>{PARAGRAPH}</p>"
     f"<h2 class='social'>Social</h2></article><div id='comments'><p>{PARAGRAPH * 5}</p></div>",
     f"{PARAGRAPH}\n{PARAGRAPH}\nSocial"),
])
def test_main_text(page, text):
    assert main_text(page) == text
