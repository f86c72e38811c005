from __future__ import annotations

from cinemetry.llm.extraction import extract_main_text, main_text

from .conftest import made_up_text

LONG = "A long made-up sentence that carries the story on and gives this block plenty of text."
PAGE = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice"><p>{LONG} We use cookies.</p></div>
<![if !IE]>
<%s><header><h2>Title &amp;&nbsp;more</h2></header><p>{LONG}<p>Short.<br>Line
 <b>bold</b><script>var x = "</p>";</script><ul><li>one<li>two</ul><div class=ad>Buy!</div><p>&lt;end&gt;</%s>
<aside>{LONG}</aside><section id="comments"><article>{LONG} First!</article></section>
<form>{LONG}<input></form><footer>{LONG}</footer></body></html>"""
WANTED = f"Title & more\n{LONG}\nShort. Line bold\none\ntwo\n<end>"


def test_article_without_its_surroundings():
    for tag in ("article", "main"):
        assert main_text(PAGE % (tag, tag)) == WANTED
    assert main_text((PAGE % ("div", "div")).replace("<header><h2>", "<div><h2>").replace("</h2></header>", "</h2></div>")) == WANTED


def test_text_in_several_blocks():
    first, second = "\n".join([LONG] * 9), f"{LONG} Second.\nShort end."
    paragraphs = "".join(f"<p>{LONG}</p>" for _ in range(9))
    page = f"<body><div>{paragraphs}</div>%s<div><p>{LONG} Second.</p><p>Short end.</p></div></body>"
    assert main_text(page % "") == f"{first}\n{second}"
    links = "".join(f"<div><a href=/{i}>{i}</a></div>" for i in range(9))
    assert main_text(page % links) == f"{first}\n{second}"
    assert main_text(f"<body><div>{paragraphs}</div><p>{LONG} Alone.</p></body>") == f"{first}\n{LONG} Alone."
    assert main_text(f"<body><div>{paragraphs}</div>{LONG} Bare.</body>") == f"{first}\n{LONG} Bare."


def test_wrappers_named_like_asides():
    text, nav = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>", "<div><a href=/>Home</a></div>"
    wanted = f"Title\n{LONG}\n{LONG}"
    for page in (
        f"<div class='content has-sidebar'>{text}</div>",
        f"<div class='sidebar-layout'>{text}</div>",
        f"<div class='sidebar-layout'>{nav}<article>{text}</article></div>",
        f"<div class='widget'><main>{text}</main></div>",
        f"<article class='post no-comments'>{text}</article>",
        f"<article class='post comments-open'>{text}</article>",
        f"<main><div class='widget-content'>{text}</div></main>",
        f"<article><div class='post-header'><h1>Title</h1></div><p>{LONG}</p><p>{LONG}</p></article>",
        f"<article>{text}</article><div id='comments'>{f'<p>{LONG}</p>' * 30}</div>",
        f"<div class='widget'>{text}<div id='comments'><p>{LONG} First!</p></div></div><div class='ad'>Buy!</div>",
        f"<div class='ad'>Buy!</div><div class='sidebar-layout'>{text}</div>",
        f"<article>{text}</article><article class='related'><p>{LONG}</p></article>",
    ):
        assert main_text(f"<body>{page}</body>") == wanted, page


def test_odd_pages(spark):
    pages = [None, "", "   ", "<html>", "plain text", "<p>only", "<article>cut <b>off", "<", "<a", "&amp", "<p>" * 3000 + "deep"]
    df = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = [r.text for r in extract_main_text(df).orderBy("page_id").collect()]
    assert got[:4] == [""] * 4 and got[4:7] == ["plain text", "only", "cut off"] and got[-1] == "deep" and None not in got
    assert extract_main_text(df.where("false")).count() == 0


def test_title_before_the_article_and_form_around_the_page():
    story = "".join(f"<p>{made_up_text(i, 40)}.</p>" for i in range(4))
    told = "\n".join(f"{made_up_text(i, 40)}." for i in range(4))
    search = "<form action='/find'><label>Find</label><input name='q'> stories here</form>"
    assert main_text(f"<nav><h1>Site</h1></nav><main><h1>Title</h1>{search}<article>{story}</article></main>") == f"Title\n{told}"
    assert main_text(f"<body><form id='page'><nav>Menu</nav><div>{search}</div><main>{story}</main></form></body>") == told


def test_elements_that_are_never_closed():
    assert main_text("<div>x " * 50_000).split("\n") == ["x"] * 50_000
    assert main_text("<div class='ad'>" * 50_000 + LONG) == main_text(f"<div class='ad'>{LONG}</div>")
