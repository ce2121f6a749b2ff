"""Main text of small made-up pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm.page_text import main_text, page_text

LONG = "The ferry left at noon, as it had every day since the war, and nobody on deck looked back at the town."
MORE = "By evening the wind had turned, and the captain, who trusted no forecast, ordered the lamps lit early."


def page(body, head="<title>Site - Ferry</title><style>p{}</style><script>var a='<p>no</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    html = page(f"""
        <header><a href="/">Home</a> Daily News, since 1901.</header>
        <nav><ul><li><a href=a>World</a><li><a href=b>Local</a></ul></nav>
        <div class="cookie-notice">We use cookies, and so do our partners. Accept all of them, please, or leave.</div>
        <article><h1>The&nbsp;ferry</h1><p>{LONG} &amp; <b>so</b>
           on</p><p>{MORE}<br>Short.</p><form>Your mail: <input> Subscribe now, it is free!</form></article>
        <div id="comments"><p>{LONG} What a lovely story, thank you, I was there too!</p></div>
        <aside>Read also: ten harbours, seen from above.</aside><footer>&copy; 2024, all rights reserved.</footer>""")
    assert main_text(html) == f"The ferry\n{LONG} & so on\n{MORE}\nShort."


def test_pages_without_an_article_element():
    menu = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(9))
    html = page(f'<ul>{menu}</ul><div><div><h2>Ferry</h2><p>{LONG}<p>{MORE}</div></div><div class="footer">Imprint.</div>')
    assert main_text(html) == f"Ferry\n{LONG}\n{MORE}"


def test_long_parts_do_not_displace_the_article():
    lines = [f"{LONG} {MORE}"] * 10
    for part in ("<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<table><tr><td>{}</td></tr></table>",
                 "<div class=code><pre>{}</pre></div>"):
        quoted = " ".join([LONG] * 20)
        html = page(f"<div><h1>Ferry</h1>{''.join(f'<p>{x}</p>' for x in lines)}{part.format(quoted)}</div><section>Imprint.</section>")
        assert main_text(html) == "\n".join(["Ferry", *lines, quoted])
    html = page(f"<div><h1>Ferry</h1><p>He said:</p><blockquote><p>{' '.join([LONG] * 50)}</p></blockquote></div>")
    assert main_text(html).startswith("Ferry\nHe said:\n")


def test_names_of_elements():
    html = f"""<body class="home has-sidebar"><div class="siteHeader">Daily News, since 1901.</div>
        <div class="post"><div class="post-header"><h1>Ferry</h1></div><p>{LONG}</p><p>{MORE}</p></div>
        <div class="side-bar">Popular today, as ever.</div><div id=readerComments><p>{LONG}</p></div>
        <div class="notices">Closed on Monday, sorry.</div></body>"""
    assert main_text(html) == f"Ferry\n{LONG}\n{MORE}"


def test_names_on_the_article_and_around_it():
    text = f"<h1>Ferry</h1><p>{LONG}</p><p>{MORE}</p>"
    side = '<div class="sidebar">Popular today, as ever.</div>'
    remarks = f'<ol id="comments"><li><article class="comment-body"><p>{" ".join([LONG] * 9)}</p></article></li></ol>'
    widgets = "".join(f'<div class="page-widget widget-{i}">{part}</div>' for i, part in enumerate(text.split("<p>")))
    for body in (f'<article class="post category-social-media">{text}</article>{side}{remarks}',
                 f'<div class="content-sidebar-wrap"><div>{text}</div>{side}</div>{remarks}',
                 f'<div class="page comments-open"><div>{text}</div>{side}{remarks}</div><p>1901.</p>',
                 f'<main><div class="social-story">{text}</div>{side}</main>', f'<form id="page"><div>{text}</div>{side}</form>',
                 widgets.replace("</p>", "")):
        assert main_text(page(body)) == f"Ferry\n{LONG}\n{MORE}", body
    notice = f'<div class="cookie-notice"><p>{" ".join(["We use cookies, as do our partners."] * 20)}</p></div>'
    assert main_text(page(f"{notice}<article>{text}</article>")) == f"Ferry\n{LONG}\n{MORE}"


def test_links_of_an_article():
    menu = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(9))
    names = "<li><a href=x>Harbour Post</a><li><a href=y>Port Office</a>"
    books = "<li><a href=z>A. Mate, Ferries of the North, 1912.</a><li><a href=z>B. Cook, Lamps, 1920.</a>"
    text = f"<h1><a href=/ferry>Ferry</a></h1><p>{LONG}</p><p><a href=/more>{MORE}</a></p>"
    want = ["Ferry", LONG, MORE, "A. Mate, Ferries of the North, 1912.", "B. Cook, Lamps, 1920."]
    html = page(f"<article>{text}<ol>{books}</ol><ul>{menu}</ul><h2>Sources</h2><ul>{names}</ul></article>")
    assert main_text(html) == "\n".join([*want, "Sources", "Harbour Post", "Port Office"])
    assert main_text(page(f"<ul>{menu}</ul><div>{text}<ol>{books}</ol><p><a href=a>Home</a> | <a href=b>World</a></p></div>")
                     ).startswith("\n".join(want))
    assert main_text(page(f"<article><a name=top><p>{LONG}</p><p>{MORE}</p></article>")) == f"{LONG}\n{MORE}"
    assert main_text(page(f"<article><p><a href=/more>{MORE}</a></p></article>")) == MORE
    assert main_text(page(f"<ul>{menu}</ul>")) == ""


def test_text_after_scripts_that_compare():
    script = "<script>for(i=0;i<n;i++)f(i)</script>"
    html = page(f"{script}<article><p>{LONG}</p><SCRIPT>if(a<b)c='<!--'</SCRIPT ><svg class=line /><p>{MORE}</p></article>", script)
    assert main_text(html) == f"{LONG}\n{MORE}"


def test_quotes_open_values_only_after_an_equals_sign():
    html = page(f"""<article><p>See <a href=/it's-here>this</a>. {LONG}</p><p title="5" tall">{MORE}</p>
        <p data-x='a>b' id=q"r title = "x > y">It's 5 o'clock.</p><img alt="></article><p>{LONG}</p>""")
    assert main_text(html).startswith(f"See this. {LONG}\n{MORE}\nIt's 5 o'clock.")


def test_unnamed_neighbours_of_an_unmarked_article():
    story = "".join(f"<p>{text}</p>" for text in [LONG, MORE] * 10)
    want = "\n".join(["Ferry", *[LONG, MORE] * 10])
    legal = " ".join(["All rights reserved; no part may be copied, kept or passed on."] * 4)
    for before, after in (("<div>Harbour Post, since 1901.</div>", f"<div>{legal}</div>"), (f"<section>{legal}</section>", ""),
                          ("<div><p>Sign in, or join.</p></div>", f"<div><h4>Most read</h4><p>{MORE}</p></div>")):
        assert main_text(page(f"{before}<div><h1>Ferry</h1>{story}</div>{after}")) == want
        assert main_text(page(f"<div>{before}<div><div><h1>Ferry</h1></div><div>{story}</div></div>{after}</div>")) == want


def test_parts_named_for_what_they_are_about():
    about = "".join(f'<div class="{name}"><p>{MORE}</p></div>' for name in ("share-prices", "social-impact", "ad-industry"))
    rest = '<div class="share-buttons"><a href=a>Post</a> <a href=b>Mail</a></div><div class="related"><p>Read this, too.</p></div>'
    assert main_text(page(f"<article><p>{LONG}</p>{about}{rest}</article>")) == "\n".join([LONG, MORE, MORE, MORE])


def test_broken_and_empty_pages(spark):
    cut = f"<html><body><article><p>{LONG}<p><b>{MORE}</b"
    texts = [None, "", "   ", "<html></html>", "plain words < 3 only", cut, page("<script>never closed"), "<p>" * 5000 + LONG,
             "<div>" * 5000 + LONG, page(f"<article><p>{LONG}</p></article>" + " " * 100_000), "&lt;b&gt; &#233;&#x41; &unknown;"]
    frame = spark.createDataFrame(list(enumerate(texts)), "page_id long, html string")
    got = dict(map(tuple, frame.select("page_id", page_text(F.col("html"))).collect()))
    assert [got[i] for i in range(len(texts))] == [
        "", "", "", "", "plain words < 3 only", f"{LONG}\n{MORE}", "", LONG, LONG, LONG, "<b> éA &unknown;"]
