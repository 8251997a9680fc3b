"""Labelled pages from which the content model learns.

The pages are made up for training. data-content="1" marks an element and all
below it as main text, data-content="0" as anything else; the attribute is
never evidence. The layouts differ on purpose: with and without semantic
elements, with class names only, with unclosed tags, and with parts inside
the article that do not belong to it.
"""

LONG = ("The river rose slowly through the night and the town woke to find the lower streets under water. "
        "Volunteers carried sandbags until noon, when the rain finally eased. Nobody was hurt. ")
MID = "Several farms upstream had already moved their cattle to higher ground. "
SHORT = "It held."
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("home", "news", "sport", "weather", "about"))

PAGES = [
    f'<html><head><title>Flood</title></head><body><nav><ul>{LINKS}</ul></nav><div class="ad">{MID}</div>'
    f'<article data-content="1"><h1>Flood reaches the town</h1><p>{LONG}</p><p>{SHORT}</p><p>{MID}</p></article>'
    f'<footer>&copy; example.org &middot; {MID}</footer></body></html>',

    f'<body><header><div class="logo">Daily</div><nav><a href="/">Home</a> <a href="/a">Archive</a></nav></header>'
    f'<main><article data-content="1"><header><h1>Bridge reopens</h1></header><p><b>{MID}<br><p>{LONG}<p>{SHORT}'
    f'<h2>What next</h2><ul><li>{MID}</li><li>{SHORT}</li></ul><blockquote>{MID}</blockquote>'
    f'<aside data-content="0"><h3>Related</h3><ul>{LINKS}</ul></aside>'
    f'<form data-content="0"><label>Email</label><button>Subscribe</button></form></article></main>'
    f'<aside class="sidebar"><h3>Most read</h3><p>{MID}</p><ul>{LINKS}</ul></aside>'
    f'<section class="comments"><h3>Comments</h3><div class="comment"><p>{LONG}</p></div>'
    f'<div class="comment"><p>{MID}</p></div></section><footer><p>{LONG}</p></footer></body>',

    f'<body><div id="header"><div class="menu"><ul>{LINKS}</ul></div></div><div class="cookie-notice"><p>{LONG}</p>'
    f'<button>Accept</button></div><div id="content" data-content="1"><h1>Harvest</h1><div class="entry"><p>{LONG}</p>'
    f'<p>{SHORT}</p><table><tr><td>{SHORT}</td><td>{SHORT}</td></tr></table><p>{LONG}</p></div>'
    f'<div class="share" data-content="0"><a href="/s">Share</a></div>'
    f'<div id="comments" data-content="0"><p>{LONG}</p><p>{MID}</p></div></div>'
    f'<div id="sidebar"><div class="widget"><h3>Tags</h3><p>{MID}</p></div></div><div id="footer"><p>{MID}</p></div></body>',

    f'<body><div class="topbar"><p>{SHORT}</p></div><div class="post" data-content="1"><h2>Notes</h2><p>{MID}</p>'
    f'<pre>{SHORT}</pre><p>{LONG}</p><div class="advert" data-content="0"><p>{LONG}</p></div><p>{SHORT}</p></div>'
    f'<div class="related"><h3>More</h3><ul>{LINKS}</ul></div><div class="newsletter"><form><p>{MID}</p></form></div>'
    f'<div class="copyright">{MID}</div></body>',

    f'<body><nav>{MID}</nav><article data-content="1"><h1>{SHORT}</h1><p>{SHORT}</p></article><footer>{LONG}</footer></body>',

    f'<body><main data-content="1"><h1>Guide</h1><section><h2>First</h2><p>{LONG}</p><ol><li>{SHORT}</li><li>{MID}</li>'
    f'</ol></section><section><h2>Second</h2><p>{SHORT}</p><figure><figcaption>{SHORT}</figcaption></figure></section>'
    f'<div class="notice" data-content="0">{MID}</div><nav class="pagination" data-content="0"><a href="/2">2</a></nav>'
    f'<section class="comments" data-content="0"><p>{LONG}</p><form><p>{SHORT}</p></form></section></main>'
    f'<aside><p>{LONG}</p></aside></body>',

    f'<body><div class="banner"><p>{LONG}</p></div><div class="story" data-content="1"><p>{LONG}</p><p>{LONG}</p></div>'
    f'<div class="promo"><p>{LONG}</p></div><div class="replies"><ul><li><p>{LONG}</p></li></ul></div></body>',

    f'<body><table><tr><td class="nav"><ul>{LINKS}</ul></td><td class="main" data-content="1"><p>{LONG}<p>{MID}<p>{SHORT}'
    f'</td></tr></table><div class="popup"><p>{MID}</p></div></body>',

    f'<body><article data-content="1">{LONG}</article><section id="reviews"><p>{MID}</p></section>'
    f'<div role="complementary"><p>{LONG}</p></div><div role="contentinfo"><p>{SHORT}</p></div></body>',

    f'<body><p data-content="1">{LONG}</p><p data-content="1">{MID}</p><div class="footer"><p>{SHORT}</p></div></body>',
]

# Parts that stand inside or beside main text without belonging to it.
FOREIGN = ("section comments", "div comments", "section reader-comments", "ol commentlist", "div comment", "div replies",
           "aside", "aside related", "nav", "nav breadcrumb", "div ad", "div advert", "div sponsored", "div promo",
           "div notice", "div cookie-banner", "p notice", "div newsletter", "form", "form search", "footer",
           "header masthead", "div sidebar", "div share", "div menu", "ul menu", "div related", "div disclaimer")


def _with_part(part: str, text: str, tag: str, inside: bool) -> str:
    name, _, names = part.partition(" ")
    foreign = f'<{name} class="{names}" data-content="0"><h3>{SHORT}</h3><p>{text}</p></{name}>'
    story = f"<h1>{SHORT}</h1><p>{LONG}</p><h2>{SHORT}</h2><p>{SHORT}</p>"
    if inside:
        return f'<body><{tag} data-content="1">{story}{foreign}<p>{MID}</p></{tag.split()[0]}></body>'
    return f'<body>{foreign}<{tag} data-content="1">{story}<p>{MID}</p></{tag.split()[0]}></body>'


PAGES += [_with_part(part, text, tag, inside) for k, part in enumerate(FOREIGN)
          for text, tag, inside in ((LONG, "article", True), (MID, "main", True), (LONG, 'div class="content"', k % 2 == 0))]
