"""Article text of made-up pages."""

import time

from surfrank.llm.html_text import extract_main_text, main_text

LONG = "The ferry crosses the strait twice a day and carries mostly fruit, timber and the post of the islands."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Ferry</title><style>p {{color: red}}</style></head><body>
      <header><a href="/">Home</a></header><nav><ul><li><a href="/a">Routes</a></li></ul></nav>
      <div class="cookie-notice">We use cookies.</div>
      <main><h1>Ferries &amp; boats</h1><p>{LONG}</p><p>Short.</p><div class="ad-box">Buy ropes!</div>
      <p>Second&nbsp;part: <span class="ad">Buy!</span>  <b>bo</b>ld
         text &lt;here&gt;. {LONG}</p><script>var x = "<p>no</p>";</script></main>
      <section id="comments"><p>{LONG} I liked it.</p></section><footer>Imprint</footer></body></html>"""
    assert main_text(page) == f"Ferries & boats\n{LONG}\nShort.\nSecond part: bold text <here>. {LONG}"


def test_page_without_article_element():
    page = f"<body><div class='menu'><a>One</a> <a>Two</a></div><div><h2>Head</h2><p>{LONG}<p>{LONG}</div><div id=sidebar>{LONG}</div></body>"
    assert main_text(page) == f"Head\n{LONG}\n{LONG}"


def test_marks_that_do_not_name_the_element_keep_the_article():
    body = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p>"
    expected = f"Head\n{LONG}\n{LONG}"
    around = "<nav><a href=/>Home</a></nav><footer>Imprint</footer>"
    for wrapped in (
        f"<form action=/x>{body}<label>Your name</label><select><option>One</select><button>Send</button></form>",
        f'<article class="post tag-search">{body}</article>',
        f'<div class="content with-sidebar">{body}</div>',
        f'<div class="no-comments">{body}</div>',
        f'<div class="search">{body}<div class="ad">Buy!</div></div>',
    ):
        assert main_text(f"<body>{around}{wrapped}</body>") == expected


def test_all_sections_of_a_page_stay():
    section = f"<h2>Part</h2><p>{LONG}</p><ul><li>one</li><li>two</li><li>three</li><li>four</li></ul>"
    text = f"Part\n{LONG}\none\ntwo\nthree\nfour"
    page = "<body><nav><a href=/>Home</a></nav><div id=page>" + f"<div>{section}</div>" * 3 + "</div><footer>Imprint</footer></body>"
    assert main_text(page) == "\n".join([text] * 3)
    assert main_text("<body>" + f"<article>{section}</article>" * 2 + "<article><a href=/x>Teaser</a> of another</article></body>") == "\n".join([text] * 2)


def test_very_many_unclosed_elements_take_little_time():
    started = time.process_time()
    assert main_text("<div>x" * 100_000).count("x") == 100_000
    assert len(main_text("<p><span>" * 50_000 + "</b></i></div>" * 50_000 + LONG)) == len(LONG)
    assert time.process_time() - started < 20


def test_broken_and_empty_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<p>cut <b"), (4, "u", "plain words"), (5, "u", "<!-- open"), (6, "u", "<p>" * 3000 + "deep"), (6, "u", "<div></div>")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(frame).collect())
    assert got == [(1, "", 0), (2, "", 0), (3, "cut", 3), (4, "plain words", 11), (5, "", 0), (6, "", 0), (6, "deep", 4)]
    assert extract_main_text(frame.limit(0)).count() == 0
