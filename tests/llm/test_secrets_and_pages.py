"""Secret scan and main text; all credentials and pages here are made up for the tests."""

from __future__ import annotations

import pytest

from flowlens.llm import main_text, secret_scan
from tests.llm.rows import ODD_TEXTS, documents

# Invented credentials in the published formats.
SECRETS = [
    'x PassWord = "hunter2hunter2" y token=abc token: "deadbeefdeadbeefdeadbeef01"',
    "AKIA" + "A1" * 10 + " AKIA" + "B" * 3 + " apikey:a.b/c+d",
    "api_key='secret=abcdefgh' " + "0123456789abcdef" * 2,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 18 + " xoxb-" + "1" * 12,
    "AIza" + "b" * 35 + " sk_live_" + "c" * 20 + " eyJ" + "a" * 10 + ".eyJ" + "b" * 12 + ".c see ftp://me:pass@host/",
    "a secret meeting about tokens and http://example.com/",
]


def test_index_finds_what_full_scans_find():
    texts = [text or "" for text in (*SECRETS, *ODD_TEXTS)]
    rules = secret_scan.RULES
    full = [sorted((s, n, e) for n, rule in enumerate(rules) for s, e in rule.spans(text)) for text in texts]
    assert secret_scan.find_spans(texts) == full
    assert {n for own in full for _, n, _ in own} == set(range(len(rules)))
    assert full[5] == []


def test_queries_follow_from_the_expressions():
    assert secret_scan.trigram_query("abcd") == [frozenset([frozenset(["abc", "bcd"])])]
    assert secret_scan.trigram_query("x(abc|def)?y+") == []
    assert secret_scan.trigram_query("a[bc]d") == [frozenset([frozenset(["abd"]), frozenset(["acd"])])]
    assert secret_scan.trigram_query("[0-9a-f]+") == []


def test_lengths_count_after_matching(spark):
    rows = documents(spark, SECRETS).select("text", secret_scan.secret_spans("text").alias("s")).collect()
    spans = {text: [(s.kind, text[s.start : s.end]) for s in own] for text, own in rows}
    assert spans[SECRETS[0]][0] == ("assign", 'PassWord = "hunter2hunter2')
    assert ("assign", "token=abc") not in spans[SECRETS[0]]
    assert [kind for kind, _ in spans[SECRETS[1]]] == ["access", "assign"]


def test_redaction_leaves_the_rest(spark):
    docs = documents(spark, [*SECRETS, None, "clean text"])
    rows = {row.doc_id: row.new for row in docs.select("doc_id", secret_scan.redact_secrets("text").alias("new")).collect()}
    assert rows[6] is None and rows[7] == "clean text" and rows[5] == SECRETS[5]
    assert rows[0] == 'x [SECRET]" y token=abc [SECRET]"'
    assert secret_scan.hide_spans("abcdef", [(1, 0, 4), (2, 1, 5)]) == "a[SECRET]f"


# An invented key body: three full lines and a short one.
KEY_LINES = ["MIIE" + "aB3/" * 15, "nR+9" * 16, "tZ0k" * 16, "Qw8="]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", " ", "\n  > "])
@pytest.mark.parametrize("fields", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF", ""]])
@pytest.mark.parametrize("end", [["-----END RSA PRIVATE KEY-----"], []])
def test_no_part_of_a_private_key_is_left(line_end, fields, end):
    key = line_end.join(["-----BEGIN RSA PRIVATE KEY-----", *fields, *KEY_LINES, *end])
    text = f"before {key}\nand after"
    assert secret_scan.hide_spans(text, secret_scan.find_spans([text])[0]) == "before [SECRET]\nand after"


def test_text_after_a_mentioned_key_header_stays():
    text = "It starts with -----BEGIN PRIVATE KEY-----, then come lines. It ends with -----END PRIVATE KEY-----."
    hidden = secret_scan.hide_spans(text, secret_scan.find_spans([text])[0])
    assert hidden == "It starts with [SECRET], then come lines. It ends with -----END PRIVATE KEY-----."


@pytest.mark.parametrize(("user", "password"), [("me", "Zy_9" * 200), ("Zy_9" * 200, "x"), ("me", "a:b")])
def test_passwords_in_addresses_of_any_length(user, password):
    # Invented credentials.
    text = f"clone https://{user}:{password}@host/repo now"
    assert secret_scan.hide_spans(text, secret_scan.find_spans([text])[0]) == "clone [SECRET]host/repo now"


ARTICLE = """<html><head><title>T</title><script>if (a<b) { "</p>" }</script></head><body class="page">
<div class="top menu"><a href="/a>b">Home</a> <a href="/b">More</a></div><!-- <p>old</p> -->
<article><header><h1>Caf&eacute; &amp; bar</h1></header><p>First <b>bold</b>&nbsp;line<br>goes on
 here.<p>Yes.</p><ul><li>One point</li><li>Another point</li></ul>
<aside><p>An advert of many words that could be a paragraph of the text itself.</p></aside>
<div id="comments"><p>I liked this text a lot and want to say so here in many words.</p></div></article>
<form><p>Subscribe to our letter by leaving your address here.</p></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (ARTICLE, "Café & bar\nFirst bold line goes on here.\nYes.\nOne point\nAnother point"),
        (None, ""),
        ("", ""),
        ("<nav><a href=x>a</a></nav>", ""),
        ("<article><p>unclosed <b>tags <p>and one < two", "unclosed tags\nand one < two"),
        ("<p>" + "word " * 50 + "</p><script>never closed", "word " * 49 + "word"),
    ],
)
def test_main_text(page, text):
    assert main_text.main_text_of(page, main_text.train_tree()) == text


PARAGRAPHS = "<p>" + "word " * 40 + "</p><p>" + "more " * 30 + "</p>"
PARAGRAPH_TEXT = "word " * 39 + "word\n" + "more " * 29 + "more"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<body class="single no-sidebar">{PARAGRAPHS}</body>', PARAGRAPH_TEXT),
        (f'<body class="sidebar"><main class="widget">{PARAGRAPHS}</main></body>', PARAGRAPH_TEXT),
        (f'<article class="post has-comments">{PARAGRAPHS}</article>', PARAGRAPH_TEXT),
        (f'<article><header class="entry-header"><h1>A headline</h1></header>{PARAGRAPHS}</article>', f"A headline\n{PARAGRAPH_TEXT}"),
        (f'<article><header class="header"><h1>A headline</h1></header>{PARAGRAPHS}</article>', f"A headline\n{PARAGRAPH_TEXT}"),
        (f'<article>{PARAGRAPHS}<div class="x comment-list">{PARAGRAPHS}</div></article>', PARAGRAPH_TEXT),
        (f'<article>{PARAGRAPHS}<div id="site-footer">{PARAGRAPHS}</div></article>', PARAGRAPH_TEXT),
    ],
)
def test_names_of_the_layout_do_not_hide_text(page, text):
    assert main_text.main_text_of(page, main_text.train_tree()) == text


SHORT = "<p>This page says only a few words about one thing.</p><p>Then it says a few words more about it.</p><p>It ends with a third short paragraph.</p>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><form id=f><article>{PARAGRAPHS}</article></form></body>", PARAGRAPH_TEXT),
        (f"<body><form id=f><div>{PARAGRAPHS}</div><form><p>Your name and address</p></form></form></body>", PARAGRAPH_TEXT),
        (f'<div class="widget"><article>{PARAGRAPHS}</article></div>', PARAGRAPH_TEXT),
        (f'<div class="widget">{PARAGRAPHS}</div>', PARAGRAPH_TEXT),
        (f"<article><p title=it's>one</p>{PARAGRAPHS}<p>it's</p></article>", f"one\n{PARAGRAPH_TEXT}\nit's"),
        (f"""<article><p class="a"">one</p><p data-x = 'a>b'>two</p>{PARAGRAPHS}</article>""", f"one\ntwo\n{PARAGRAPH_TEXT}"),
        (f'<article>{PARAGRAPHS}<div class="reader-comments">{PARAGRAPHS}</div></article>', PARAGRAPH_TEXT),
        (f'<article>{PARAGRAPHS}<div id="user-comments">{PARAGRAPHS}</div><div class=article-ad>Buy this now.</div></article>', PARAGRAPH_TEXT),
        (f"<body>{SHORT}</body>", SHORT[3:-4].replace("</p><p>", "\n")),
    ],
)
def test_wrappers_and_stray_quotes_hide_no_text(page, text):
    assert main_text.main_text_of(page, main_text.train_tree()) == text


def test_empty_table_of_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, html string")
    assert pages.select(main_text.extract_main_text("html")).collect() == []


@pytest.mark.parametrize(
    "before",
    [
        '<svg class="icon" viewBox="0 0 1 1"/>',
        '<svg data-x="a>b" />',
        "<title-bar></title-bar>",
        "<button-group></button-group>",
        "<select-menu/>",
        "<button>",
        "<!-->",
        "<svg><path d='M0'/>hidden</svg><BUTTON>hidden</BUTTON ><style>p > a {}</style><!-- <p>hidden</p> -->",
    ],
)
@pytest.mark.parametrize("after", ["", "<svg><text>hidden</text></svg>"])
def test_hidden_elements_end_where_they_close(before, after):
    page = f"<article>{before}{PARAGRAPHS}{after}</article>"
    assert main_text.main_text_of(page, main_text.train_tree()) == PARAGRAPH_TEXT


@pytest.mark.parametrize("opening", ["<script>", "<style/>", "<textarea>", "<title>", "<!-- "])
def test_raw_elements_that_never_close_hide_the_rest(opening):
    assert main_text.without_hidden(f"<p>text{opening}<p>hidden</p>") == "<p>text "


def test_tree_agrees_with_its_table():
    width = len(main_text.FEATURES) + 1
    rows = [line.split()[:width] for line in main_text.LABELLED_BLOCKS.strip().splitlines()]
    import numpy as np

    table = np.array(rows, float)
    assert (main_text.train_tree().classify(table[:, :-1]) == (table[:, -1] == 1)).all()


def test_report_has_every_page(spark, sf0001):
    rows = main_text.main_text_report(spark, sf0001).toPandas()
    assert len(rows) == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert (rows.text.str.len() == rows.n_chars).all() and (rows.n_chars > 0).mean() > 0.9
