"""Vector search, conversation format and page text on small invented rows."""

import random

from pyspark.sql import functions as F

from cardmill.llm import chat, nearest, page_text


def test_top_k_like_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.0] * 6) for i in range(400, 700)]  # a crowded cell full of ties
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf")])]
    table = nearest.whole_vectors(spark.createDataFrame(rows + odd, "id long, vector array<float>"), "vector", 1)
    found = nearest.top_k(table.where("id % 50 = 0"), table, 5, pivots=7, block_rows=64)
    score = lambda a, b: int(sum(x * y for x, y in zip(a, b, strict=True)))
    expected = [
        (q, rank, i, s)
        for q, v in rows if q % 50 == 0
        for rank, (s, i) in enumerate(sorted(((score(v, w), i) for i, w in rows if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)
    ]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest.top_k(table, table.limit(0)).count() == 0


def test_chats_read_back(spark):
    # made up: texts that imitate the format's marks and escapes
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "assistant", "a\\<|b\\\\|<\\|x\\n"), (1, 2, "us\ner\\n<|", None), (1, 3, "assistant", "ü👩"),
             (2, None, None, "<|attached|>q\nz\\"), (2, 0, "user", "same"), (2, 0, "user", "same"), (None, 1, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    rows = {r.conv_id: r for r in chat.read_chats(chat.format_chats(table)).collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t.role, t.text) for t in rows[conv].turns] == own
        assert rows[conv].loss_texts == [text for role, text in own if role == "assistant"]


def test_attachments_are_listed_in_order(spark):
    part = "named_struct('type', '{}', 'text', {}, 'reference', {}, 'units', {})"
    parts = [part.format("text", "'see'", "null", "null"), part.format("image", "null", "'a.png'", "4L"), part.format("audio", "null", "'b.mp3'", "10L")]
    table = spark.sql(f"select 1L conv_id, 0L turn, 'user' role, array({', '.join(parts)}) parts")
    row = chat.read_chats(chat.format_chats(table)).first()
    assert row.formatted == "<|im_start|>user\nsee<|attached|>image\n<|attached|>audio\n<|im_end|>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1024), ("audio", "b.mp3", 250)]
    assert row.turns[0].text == "see"


PAGE = """<!DOCTYPE html><title>No</title><style>p{}</style><script>var t="</p>";</script><nav><a href=/>Home</a></nav>
<div class="ad">Buy now.</div><article><h1>A &lt; B</h1><p>First<br>line <b>bold <p>Second &amp
 part</p><aside>Not this.</aside><div class="comments"><p>Nor this.</p></div></article><footer>&copy; us</footer>"""


def test_page_text(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>only", "x"), (5, PAGE[: PAGE.index("part")], "x")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract(table).collect()}
    whole = "A < B\nFirst line bold\nSecond & part"
    assert found == {1: (whole, len(whole)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("A < B\nFirst line bold\nSecond &", 30)}


def test_undecided_blocks_follow_their_neighbours():
    long = "It was the end of the day and they all went to the place that they had seen in the morning."
    html = f"<p>Menu</p><div><a href=x>{long}</a></div><h2>Title</h2><p>{long}</p><p>Yes.</p><p>{long}</p>"
    assert page_text.main_text(html) == f"Title\n{long}\nYes.\n{long}"


def test_pages_without_known_words_or_long_blocks_keep_their_text():
    foreign = "Zorza wieczorna zgasła nad jeziorem, potem rybacy wrócili łodziami, niosąc sieci pełne srebrnych ryb, " * 2
    assert page_text.main_text(f"<nav>Menu</nav><div><p>{foreign}</p></div>") == foreign.strip()
    assert page_text.main_text("<nav>Menu</nav><p>One day.</p><p>It rained.</p><footer>Us</footer>") == "One day.\nIt rained."


def test_text_beside_articles_stays():
    long = "It was the end of the day and they all went to the place that they had seen in the morning."
    html = f"<div><p>{long}</p><p>Yes.</p><p>{long}</p></div><article><h2>More</h2></article>"
    assert page_text.main_text(html) == f"{long}\nYes.\n{long}\nMore"


LONG = "It was the end of the day and they all went to the place that they had seen in the morning."


def test_pages_inside_a_form_keep_their_text():
    assert page_text.main_text(f"<body><form><nav>Menu</nav><div><p>{LONG}</p></div></form>") == LONG
    assert page_text.main_text(f"<form><article><p>{LONG}</p><form><p>{LONG} Sign up.</p></form></article></form>") == LONG
    assert page_text.main_text("<form><label>Name</label><button>Send</button></form>") == ""


def test_names_that_only_contain_a_listed_word_keep_their_text():
    page = "<article><p>{0}</p><section class='{1}'><p>{0} Really.</p></section></article>"
    for name, kept in (("related work", True), ("social-history", True), ("related", False), ("related-posts", False), ("social links", False), ("sidebar", False)):
        assert page_text.main_text(page.format(LONG, name)) == (f"{LONG}\n{LONG} Really." if kept else LONG), name


def test_menus_and_hidden_text_in_articles_go():
    items = "".join(f"<li><a href=/{i}>Part {i}</a></li>" for i in range(3))
    hidden = "<p style='color: red; display:none'>Unseen.</p><p hidden>Nor this.</p>"
    assert page_text.main_text(f"<article><ul>{items}</ul><p>{LONG}</p>{hidden}<ul><li><a href=x>One</a> of two</li></ul></article>") == f"{LONG}\nOne of two"


def test_unmatched_tags_are_searched_for_once():
    # a megabyte of made-up broken markup; a search of all open tags at each tag would take many minutes
    assert page_text.main_text("<b><i></u><div><p>" * 60000 + LONG) == LONG
