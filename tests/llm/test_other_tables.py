"""Embedding, web page and chat operators on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from retainlab.llm import chats, similar_vectors, vector_search, web_text

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 32)).astype("float32")
    x[300:400] = x[0] + 0.15 * rng.normal(size=(100, 32))
    x[400:420] = x[1]
    odd = [(600, None, 1), (601, [0.0] * 32, 1), (602, [float("nan")] * 32, 1), (603, [None] * 32, 1), (604, x[1].tolist(), None)]
    return x, [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + odd


def test_similar_vectors_match_brute_force(spark):
    x, rows = made_vectors()
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.arange(600) % 2
    near = (u @ u.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(600)] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(600, 605)) and len(got) == 605


def test_nearest_vectors_reach_nearly_all(spark):
    x, rows = made_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    every, hits = np.vstack([x, x[1]]).astype(float), 0
    ids = np.r_[np.arange(600), 604]
    for q in range(0, 600, 20):
        far = np.sqrt(((every - every[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != q][:10]
        own = found[found.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and (own.score.diff().dropna() >= 0).all()
        hits += len(set(own.vec_id) & set(ids[order]))
    assert hits >= 0.95 * 300


def test_page_text(spark):
    page = (
        "<html><head><title>T</title></head><body><div class=menu><a href=/>Home</a></div>"
        "<div class='post-{0}'><h1>Head &amp; title</h1><p>First\n  part<br>goes on<p>Second <b>bold<script>x('</p>')</script></b> part"
        "<div class='comments'><p>Reader says</p></div></div><footer>Foot</footer></body></html>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + [(5, None, None), (6, "x", ""), (7, "http://h.example/7", "plain < text")]
    got = {r.page_id: r.text for r in web_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "Head & title\nFirst part goes on\nSecond bold part" for i in range(5))
    assert (got[5], got[6], got[7]) == ("", "", "plain < text")


def test_title_and_lead_beside_the_body_belong_to_the_article():
    body = "<h1>Title</h1><p>Lead</p><div class=entry-content><p>" + "Long text. " * 30 + "</p></div>"
    for around in ("<article>{}</article>", "<main><div>{}</div></main>", "<div class=post>{}</div>"):
        page = f"<body><div class=teaser><p>Other news</p></div>{around.format(body)}</body>"
        assert web_text.text_at(page, web_text.proposal(page)[0]).split("\n") == ["Title", "Lead", ("Long text. " * 30).strip()]


def test_marked_names_and_forms_keep_the_article():
    long = ("Long text. " * 30).strip()
    article = f"<h1>Title</h1><p>{long}</p><h2 id=related-work>Related work</h2><p class=notice>Note</p>"
    menu = "<div class=menu>Home</div><form>Your name</form>"
    for start, end in (("<form id=aspnetForm>", "</form>"), ("<div class='search page'>", "</div>"), ("<div>", "</div>")):
        page = f"<body>{start}<div class=menu>Home</div><div>{article}</div>{end}{menu}</body>"
        assert web_text.text_at(page, web_text.proposal(page)[0]).split("\n") == ["Title", long, "Related work", "Note"]
    comments = f"<body><div><h1>Title</h1><p>Short</p></div><div class=comments><p>{long}</p></div></body>"
    assert web_text.text_at(comments, web_text.proposal(comments)[0]) == "Title\nShort"


def test_custom_elements_marked_paragraphs_and_long_comments():
    long = ("Long text. " * 30).strip()
    icons = f"<body><div><svg-icon></svg-icon><h1>Title</h1><title-bar>Bar</title-bar><p class=advert>Buy</p><p>{long}</p><p class='cookie-notice'>Cookies</p></div></body>"
    assert web_text.text_at(icons, web_text.proposal(icons)[0]).split("\n") == ["Title", "Bar", long]
    page = f"<body><div><h2>Head</h2><p>Short article.</p></div><div id=comments><p>{long}</p><p>{long}</p></div></body>"
    assert web_text.text_at(page, web_text.proposal(page)[0]) == "Head\nShort article."
    page = f"<body><div class='post comments-open'><p>{long}</p></div></body>"
    assert web_text.text_at(page, web_text.proposal(page)[0]) == long


def test_snapshots_of_a_growing_chat_collapse(spark):
    # Made-up turns; chat 1 grows over three snapshots, 4 equals 3, and 5 has an empty turn.
    turns = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (3, 2, "user", "c")]
    turns += [(4, t, r, x) for _, t, r, x in turns[3:]] + [(5, 0, None, None), (5, 0, None, None), (None, 0, "user", "z")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chats.maximal_conversations(table).collect()}
    assert set(got) == {3, 5} and got[5] == (1, "<|im_start|>user\n<|im_end|>\n")
    assert got[3][1] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n<|im_start|>user\nc<|im_end|>\n"
    assert chats.maximal_conversations(table.where(F.lit(False))).count() == 0
