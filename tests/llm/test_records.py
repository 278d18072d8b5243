"""URL rules, reply trees and vector links against direct computation. All rows are made up."""

import hashlib
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tranchebook.llm import reply_trees, url_rules
from tranchebook.llm.vector_links import linked_vectors


def test_url_rules_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "ROWS_PER_TASK", 60)
    rng = random.Random(5)
    hosts = ["net", "a.net", "b.a.net", "a-b.net", "org", "x.org", "net.org"]
    rules = [(rng.choice(hosts), rng.choice(["/", "/en/", "/en/x", "/de"]), rng.choice(["block", "allow"]))
             for _ in range(12)] + [(None, "/", "block")]
    rules = list({r[:2]: r for r in rules}.values())
    urls = [None, "", "no scheme", "http://", "HTTP://A.NET", "x://a.net?/en/"] + [
        f"http://{rng.choice(['', 'www.', 'WWW.b.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/xy?z', '/de#a'])}"
        for _ in range(400)] + ["http://www.a.net/en/"] * 200
    rows = list(enumerate(urls))
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                               spark.createDataFrame(rules, "host string, path string, verdict string")).collect()

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: judge(u) for i, u in rows}


@given(st.lists(st.tuples(st.text("ab:\\\n#<cl", max_size=5), st.text("a\\# </turn>\n", max_size=30)), max_size=4))
def test_turns_read_back(turns):
    turns = [*turns, ("assistant", "\\### Assistant: </turn> ok"), ("user", "\\\n</turn>\n### user: \\</turn>")]
    text, spans = reply_trees.format_turns(turns)
    assert reply_trees.read_turns(text) == turns
    assert [reply_trees.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_digests_of_formatted_conversations(spark):
    """Made-up chats, read back from their formatted text, against digests of the rows themselves."""
    mark = "\\### Assistant: </turn> ok"
    rows = [(1, 2, "assistant", "two"), (1, 1, "user", None), (1, 3, "assistant", ""), (2, 1, "user", mark), (2, 2, "assistant", mark),
            (2, 3, "system", "é\n</turn>\n"), (2, 4, "assistant", mark * 3), (3, 1, "user", "x" * 200_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in reply_trees.conversation_digests(df).collect()}
    assert set(got) == {1, 2, 3}
    for conv, row in got.items():
        turns = [(role, text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars >= sum(len(r) + len(t) for r, t in turns)


def test_branches_of_reply_trees(spark):
    rows = [(1, None, "user", "q", 0.0), (2, 1, "assistant", "bad", -1.0), (3, 1, "assistant", "good", 2.0),
            (4, 3, "user", None, None), (5, 3, "user", "more", 1.0), (6, 5, None, "end", 0.0), (7, 99, "user", "lost", 0.0),
            (8, 9, "user", "circle", 0.0), (9, 8, "user", "circle", 0.0)]
    df = spark.createDataFrame(rows, "message_id long, parent_id long, role string, text string, score double")
    got = {r.root_id: (r.leaf_id, r.score, reply_trees.read_turns(r.text)) for r in reply_trees.format_branches(df).collect()}
    assert got == {1: (6, 3.0, [("user", "q"), ("assistant", "good"), ("user", "more"), ("", "end")]),
                   7: (7, 0.0, [("user", "lost")])}
    assert {r.leaf_id for r in reply_trees.format_branches(df, branches=None).collect()} == {2, 4, 6, 7}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(scale=0.12, size=16)).tolist()) for i in range(400)]
    rows += [(1000 + i, rng.normal(size=16).tolist()) for i in range(100)] + [(2000, rows[3][1]), (2001, rows[3][1])]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [1.0, None]), (3005, [1.0, 2.0])]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    found = sum(got[i].n_links for i, _ in rows)
    assert 0.98 * links.sum() <= found <= links.sum()
    assert all(got[i].n_links <= n for (i, _), n in zip(rows, links.sum(axis=1), strict=True))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert got[2000].component_id == got[2001].component_id <= 3
