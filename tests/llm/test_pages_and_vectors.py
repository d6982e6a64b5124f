"""Web archives, main text and nearest neighbours on small inputs made up here."""

import base64
import gzip
import hashlib
import itertools
import random

import numpy as np
import pytest

DATE = "2026-01-01T00:00:00Z"


def record(i, payload):
    from touchline.llm.warc import record_bytes

    return record_bytes(f"urn:row:{i}", payload, "http://a.example/x y", DATE)


@pytest.mark.parametrize("packed", [False, True])
def test_reader_recovers_the_records_after_damage(packed):
    """Bytes are broken on purpose: a flipped byte, a cut record, and noise between records."""
    from touchline.llm.warc import gzip_member, read_archive

    parts = [record(i, f"<p>page {i} WARC/1.1 \x1f</p>".encode() * (i + 1)) for i in range(6)]
    parts = [gzip_member(p) for p in parts] if packed else parts
    parts[1] = parts[1][:-30] + bytes([parts[1][-30] ^ 1]) + parts[1][-29:]
    parts[3] = parts[3][: len(parts[3]) // 2]
    parts.insert(5, b"noise WARC/1.0 \x1f\x8b\x08 more")
    data = b"".join(parts)
    found = list(read_archive(data))
    assert [h["warc-record-id"] for _, _, h, _ in found if h] == [f"<urn:row:{i}>" for i in (0, 2, 4, 5)]
    borders = [0, *itertools.accumulate(map(len, parts))]
    gaps = [(at, size) for at, size, headers, _ in found if headers is None]
    assert gaps == [(borders[i], len(parts[i])) for i in (1, 3, 5)]
    assert sum(size for _, size, _, _ in found) == len(data) and list(read_archive(b"")) == []


def test_damaged_members_give_their_sound_records():
    """Members of six records, broken on purpose: one record is changed, one member is cut, one has a wrong checksum."""
    from touchline.llm.warc import gzip_member, read_archive

    rng = random.Random(2)
    parts = [record(i, rng.randbytes(50_000)) for i in range(6)]
    ids = lambda data: [h["warc-record-id"][9:-1] for _, _, h, _ in read_archive(data) if h]
    gaps = lambda data: [(at, size) for at, size, h, _ in read_archive(data) if h is None]
    changed = gzip_member(b"".join([*parts[:2], parts[2][:-9] + b"?" + parts[2][-8:], *parts[3:]]))
    assert ids(changed) == ["0", "1", "3", "4", "5"] and gaps(changed) == [(0, len(changed))]
    whole = gzip_member(b"".join(parts))
    cut = whole[: len(whole) * 9 // 12]
    after = gzip_member(record(7, b"next"))
    for data in (cut, cut + after):
        assert ids(data)[:4] == ["0", "1", "2", "3"] and gaps(data) == [(0, len(cut))]
    assert ids(cut + after)[4:] == ["7"]
    wrong = whole[:-8] + bytes([whole[-8] ^ 1]) + whole[-7:]
    assert ids(wrong + after) == ["0", "1", "2", "3", "4", "5", "7"] and gaps(wrong + after) == [(0, len(wrong))]


def test_archives_are_bounded_in_bytes(spark, scratch):
    from touchline.llm import warc

    rng = random.Random(3)
    rows = [(i, None, rng.randbytes(30_000 if i == 7 else 3_000)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, uri string, payload binary").coalesce(1)
    warc.write_archives(df, f"{scratch}/archives", archive_bytes=40_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{scratch}/archives").select("length").collect()]
    assert len(sizes) > 4 and max(sizes) < 45_000
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert got == {f"urn:row:{i}": p for i, _, p in rows}


def test_a_member_of_over_16_mib_can_be_read():
    from touchline.llm.warc import gzip_member, read_archive

    big = record(1, b"x" * (1 << 24))
    member = gzip_member(big)
    assert member[-1] == 0 and gzip.decompress(member) == big
    assert [h["warc-record-id"] for _, _, h, _ in read_archive(member + gzip_member(record(2, b""))) if h] == ["<urn:row:1>", "<urn:row:2>"]


def test_archives_hold_each_payload_once(spark, scratch):
    from touchline.llm.warc import read_archives, write_archives

    payloads = [b"same", b"", b"\x00\xff\n\r\n\r\n", b"same", None, b"same", "é😀".encode()]
    table = [(i, None if i == 2 else f"http://h.example/{i}\n", p, "x") for i, p in enumerate(payloads)]
    df = spark.createDataFrame(table, "id long, uri string, payload binary, digest string")
    write_archives(df, f"{scratch}/archives", min_revisit_bytes=1)
    got = {r.record_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(payloads)
    for i, payload in enumerate(payloads):
        r, payload = got[f"urn:row:{i}"], payload or b""
        again = payload == b"same" and i != 5
        assert r.kind == ("revisit" if again else "response") and r.refers_to == ("urn:row:5" if again else None)
        assert r.payload_bytes == len(payload) and r.payload == (None if again else payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_minimum_cut_equals_trying_every_labelling():
    from touchline.llm.main_text import minimum_cut

    rng = random.Random(8)
    for _ in range(300):
        n = rng.randrange(1, 9)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}
        cost = lambda side: sum(abs(s) for s, k in zip(scores, side) if (s > 0) != k) + sum(w for (a, b), w in edges.items() if side[a] != side[b])
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(minimum_cut(scores, edges)) == pytest.approx(best)


def test_main_text_leaves_out_what_surrounds_the_article():
    from touchline.llm.main_text import main_text

    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="post">
    <header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li></ul></nav>
    <div class="cookie-notice">We use cookies.</div><div id="content"><article><header><h1>A &amp; B</h1></header>
    <p>First   paragraph <b>with bold<br>and a break.<p>Second one, 2 &lt; 3.</p><script>var a = "<p>no</p>";</script>
    <div class="ad">Buy this now.</div><ul><li>One item.</li><li>Two items.</li></ul><p>End.</p></article></div>
    <aside>Most read stories of today.</aside><section class="comments"><p>I liked this a lot, thank you.</p></section>
    <form><label>Mail</label><textarea>x</textarea></form><footer>&copy; Someone.</footer></body></html>"""
    want = "A & B\nFirst paragraph with bold and a break.\nSecond one, 2 < 3.\nOne item.\nTwo items.\nEnd."
    assert main_text(page) == want
    assert main_text("") == "" and main_text("<p>") == "" and main_text("<<<a <b") is not None
    assert main_text("<script>" + "x" * 100_000) == "" and len(main_text("<div>" * 3000 + "Some words in a page, all alone.")) > 0


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar"><article>{}</article></div>', '<article class="post comments-open">{}</article>',
    '<div class="layout-sidebar-right">{}</div>', '<main><div class="text hidden md:block">{}</div></main>',
    '<article title="The hidden cost">{}</article>', "<article title='display: none'>{}</article>",
])
def test_main_text_survives_names_of_the_layout(wrapper):
    from touchline.llm.main_text import main_text

    lines = ["The town opened its new bridge on Monday, after four years of work and many long delays.", "Over two thousand people walked across it on the first day, and most of them liked the view."]
    around = '<nav><a href="/">Home</a></nav>{}<div class="sidebar"><a href="/x">More</a></div><section class="comments"><p>I liked this a lot, thank you.</p></section>'
    page = around.format(wrapper.format("".join(f"<p>{line}</p>" for line in lines) + '<div class="ad">Buy this now.</div>'))
    assert main_text(page) == "\n".join(lines)
    for hidden in ("<div hidden>", '<div id="a" hidden="">', '<div style="color: red; display:none">'):
        assert main_text(f"<article><p>{lines[0]}</p>{hidden}<p>{lines[1]}</p></div></article>") == lines[0]


def test_main_text_keeps_formulas():
    from touchline.llm.main_text import main_text

    formula = '<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding="application/x-tex">E=m</annotation></semantics></math>'
    assert main_text(f"<article><p>We know that {formula} holds here.</p></article>") == "We know that E=m holds here."


def test_extract_keeps_every_row(spark):
    from touchline.llm.main_text import extract

    df = spark.createDataFrame([(1, None, None, 1), (None, "u", "<article><p>Text of it.</p></article>", 2), (1, None, None, 1)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract(df).collect()), key=repr) == [(1, None, ""), (1, None, ""), (None, "u", "Text of it.")]


def test_nearest_neighbours_against_all_vectors(spark):
    from touchline.llm.neighbours import search

    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 24))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.7 * rng.standard_normal((3000, 24))).tolist()
    vectors[100:900] = [vectors[100]] * 800  # one vector in over a quarter of the rows
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    table = [*enumerate(vectors + odd), (None, vectors[0])]
    df = spark.createDataFrame(table, "id long, vector array<double>").repartition(6)
    got = {}
    for r in search(df.where("id % 20 = 0"), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert sorted(got) == list(range(0, 3000, 20))
    for query, found in got.items():
        score = (unit @ unit[query]).round(12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        assert len(found) == 5 and all(s == pytest.approx(float(unit[query] @ unit[i]), abs=1e-12) for i, s in found)
        hits += len(set(best.tolist()) & {i for i, _ in found})
    assert hits >= 0.95 * 5 * len(got)
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0])], df.schema)
    assert [tuple(r) for r in search(few, few).orderBy("query_id").collect()] == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert search(few.limit(0), few.limit(0)).count() == 0


def test_a_page_that_ends_inside_a_tag_takes_no_time():
    """Made-up pages cut off inside an attribute with many quotation marks."""
    import time

    from touchline.llm.main_text import split_blocks

    article = "<article><p>The text of the article, before the cut.</p>"
    start = time.perf_counter()
    for cut in ("<div data-json='" + '{"a":">",' * 500, '<div title="' + "it's <b " * 1001, "<a " + "\"' " * 1000, "<p class=", "<"):
        texts = [text for text, *_ in split_blocks(article + cut)]
        assert texts[0] == "The text of the article, before the cut."
        assert len(texts) == 1 or cut == "<"
    assert time.perf_counter() - start < 1
    assert [text for text, *_ in split_blocks("<p a='>' b=\">\">one</p><p title=\"5\" tall'>two</p>")] == ["one", "two"]
