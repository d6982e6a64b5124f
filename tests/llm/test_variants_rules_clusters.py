"""Spelling variants, repetition rules and centroid clusters against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest


def edits(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:p] + b[p + 1 :] == a for p in range(len(b)))


def plain_variants(counts, times=10):
    out = []
    form = {}
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out)


def variants(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


@pytest.fixture(scope="module")
def counts():
    """Invented words from few letters, with slips of one and two letters, and chains of forms."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abné") for _ in range(rng.choice([1, 2, 5, 7, 8]))): rng.choice([1, 2, 30, 500]) for _ in range(250)}
    word, n = "thinking", 10**9
    while n:
        words[word] = n
        at = rng.randrange(len(word))
        word, n = word[:at] + rng.choice("xyzÿ×") + word[at + rng.choice([0, 1]) :], n // 10
    return words | {"y" * 3000: 40, "y" * 2999: 4, "y" * 2998: 4}


def test_vocabulary_is_never_sent_through_the_driver(spark, counts, monkeypatch):
    from touchline.llm import spelling

    plans, staged = [], spelling.staged

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, name)

    monkeypatch.setattr(spelling, "staged", noted)
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)


def test_variants_equal_all_pairs(spark, counts):
    from touchline.llm.spelling import group_variants

    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    want = plain_variants(counts)
    assert max(len(w) for w, form, root, *_ in want if form and root != form) > 7
    assert variants(group_variants(words)) == want
    with pytest.raises(ValueError):
        group_variants(words, times=1)


def test_words_are_counted_over_whole_texts(spark):
    from touchline.llm.spelling import count_words, spelling_variants

    texts = ["Éclairs éclairs ÉCLAIRS eclairs", "x" * 100_000 + " colours,colours.COLOURS_colors", None, "", " ", "colour5s naïve×s"]
    texts += ["colours " * 9, "colours " * 9]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    plain = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = Counter()
    for w, n in plain.items():
        lower["".join(c.lower() if c.isascii() else c for c in w)] += n
    for least in (1, 2):
        want = {w: n for w, n in lower.items() if len(w) >= 6 and n >= least}
        assert {r.word: r.n for r in count_words(docs, 6, least).collect()} == want
        assert variants(spelling_variants(docs, 6, least)) == plain_variants(want)
    assert spelling_variants(docs.limit(0)).count() == 0


def longest_repeats(words):
    out = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= 3:
                out[i], out[j] = max(out[i], n), max(out[j], n)
    return out


def test_repeat_lengths_equal_all_pairs_of_suffixes():
    from touchline.llm.repetition import repeat_lengths
    from touchline.llm.words import word_hashes

    rng = random.Random(1)
    for _ in range(150):
        texts = [[rng.choice("abcd"[: rng.choice([1, 2, 4])]) for _ in range(rng.choice([0, 1, 2, 3, 5, 30, 60]))] for _ in range(rng.choice([1, 2, 9]))]
        got = repeat_lengths(*word_hashes(pa.array([" ".join(t) for t in texts], pa.string())))
        assert got.tolist() == sum(map(longest_repeats, texts), [])


def plain_rules(text, rules):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    repeats = longest_repeats(words)
    covered = lambda least: {p + k for p, n in enumerate(repeats) if n >= least for k in range(n)}
    windows = Counter(zip(words, words[1:], words[2:]))
    in_windows = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        again += bool(re.search("[^\x20\x09-\x0d]", line)) and line in seen
        seen.add(line)
    passages = covered(rules.passage)
    spans = [p for p in range(len(words) + 1) if (p in passages) != (p - 1 in passages)]
    failed = len(words) < rules.min_words or len(in_windows) > rules.max_window_share * len(words)
    kept = not failed and len(passages) <= rules.max_covered * len(words) and max(repeats, default=0) <= rules.max_longest
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return (len(words), len("".join(words)), symbols, again, len(in_windows), failed, len(passages), max(repeats, default=0), spans, kept)


def test_repetition_rules_equal_a_plain_count(spark):
    from touchline.llm.repetition import Rules, judge_repetition

    rng = random.Random(2)
    word = lambda: rng.choice(["été", "#tag", "a|b", "x y", "日本"]) + str(rng.randrange(300))
    texts = [None, "", " \n \n", "one", "same line\nsame line\n\n\nsame line \n", "a " * 200]
    for size in (49, 60, 150, 300):
        for quoted in (0, 12, 25, 40):
            words = [word() for _ in range(size)]
            words[size // 2 : size // 2] = words[3 : 3 + quoted]
            texts.append("".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words))
    docs = spark.createDataFrame([(i, t, True, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean, n_words int")
    docs = docs.union(docs.limit(3))
    rules = Rules(min_words=50, max_covered=0.25, max_longest=30)
    got = judge_repetition(docs, rules).collect()
    assert len(got) == len(texts) + 3
    assert {r[-1] for r in got if not r.base_failed} == {True, False}
    for r in got:
        assert tuple(r)[1:] == plain_rules(texts[r.doc_id], rules)
    assert judge_repetition(docs.limit(0)).count() == 0


def plain_clusters(rows, k, dims, scale, rounds):
    rows = [(i, v) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    ids, x = [i for i, _ in rows], np.floor(scale * np.array([v for _, v in rows])).astype(int)
    text = lambda i: "" if i is None else i
    first = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"1:{text(ids[j])}".encode()).hexdigest(), x[j].tolist()))[:k]
    centroids = x[first].copy()
    for turn in range(rounds + 1):
        squares = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = squares.min(axis=1)
    return [
        (i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist()) for i, c, d in zip(ids, nearest, least)
    ]


def test_clusters_equal_a_plain_search(spark):
    from touchline.llm.clusters import cluster_vectors

    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(3)]) for i in range(300)]
    rows += [rows[7], rows[7], (7, [1.0, 1.0, 1.0]), (None, [0.5, -2.0, 1.0]), (400, [0.0] * 3), (401, [0.0] * 3)]
    odd = [(500, None), (501, []), (502, [1.0]), (503, [1.0, None, 2.0]), (504, [1.0, math.nan, 2.0]), (505, [math.inf, 0.0, 0.0]), (506, [1e300] * 3)]
    schema = "vec_id long, embedding array<double>, cluster string"
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], schema).repartition(4)
    for k in (1, 6, 1000):
        got = [tuple(r) for r in cluster_vectors(vectors, k=k, dims=3, scale=10.0, rounds=3).collect()]
        assert sorted(got, key=repr) == sorted(plain_clusters(rows, k, 3, 10.0, 3), key=repr)
    assert cluster_vectors(vectors.where("vec_id > 499"), dims=3).count() == 0


def test_search_skips_centroids_that_their_sums_rule_out():
    from touchline.llm.clusters import Centroids

    rng = np.random.default_rng(5)
    centroids = rng.integers(-50, 50, (40, 8)) + 100 * np.arange(40)[:, None]
    vectors = np.repeat(centroids, 20, axis=0) + rng.integers(-9, 9, (800, 8))
    number, distance, computed = Centroids(centroids).nearest(vectors)
    squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()
    assert computed < 3 * len(vectors)
