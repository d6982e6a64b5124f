"""Operators on texts, against plain versions of their rules on small tables made up here."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, edge string"


def made_up_texts(n=160, seed=5):
    """Invented texts: fresh ones, exact and edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd Ef gh,i jk. lmé no p q r s t u v w x y z zz Zz 7".split()) + rng.choice("abcdefgh")
    passage = [word() for _ in range(60)]
    texts = []
    for i in range(n):
        words = [word() for _ in range(rng.choice([1, 4, 5, 30, 80, 200]))]
        if i % 7 == 1 and texts:
            words = (rng.choice(texts) or "x").split()
            for _ in range(rng.choice([0, 1, 3, 9])):
                words[rng.randrange(len(words))] = word()
        if i % 11 == 3:
            at = rng.randrange(len(words))
            words[at:at] = passage[: rng.choice([34, 35, 60])]
        texts.append(rng.choice([" ", "\n", "  ", "\t "]).join(words))
    return [*texts, None, "", "  \n", "a " * 90, "long" * 40_000, texts[3], texts[3]]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, "en", "s", len(t or ""), 1, "x") for i, t in enumerate(texts)]
    rows += [rows[5], rows[9], (None, texts[4], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_copies_keep_the_largest_id(docs):
    from touchline.llm.exact_copies import drop_exact_copies, find_copies, split_deliveries

    groups = defaultdict(list)
    for i, text in pairs(docs):
        groups[text].append(-1 if i is None else i)
    back = lambda i: None if i == -1 else i
    want = [
        (back(i), back(max(ids)), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    ]
    assert rows(find_copies(*split_deliveries(docs))) == sorted(want, key=repr)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(t for _, t in pairs(kept)) == sorted(groups)


def test_fuse_filter_finds_every_key_and_few_others():
    from touchline.llm import fuse

    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 10, 5000, 60_000):
        keys = rng.integers(0, 2**63, n).astype(np.uint64)
        built = fuse.build(keys)
        assert fuse.contains(keys, *built).all()
        others = rng.integers(0, 2**63, 20_000).astype(np.uint64)
        assert n == 0 or fuse.contains(others, *built).mean() < 0.001


def shingles(text):
    words = text.encode().lower().split()
    n = min(5, len(words))
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else frozenset()


@pytest.mark.parametrize("blocks", [(4096, 512), (3, 2)])
def test_near_copies_equal_all_pairs(docs, blocks):
    from touchline.llm.near_copies import drop_near_copies, group_near_copies

    docs = docs.where("doc_id IS NOT NULL")
    found = pairs(docs)
    sets = [shingles(t) for _, t in found]
    group = list(range(len(found)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    low = {g: min(found[k][0] for k in range(len(found)) if group[k] == g) for g in set(group)}
    want = [(i, len(s), low[g] if s else i, i == (low[g] if s else i)) for (i, _), s, g in zip(found, sets, group)]
    got = group_near_copies(docs, 85, *blocks).drop("body")
    assert rows(got) == sorted(want, key=repr)
    if blocks[0] > 3:
        kept = drop_near_copies(docs)
        assert kept.columns == docs.columns and kept.count() <= sum(w[3] for w in want)


def test_repeated_windows_equal_brute_force(docs):
    from touchline.llm.repeats import cut_repeats, remove_repeats

    texts = [(i, t.encode().split()) for i, t in pairs(docs)]
    seen = Counter(tuple(w[s : s + 35]) for _, w in texts for s in range(len(w) - 34))
    want = []
    for i, words in texts:
        gone = {s + k for s in range(len(words) - 34) if seen[tuple(words[s : s + 35])] > 1 for k in range(35)}
        want.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert sum(w[2] for w in want) > 500
    got = [(*r[:3], " ".join((r.kept_text or "").split())) for r in remove_repeats(docs).drop("row").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    cut = cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_cutting_repeats_leaves_all_other_bytes(spark):
    """Line breaks, indentation and null texts stay; the white space around a passage does too."""
    from touchline.llm.repeats import cut_repeats

    passage = "\n".join(f"shared{i}" for i in range(40))
    texts = {
        1: (f"Title é\n\n  {passage}\n\n\tmore  text\n", "Title é\n\n  \n\n\tmore  text\n"),
        2: (f"{passage} end", " end"),
        3: (" def f():\n\n    return 1\r\n", " def f():\n\n    return 1\r\n"),
        4: (None, None),
        5: (" \n", " \n"),
    }
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, "x") for i, (t, _) in texts.items()], SCHEMA)
    got = {r.doc_id: (r.text, r.n_chars) for r in cut_repeats(docs).collect()}
    assert got == {i: (kept, len(kept or "")) for i, (_, kept) in texts.items()}


def test_pieces_cover_documents_and_fit(docs):
    from tokenizers import Tokenizer

    from touchline.llm.packing import Limits, pack_documents

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    limits = Limits(tokens=64, segments=6, loss_tokens=64)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, limits).collect():
        assert r.length <= 64 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in pairs(docs):
        ids = [x for _, piece, _ in sorted(by_doc[i]) for x in piece]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1] and by_doc[i][0][2] == len(ids)
    for places in by_sequence.values():
        end = 0
        assert len(places) <= 6
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_examples_keep_all_three_limits(spark):
    from touchline.llm.packing import Limits, pack_examples

    rng = random.Random(2)
    need = {i: (rng.randrange(0, 90), rng.randrange(0, 40)) for i in range(700)}
    table = spark.createDataFrame([(i, t, min(t, l), "x") for i, (t, l) in need.items()], "id long, t long, l long, sequence_id string")
    placed = defaultdict(list)
    for r in pack_examples(table.coalesce(1), "id", "t", "l", Limits(100, 4, 50)).collect():
        placed[r.sequence_id].append(r.id)
    assert sorted(i for ids in placed.values() for i in ids) == sorted(need)
    for ids in placed.values():
        assert len(ids) <= 4 and sum(need[i][0] for i in ids) <= 100 and sum(min(need[i]) for i in ids) <= 50
    assert len(placed) < 1.3 * sum(t for t, _ in need.values()) / 100


def test_examples_larger_than_a_sequence_are_in_none(spark):
    from touchline.llm.packing import Limits, pack_examples

    table = spark.createDataFrame([(1, 5, 5), (2, 101, 1), (3, 60, 51), (4, None, None)], "id long, t long, l long")
    got = {r.id: (r.sequence_id is None, r.offset is None, r.length) for r in pack_examples(table, "id", "t", "l", Limits(100, 4, 50)).collect()}
    assert got == {1: (False, False, 5), 2: (True, True, 101), 3: (True, True, 60), 4: (False, False, 0)}


def test_very_long_white_space_has_the_library_s_ids():
    import tokenizers

    from touchline.llm.packing import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "before" + " " * 2_000_000 + "after"
    assert Tokenizer(path).encode(text) == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_judged_documents_may_have_columns_of_the_same_names(docs, spark):
    from touchline.llm.quality import judge

    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    named = docs.withColumnRenamed("node", "prior").withColumnRenamed("edge", "kept")
    got = judge(named, labels)
    assert got.count() == docs.count() and dict(got.dtypes)["prior"] == "double" and dict(got.dtypes)["kept"] == "boolean"


def test_marked_words_equal_the_library():
    from touchline.llm.pieces import MarkedWords

    table = MarkedWords(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), limit=60_000)
    texts = [t or "" for t in made_up_texts()] + ["▁a ▁ b", " x", "x ", "   ", "<s> </s>", "漢字 😀\r\n", "\0"]
    for start in range(0, len(texts), 25):
        part = texts[start : start + 25]
        ids = table.encode(part)
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == table.model.encode(part, add_bos=True, add_eos=True)
        assert table.decode(ids) == table.model.decode(table.model.encode(part))


def test_the_table_of_marked_words_is_bounded_in_bytes():
    """Made-up texts without spaces, so that each is one long word."""
    from touchline.llm.pieces import MarkedWords

    table = MarkedWords(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), limit=100_000)
    held = []
    for i in range(30):
        table.encode([f"{i}" + "漢字" * 1000, f"{i}" + "仮名" * 1000])
        held.append(sum(len(w) * 4 + len(ids) for w, ids in table.ids.items()))
    assert max(held) < 150_000


def test_batches_are_screened_in_bounded_buckets(spark, monkeypatch):
    """A batch much larger than its snapshot of two texts is dealt over many buckets, with the same result."""
    from touchline.llm import exact_copies

    monkeypatch.setattr(exact_copies, "KEYS_PER_BUCKET", 10)
    dealt = []
    screen = exact_copies.screen
    monkeypatch.setattr(exact_copies, "screen", lambda batch, filters, buckets: dealt.append(buckets) or screen(batch, filters, buckets))
    new = spark.range(10, 210).selectExpr("id AS doc_id", "concat('text ', id % 150) AS text")
    old = spark.createDataFrame([(1, "text 20"), (2, "other")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.find_copies(new, old).collect()}
    assert dealt == [15] and len(got) == 202
    assert got[1] == got[20] == got[170] == (170, 3) and got[2] == (2, 1) and got[100] == (100, 1)


def test_empty_tables(spark):
    from touchline.llm.exact_copies import drop_exact_copies
    from touchline.llm.lm_scoring import score
    from touchline.llm.near_copies import drop_near_copies
    from touchline.llm.quality import drop_poor_documents
    from touchline.llm.repeats import cut_repeats

    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (drop_exact_copies(none), drop_near_copies(none), cut_repeats(none), drop_poor_documents(none, labels), score(none, labels)):
        assert result.count() == 0


def test_quality_and_scores_tell_made_up_junk_apart(spark):
    """Plain sentences against shouted ones, both invented; every third one is labelled."""
    from touchline.llm.lm_scoring import score
    from touchline.llm.quality import drop_poor_documents, judge

    rng = random.Random(4)
    good = lambda: " ".join(rng.choice("the cat sat on a warm mat and saw one small bird".split()) for _ in range(60)) + "."
    bad = lambda: " ".join(rng.choice("BUY NOW!! CHEAP!! $$$ PILLS!! CLICK".split()) for _ in range(40))
    table = [(i, good() if i % 4 else bad(), "en", f"site{i % 5}", 0, i, "x") for i in range(400)]
    docs = spark.createDataFrame([*table, (900, None, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0 if i % 2 else None) for i in range(0, 400, 3)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert len(kept) == 401 and all(kept[i] == (i % 4 > 0) for i in range(400))
    assert drop_poor_documents(docs, labels).columns == docs.columns
    scores = {r.doc_id: r for r in score(docs, labels).collect()}
    assert max(scores[i].score for i in range(400) if i % 4) < min(scores[i].score for i in range(0, 400, 4))
    assert scores[900].n_words == 0 and scores[900].score is None


@pytest.mark.parametrize("quality", [0, 1])
def test_labels_of_one_kind_keep_every_document(spark, quality):
    from touchline.llm.quality import drop_poor_documents

    docs = spark.createDataFrame([(i, t, "en", "s", 0, 0, "x") for i, t in enumerate(made_up_texts(40))], SCHEMA)
    labels = spark.createDataFrame([(i, quality, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    assert drop_poor_documents(docs, labels).count() == docs.count()


def test_classifier_on_held_out_documents(data_root):
    """Fitted on half of the labelled documents, it tells the other half apart."""
    import pyarrow.parquet as pq

    from touchline.llm.quality import Classifier

    labels = {r["doc_id"]: r for r in pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pylist()}
    docs = [d for d in pq.read_table(f"{data_root}/sf0.1/documents.parquet", columns=["doc_id", "text"]).to_pylist() if d["doc_id"] in labels]
    poor, toxic = (np.array([labels[d["doc_id"]][c] == v for d in docs]) for c, v in (("quality", 0), ("toxic", 1)))
    texts, good, held_out = pa.array([d["text"] for d in docs], pa.string()), ~(poor | toxic), np.arange(len(docs)) % 2 == 1
    model = Classifier(texts.filter(pa.array(~held_out)), [poor[~held_out], toxic[~held_out]])
    kept = model.evidence(texts) + np.log(model.rate / (1 - model.rate)) >= 0
    assert kept[held_out & good].mean() > 0.99
    assert kept[held_out & poor].mean() < 0.05 and kept[held_out & toxic].mean() < 0.1


@pytest.mark.parametrize("frequent_share", [1e-9, 0.01, 2.0])
def test_scores_equal_a_plain_count(spark, frequent_share):
    """Losses by dictionaries over made-up texts, with all, some and no words and pairs looked up by the join."""
    from touchline.llm.lm_scoring import CONTEXT_PRIOR, WORD_PRIOR, score

    texts = [*made_up_texts(60), None, "", "  ", "one"]
    rows = [(i, t, "en", "s", 0, 0, "x") for i, t in enumerate(texts)] + [(3, texts[3], "en", "s", 0, 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 0) for i in range(50)], "doc_id long, quality int, toxic int")
    good = {i for i in range(50) if i % 3 == 0}
    corpus = []
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        corpus.append((i, list(zip([None, *words], [*words, None])) if words else []))
    counts = {side: Counter() for side in ("target", "every")}
    for i, pairs in corpus:
        for side in ("target", "every") if i in good else ("every",):
            for before, word in pairs:
                counts[side].update([("n",), ("word", word), ("pair", before, word)])
    vocabulary = len({w for _, pairs in corpus for _, w in pairs})
    size = counts["target"]["n",]
    scale = size / counts["every"]["n",]

    def mean_loss(pairs, side, unit, out):
        left = lambda *key: max(counts[side][key] - out, 0) * unit
        total = 0.0
        for before, word in pairs:
            share = (left("word", word) + WORD_PRIOR) / (size + WORD_PRIOR * vocabulary)
            total -= np.log((left("pair", before, word) + CONTEXT_PRIOR * share) / (left("word", before) + CONTEXT_PRIOR))
        return total / len(pairs)

    want = sorted(
        (i, max(len(p) - 1, 0), *((mean_loss(p, "target", 1, i in good), mean_loss(p, "every", scale, 1)) if p else (-1, -1)))
        for i, p in corpus
    )
    found = score(docs, labels, frequent_share).fillna(-1).collect()
    got = sorted((r.doc_id, r.n_words, r.target_loss, r.background_loss) for r in found)
    assert len(got) == len(want) and np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_word_order_tells_texts_apart(spark):
    """Made-up texts of the same words, good ones in one order and others in reverse. All word hashes share 10 leading bits."""
    from touchline.llm.lm_scoring import score
    from touchline.llm.words import word_hashes

    names = np.array([f"w{k}" for k in range(200_000)])
    names = names[word_hashes(pa.array(names), lower=True)[0] >> np.uint64(54) == 0][:150].tolist()
    texts = [" ".join(names[k : k + 50][:: 1 if i % 4 else -1]) for k in (0, 50, 100) for i in range(8)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(len(texts)) if i % 4 in (1, 2)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in score(docs, labels).collect()}
    assert min(scores[i] for i in scores if i % 4 == 0) > max(scores[i] for i in scores if i % 4 == 3) + 0.1


def test_scoring_keeps_little_on_disk(spark, monkeypatch):
    """Intermediate tables of made-up texts, whose word pairs are nearly all rare, stay smaller than the texts."""
    from touchline.llm import shared
    from touchline.llm.lm_scoring import score

    paths, new_path = [], shared.new_path
    monkeypatch.setattr(shared, "new_path", lambda *a: paths.append(new_path(*a)) or paths[-1])
    rng = random.Random(8)
    texts = [" ".join(f"word{int(rng.paretovariate(0.5)) % 20_000}" for _ in range(500)) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 800, 5)], "doc_id long, quality int, toxic int")
    assert score(docs, labels, 1e-4).count() == 800
    files = [os.path.join(d, f) for p in paths for d, _, names in os.walk(p.removeprefix("file:")) for f in names]
    size = sum(map(os.path.getsize, files)) / sum(map(len, texts))
    assert 0 < size < 0.35
