"""Groups the spelling variants of a corpus's vocabulary under their usual forms.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Their
letter multisets, seen as binary vectors with one place for each letter's first, second, ...
occurrence, then differ in at most two places. PartEnum signatures (Arasu, Ganti and Kaushik,
"Efficient exact set-similarity joins", 2006) find all such pairs by an equi-join: letters are
dealt into parts, and a word has one signature for each choice of parts that may hold the
differences, made of the letters in all other parts. A signature also holds the words' length
and the half of the word that the edit left alone, which spares most needless comparisons.
Candidates are compared inside the join, so only near words leave it.

Words are runs of Latin letters; only A-Z are lower-cased, so accents count. Null and empty
texts have no words; repeated rows count again; columns other than ``text`` are ignored. A text
or a word may be of any length.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import staged, text_or_empty
from touchline.llm.words import Powers, mix64

LETTER = "[A-Za-z\\u00C0-\\u00FF]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = {1: 3, 2: 4}  # parts that the letters are dealt into, by the number of differences

# Letters by frequency, so that frequent ones go to different parts.
_RANKS = np.arange(128, dtype=np.uint32)
_RANKS[[ord(c) for c in "etaoinshrdlcumwfgypbvkjxqz"]] = range(26)
_POWERS = Powers(np.uint64(0x9FB21C651E98DF25))


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: every word of at least ``min_letters`` letters that occurs ``min_count`` times."""
    runs = F.regexp_extract_all(text_or_empty(), F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _signatures(words: pa.Array) -> dict[str, np.ndarray]:
    """Each word's signatures as a partner of the same length, as the shorter and as the longer one.

    The letters of a part are hashed by a sum, so their order does not matter. One signature
    leaves out as many parts as the multisets may differ by: two where a letter is replaced,
    one where it is inserted or deleted. The half that the edit leaves alone is the first or
    the last one of the shorter word.
    """
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(words).to_numpy().astype(np.int64))
    length = np.diff(ends, prepend=0)
    starts = ends - length
    values = mix64(codes.astype(np.uint64) + np.uint64(1))
    rank = np.where(codes < 128, _RANKS[np.minimum(codes, 127)], codes)
    up, down = _POWERS.upto(len(codes) + 1)

    def sums(of: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(of, dtype=np.uint64)])

    letters, order = sums(values), sums(values * up[: len(codes)])

    def signed(shorter: np.ndarray, differences: int) -> np.ndarray:
        half, out = shorter // 2, []
        parts = [sums(np.where(rank % PARTS[differences] == p, values, np.uint64(0))) for p in range(PARTS[differences])]
        for side, at in enumerate((starts, ends - half)):
            end = mix64((order[at + half] - order[at]) * down[at] + (4 * shorter + 2 * side + differences - 1).astype(np.uint64))
            for number, gone in enumerate(combinations(parts, differences)):
                kept = letters[ends] - letters[starts]
                for part in gone:
                    kept -= part[ends] - part[starts]
                out.append(mix64(end + mix64(kept + np.uint64(number))))
        return np.stack(out, axis=1).view(np.int64)

    return {"same": signed(length, 2), "shorter": signed(length, 1), "longer": signed(np.maximum(length - 1, 0), 1)}


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every ordered pair of near words of ``words`` (``word``, ``n``)."""

    def sign(batches):
        for batch in batches:
            found = _signatures(batch.column(0))
            sides = (np.hstack([found["same"], found[other]]) for other in ("shorter", "longer"))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(s.ravel()), s.shape[1]).cast(pa.list_(pa.int64())) for s in sides]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=["word", "n", "shorter", "longer"])

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each word becomes many rows
    signed = words.select("word", "n").repartition(tasks, "word").mapInArrow(sign, "word string, n long, shorter array<long>, longer array<long>")
    a = signed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode("shorter").alias("signature"))
    b = signed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode("longer").alias("signature"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # Never broadcast: Spark takes the rows exploded here to be as few and small as the words themselves.
    pairs = a.join(b.hint("merge"), (a.signature == b.signature) & once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")
    pairs = staged(pairs.distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n"))).toDF(
        "word", "n", "near", "near_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms`` (``word``, ``form``) from each word ends.

    Each round doubles the steps taken. A form is more frequent than its word, so there are no
    circles, and the steps to go double until none is left.
    """
    reached = staged(forms.toDF("word", "root"), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word``, ``n``).

    The form is the most frequent near word (of equal ones the first in code-point order), if it
    occurs at least ``times`` as often as the word. The root is the last form that following the
    forms leads to, the word itself if it has none. ``times`` must be more than one.
    """
    if times <= 1:
        raise ValueError("a form must occur more often than its variants")
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    near = staged(near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near")
    roots = _roots(near.where("form IS NOT NULL").select("word", "form"))
    return words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The vocabulary of ``docs`` with each word's usual form and root; see ``group_variants``."""
    return group_variants(count_words(docs, min_letters, min_count), times)
