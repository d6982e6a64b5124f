"""Quality rules on how much a text repeats itself, measured with a suffix array.

The words of a text are its symbols. All suffixes that share their first three words with another
one are sorted, by doubling the sorted prefix until every suffix is apart. The longest prefix that
a suffix shares with a neighbour in this order is the depth of the innermost interval of common
prefixes that holds it: the longest repeated passage that starts there. A passage is maximal if
the one starting a word earlier does not contain it. The union of the maximal passages gives the
share of words that are repeated, first occurrences included.

A text is rejected if it is short or mostly repeats three-word windows (the base rules), if
maximal passages of ``passage`` words or more cover too much of it, or if one of them is too long.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``, taken as they are. Null and
empty texts have no words and fail the base rules. Repeated rows are judged alike and extra
columns are ignored. One text needs about 150 bytes of memory a word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.shared import documents_table
from touchline.llm.words import Powers, mix64, text_buffers, text_slices, window_hashes, word_hashes

WINDOW = 3
SPACES = " \t\n\v\f\r"
_END = np.uint64(0x5851F42D4C957F2D)  # the word that ends every text
_POWERS = Powers(np.uint64(0x2545F4914F6CDD1D))
_IS_SPACE, _IS_SYMBOL = (np.isin(np.arange(256), list(chars)) for chars in (SPACES.encode(), b"#*$%&|<>"))


class Rules(NamedTuple):
    min_words: int = 50
    max_window_share: float = 0.5  # of words in three-word windows that occur twice
    passage: int = 5  # words that a maximal repeated passage must have to count
    max_covered: float = 0.3  # of words in such passages
    max_longest: int = 100  # words


def repeat_lengths(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word of a column, the length of the longest repeated passage that starts there.

    Text ``i`` has the words ``words[first[i]:first[i + 1]]``; repeats are sought within a text.
    Passages shorter than three words count as none (0).
    """
    if not len(words):
        return np.zeros(0, np.int64)
    texts = len(first) - 1
    text = np.repeat(np.arange(texts), np.diff(first))
    own = np.arange(len(words)) + text  # places, now that an end word follows every text
    ends = first[1:] + np.arange(texts)
    line = np.full(len(words) + texts + WINDOW, _END)
    line[own] = words
    keys = line[: len(words) + texts].copy()
    keys[own] += mix64(text.astype(np.uint64))  # words of different texts differ
    keys[ends] += np.arange(texts, dtype=np.uint64)

    # The suffix array: a group shares its first words, and its rank is its first place in the order.
    order = np.argsort(keys)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    size = np.diff(starts, append=len(order))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.repeat(starts, size)
    at = np.flatnonzero(np.repeat(size > 1, size))
    open_, width = order[at], 1
    while len(open_):
        pair = rank[open_] * len(order) + rank[open_ + width]
        by_pair = np.argsort(pair)
        open_, pair = open_[by_pair], pair[by_pair]
        order[at] = open_
        starts = np.flatnonzero(np.concatenate([[True], np.diff(pair) != 0]))
        size = np.diff(starts, append=len(open_))
        rank[open_] = np.repeat(at[starts], size)
        stay = np.repeat(size > 1, size)
        at, open_, width = at[stay], open_[stay], width * 2

    # Common prefixes of neighbours, by bisection on hashes of word runs.
    windows = window_hashes(line, WINDOW)[: len(order)]
    same = np.flatnonzero((windows[order[1:]] == windows[order[:-1]]) & (np.diff(np.searchsorted(ends, order)) == 0))
    a, b = order[same], order[same + 1]
    up, down = _POWERS.upto(len(line) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(line * up[: len(line)], dtype=np.uint64)])
    low = np.full(len(a), WINDOW)
    high = ends[np.searchsorted(ends, np.maximum(a, b))] - np.maximum(a, b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = (sums[a + middle] - sums[a]) * down[a] == (sums[b + middle] - sums[b]) * down[b]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    depth = np.zeros(len(line), dtype=np.int64)
    np.maximum.at(depth, a, low)
    np.maximum.at(depth, b, low)
    return depth[own]


def _sums(of: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``of`` over each text."""
    sums = np.concatenate([[0], np.cumsum(of, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def _covered(depth: np.ndarray, shortest: int) -> np.ndarray:
    """Which words lie in repeated passages of at least ``shortest`` words."""
    longer_before = np.concatenate([[False], depth[:-1] > depth[1:]])  # that one contains this one
    at = np.flatnonzero((depth >= shortest) & ~longer_before)
    turns = np.zeros(len(depth) + 1, dtype=np.int64)
    np.add.at(turns, at, 1)
    np.add.at(turns, at + depth[at], -1)
    return np.cumsum(turns)[:-1] > 0


def _spans(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """The covered words of each text as a list of first and end word, first and end word, ..."""
    change = np.flatnonzero(np.diff(covered, prepend=False))
    starts = np.union1d(change[covered[change]], first[:-1][np.diff(first) > 0])  # a span ends with its text
    starts = starts[covered[starts]]
    ends = np.union1d(np.append(change, len(covered)), first)
    ends = ends[np.searchsorted(ends, starts, side="right")]
    own = np.searchsorted(first, starts, side="right") - 1
    places = np.stack([starts - first[own], ends - first[own]], axis=1).ravel()
    return pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(starts, first), pa.int32()), pa.array(places, pa.int64()))


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "n_covered long, longest_repeat long, repeated_spans array<long>, kept boolean"
)


def judge_repetition(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its counts and whether it is kept.

    ``n_dup_lines`` counts lines equal to an earlier one, ``n_repeat_words`` words in three-word
    windows that occur twice, ``n_covered`` words in repeated passages that count. The latter lie
    at ``repeated_spans``: first and end word of each span, one after the other.
    """

    def judge(batches):
        for batch in text_slices(batches):
            texts = batch.column(1)
            words, first = word_hashes(texts)
            data, at = text_buffers(texts)
            n = np.diff(first)
            depth = repeat_lengths(words, first)
            window_words = _sums(_covered(depth, WINDOW), first)
            covered = _covered(depth, rules.passage)
            n_covered = _sums(covered, first)
            longest = np.zeros(len(n), dtype=np.int64)
            longest[n > 0] = np.maximum.reduceat(depth, first[:-1][n > 0]) if len(depth) else 0
            failed = (n < rules.min_words) | (window_words > rules.max_window_share * n)
            kept = ~failed & (n_covered <= rules.max_covered * n) & (longest <= rules.max_longest)
            chars = _sums(~_IS_SPACE[data] & (data & 0xC0 != 0x80), at)  # bytes that begin a character
            lines = [_repeated_lines(text) for text in texts.to_pylist()]
            columns = [n, chars, _sums(_IS_SYMBOL[data], at), lines, window_words, failed, n_covered, longest, _spans(covered, first), kept]
            names = [column.split()[0] for column in COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=names)

    return docs.selectExpr("cast(doc_id AS long)", "cast(text AS string)").mapInArrow(judge, COLUMNS)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's repetition, and whether the rules keep it."""
    return judge_repetition(documents_table(spark, tables_dir)).drop("n_covered", "longest_repeat", "repeated_spans")
