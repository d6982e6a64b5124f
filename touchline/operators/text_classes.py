"""Learning to tell classes of short texts apart, such as languages, from labelled examples.

A naive Bayes model over the words' letter sequences. The examples are first reduced to word counts
per class, which partial aggregation keeps small, and only distinct words are taken apart. Texts
are judged by joining their sequences with the model's table, so neither has to fit in memory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.staging import stage

SMOOTHING = 0.5  # added to each count, so an unseen sequence rules no class out

# What a tweet's text holds besides words: links, handles, hashtags and the retweet mark.
NOT_WORDS = r"https?://\S*|[@#][\p{L}\p{M}\p{N}_]+|^RT\b"


class Model(NamedTuple):
    sequences: DataFrame  # sequence, scores: array of (label, score); a null label counts the sequence
    labels: DataFrame  # one row: labels, an array of (label, prior, missing)


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, without links, handles and hashtags."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, NOT_WORDS, " ")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def letter_sequences(word: Column, longest: int) -> Column:
    """The word with its ends marked, and all its runs of one to ``longest`` letters."""
    marked = F.concat(F.lit("<"), word, F.lit(">"))
    runs = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))), lambda at, n=n: F.substring(marked, at, F.lit(n)))
        for n in range(1, longest + 1)
    ]
    return F.array_distinct(F.concat(F.array(marked), *runs))


def _sequences(words: DataFrame, longest: int) -> DataFrame:
    """``words`` with a row for each sequence of ``word``; only whole words if ``longest`` is 0."""
    found = letter_sequences(F.col("word"), longest) if longest else F.array("word")
    return words.select("*", F.explode(found).alias("sequence")).drop("word")


def learn_classes(examples: DataFrame, longest: int = 3) -> Model:
    """A model of the ``label`` of ``examples`` (``words``, ``label``)."""
    words = examples.select("label", F.explode("words").alias("word")).groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = stage(_sequences(words, longest).groupBy("label", "sequence").agg(F.sum("n").alias("n")))
    scores = counts.select("sequence", F.struct("label", F.log1p(F.col("n") / SMOOTHING).alias("score")).alias("one"))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("label"), F.lit(1.0).alias("score")))
    sequences = stage(scores.groupBy("sequence").agg(F.concat(F.collect_list("one"), itself).alias("scores")))

    distinct = sequences.agg(F.count(F.lit(1)).alias("distinct"))
    seen = counts.groupBy("label").agg(F.sum("n").alias("seen"))
    missing = F.log(F.lit(SMOOTHING)) - F.log(F.coalesce("seen", F.lit(0)) + F.col("distinct") * SMOOTHING)
    labels = examples.groupBy("label").agg(F.log(F.count(F.lit(1)).cast("double")).alias("prior")).join(seen, "label", "left")
    entry = F.struct("label", "prior", F.coalesce(missing, F.lit(0.0)).alias("missing"))
    # One entry for each class, so the single row stays small.
    return Model(sequences, stage(labels.crossJoin(F.broadcast(distinct)).agg(F.array_sort(F.collect_list(entry)).alias("labels"))))


def class_scores(texts: DataFrame, model: Model, longest: int = 3) -> DataFrame:
    """``text, scores`` for each distinct ``text`` of ``texts`` (``text``, ``words``).

    ``scores`` holds (``label``, ``score``) of every class, in the order of the labels; scores are
    logarithms of likelihoods. A text without known sequences gets the classes' priors.
    """
    texts = texts.dropDuplicates(["text"])
    words = texts.select("text", F.explode("words").alias("word"))
    known = _sequences(words, longest).join(model.sequences, "sequence").select("text", F.inline("scores"))
    sums = known.groupBy("text", "label").agg(F.sum("score").alias("score"))
    found = F.map_from_entries(F.collect_list(F.struct(F.coalesce("label", F.lit("")).alias("label"), "score"))).alias("found")
    judged = texts.select("text").join(sums.groupBy("text").agg(found), "text", "left").crossJoin(F.broadcast(model.labels))
    score = lambda c: c.prior + F.coalesce(F.col("found")[""], F.lit(0.0)) * c.missing + F.coalesce(F.col("found")[c.label], F.lit(0.0))
    return judged.select("text", F.transform("labels", lambda c: F.struct(c.label.alias("label"), score(c).alias("score"))).alias("scores"))


def best_class(scores: Column) -> Column:
    """The label with the highest score, the first of equal ones; null without classes."""
    ranked = F.array_sort(F.transform(scores, lambda s: F.struct((-s.score).alias("less"), s.label.alias("label"))))
    return F.when(F.size(ranked) > 0, F.get(ranked, F.lit(0)).label)
