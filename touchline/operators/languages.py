"""Languages of tweets that came without one, learnt from the tweets that have one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.curate import tweet_languages
from touchline.operators.text_classes import best_class, class_scores, learn_classes, plain_words
from touchline.sources.staging import stage

UNDETERMINED = "und"


def recover_languages(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, tweet_id, text, lang_guess`` of every tweet whose ``lang`` is missing.

    Languages are learnt from the other tweets, in any language but "undetermined". A retweet may
    bear the language of whoever retweeted it, so a language is learnt from its own tweets, and
    from retweets only if it has no others. Equal texts get equal guesses, a text without words the
    most frequent language; without any labelled tweet the guess is null.
    """
    tweets = tweet_languages(lines)
    lost = stage(tweets.where("lang IS NULL").select("file_name", "line_no", "tweet_id", "text"))
    labelled = tweets.where(F.col("lang") != UNDETERMINED)
    own = labelled.groupBy("lang").agg(F.max(~F.col("is_retweet")).alias("has_own"))
    examples = labelled.join(F.broadcast(own), "lang").where("NOT (is_retweet AND has_own)")
    model = learn_classes(examples.select(F.col("lang").alias("label"), plain_words(F.col("text")).alias("words")))
    guesses = class_scores(lost.select("text", plain_words(F.col("text")).alias("words")), model)
    guesses = guesses.select("text", best_class(F.col("scores")).alias("lang_guess"))
    return lost.join(guesses, "text", "left").select("file_name", "line_no", "tweet_id", "text", "lang_guess")
