"""The mood of tweets, places, and tweets that name teams. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from touchline.functions.text import word_runs
from touchline.operators.mood import NOTHING_LEARNT, learn_mood, place_sentiment, sentiment
from touchline.operators.places import tweets_by_country

JOYFUL = {
    "en": ["I LOVE this team, what a fantastic night!", "So happy right now", "we are proud of you 😍"],
    "fr": ["Quel bonheur, je suis tellement heureux !", "J'adore cette équipe, MAGNIFIQUE", "Merci, c'est génial"],
    "pt": ["Que alegria, estou muito feliz!", "AMO esse time, vitória linda", "Parabéns, que orgulho"],
}
ANGRY = {
    "en": ["We lost again, I am so sad", "Worst referee ever, pure RAGE", "I don't love this", "😡 😡"],
    "fr": ["Je suis triste et en colère, quelle honte", "Je déteste cet arbitre", "Je n'aime pas ça"],
    "pt": ["Estou triste e com raiva", "ODEIO esse juiz, que vergonha", "não gostei"],
}


def mood(learnt):
    return sentiment(F.col("text"), word_runs(F.col("text")), F.col("lang"), learnt)


def test_joyful_and_angry_texts_are_told_apart(spark):
    rows = [(lang, text, sign) for texts, sign in ((JOYFUL, 1), (ANGRY, -1)) for lang in texts for text in texts[lang]]
    rows += [(lang, text.upper(), sign) for lang, text, sign in rows] + [("en", "the match is today", 0), ("en", None, 0), (None, "happy", 0), ("en", "", 0)]
    df = spark.createDataFrame(rows, "lang string, text string, sign int")
    got = df.withColumn("mood", mood(NOTHING_LEARNT)).collect()
    assert [(r.text, r.mood) for r in got if (r.mood > 0) - (r.mood < 0) != r.sign or abs(r.mood) >= 1] == []


def test_words_are_learnt_from_the_moods_they_go_with(spark):
    rows = [("en", f"happy goalfest number{i}", None) for i in range(60)] + [("en", f"sad rainout number{i}", None) for i in range(60)]
    rows += [("en", "happy happy rainout", None)] * 500  # one text, however often
    rows += [("en", f"happy estadio {i}", "1") for i in range(60)]  # retweets
    learnt = learn_mood(spark.createDataFrame(rows, "lang string, text string, is_retweet_id string"))
    assert learnt["en"].glad == ("goalfest",) and learnt["en"].sad == ("rainout",) and learnt["fr"] == NOTHING_LEARNT["fr"]
    texts = spark.createDataFrame([("Goalfest", "en"), ("RAINOUT", "en"), ("happy rainout rainout", "en")], "text string, lang string")
    moods = [r[0] for r in texts.select(mood(learnt)).collect()]
    assert moods[0] > 0 > moods[1] and moods[2] > 0


def test_places_are_cut_at_the_comma(spark):
    rows = [(" Porto , Portugal", "happy"), ("PORTO", "sad"), ("porto", "happy"), ("Lyon", "x"), (None, "happy"), (" ,Lyon", "happy"), ("", "happy")]
    df = spark.createDataFrame(rows, "user_location string, text string").withColumn("lang", F.lit("en"))
    got = {r.place: (r.tweets, r.sentiment) for r in place_sentiment(df, NOTHING_LEARNT).collect()}
    assert got == {"porto": (3, pytest.approx(5**-0.5 / 3)), "lyon": (1, 0.0)}
    assert [r.place for r in place_sentiment(df, NOTHING_LEARNT, [" Lyon, France", "Rome"]).collect()] == ["lyon"]


def test_the_last_part_that_names_a_country_counts(spark):
    countries = spark.createDataFrame([("Sele",), ("SELE",), ("Ñora Ve",)], "Country string")
    rows = [("a", "Town, sele "), ("b", "ñora ve,Sele,Earth"), ("a", "Ñora Ve"), ("c", None), (None, "Earth"), (None, "sele"), ("c", ""), ("a", "Town, sele ")]
    got = {r.country: (r.tweets, r.users, r.pct) for r in tweets_by_country(spark.createDataFrame(rows, "user_handle string, user_location string"), countries).collect()}
    assert got == {"SELE": (4, 2, 50.0), "Ñora Ve": (1, 1, 12.5), None: (3, 1, 37.5)}
