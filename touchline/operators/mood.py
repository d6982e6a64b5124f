"""The mood of tweets: known words and emoji, and the words that tweets use along with them.

Each language has a short list of words that are plainly glad or plainly angry or sad. What else
goes with a mood is learnt from the tweets themselves: a word counts as glad if tweets with glad
known words use it clearly more often than tweets with sad ones. The learnt lists are bounded, so
scoring happens inside each row, without a join. Learnt words decide only where known ones do not.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import strip_space, word_runs
from touchline.sources.staging import stage


class Words(NamedTuple):
    glad: tuple[str, ...]
    sad: tuple[str, ...]
    turning: tuple[str, ...] = ()  # words that turn the mood of the two words after them
    turning_back: tuple[str, ...] = ()  # and of the word before them


# Our own lists of plainly glad and plainly angry or sad words.
KNOWN = {
    "en": Words(
        tuple(
            "amazing awesome beautiful best brilliant celebrate celebrating champion champions cheers comeback congratulations "
            "delighted enjoy enjoyed excellent excited fantastic fun glad glorious good gorgeous great happy happiest hero heroes "
            "hooray incredible joy joyful legend love loved lovely loving magic magnificent nice outstanding perfect pleased "
            "proud smile stunning superb thankful thrilled victory win winner winning wins won wonderful wow yay".split()
        ),
        tuple(
            "angry annoying appalling ashamed awful bad boring broken cheat cheated cheating cry crying defeat depressed depressing "
            "disappointed disappointing disappointment disaster disgrace disgraceful disgusting dreadful embarrassing fail failed "
            "failure fear furious gutted hate hated heartbreaking heartbroken horrible hurt hurts injury lose losing loss lost "
            "miserable miss missed mourning nightmare pain painful pathetic poor rage robbed rubbish ruined sad sadness shame "
            "shameful sick sorry terrible tragic ugly unfair unhappy upset useless worse worst wrong".split()
        ),
        ("not", "no", "never", "t", "without", "hardly"),
        ("t",),
    ),
    "fr": Words(
        tuple(
            "adore adoré admirable aime allez beau beaux belle belles bien bonheur bravo champion champions content contente contents "
            "extraordinaire fabuleux fantastique félicitations fier fière fiers formidable génial géniale gagne gagné gagner heureuse "
            "heureux incroyable joie joyeux magique magnifique meilleur meilleure merveilleux merci parfait ravi ravie réjoui sourire "
            "splendide sublime super superbe triomphe vainqueur victoire vive".split()
        ),
        tuple(
            "affreux catastrophe colère cauchemar dégoût dégoûtant dégoûté désastre désespoir déception déçu déçue déçus défaite déteste "
            "douleur échec effondré énervé ennuyeux furieuse furieux haine honte honteux horreur horrible injuste insupportable "
            "lamentable larmes mal malheur malheureux mauvais mauvaise minable moche nul nulle perdre perdu peur pire pitoyable "
            "pleure pleurer rage raté ridicule blessure scandale scandaleux terrible triste tristesse volé".split()
        ),
        ("sans", "jamais", "pas", "aucun", "aucune"),
        ("pas", "jamais"),
    ),
    "pt": Words(
        tuple(
            "adoro alegre alegria amo amor belo bela bom boa campeã campeão campeões contente demais emocionante excelente espetacular "
            "fantástico feliz felizes felicidade ganhamos ganhar ganhou genial golaço gostei gosto incrível linda lindo lindos "
            "maravilha maravilhosa maravilhoso magnífico melhor obrigado obrigada orgulho orgulhoso ótimo ótima parabéns perfeita perfeito "
            "sensacional sorriso sucesso vencemos vencer venceu viva vitoria vitória".split()
        ),
        tuple(
            "angústia chato chorando chorar choro decepção decepcionado decepcionante derrota desastre desgraça desespero detesto dor fracasso "
            "fraco furioso horrível humilhação infeliz injustiça injusto irritado lamentável lesão mal mau medo odeio ódio péssima péssimo "
            "perdemos perder perdeu pesadelo pior raiva revoltado ridículo roubado roubo ruim terrível tragédia triste tristeza "
            "vergonha vergonhoso".split()
        ),
        ("não", "nao", "nunca", "sem", "nem", "jamais"),
    ),
}
GLAD_EMOJI = "😀😃😄😁😆😂🤣😊🙂😍🥰😘🤩🥳😎🎉🎊🏆🥇👏🙌💪👍💖💙💚💛❤"
SAD_EMOJI = "😠😡🤬😤😢😭😞😔😟🙁😣😖😫😩😱💔👎🤮🤦"

NOTHING_LEARNT = {code: Words((), ()) for code in KNOWN}

LEARNT_WORDS = 500  # of each mood and language at most, those that tell it most clearly
CLEARLY = 4.0  # standard deviations between how often glad and sad tweets use a learnt word


def _in_language(lang: Column, choose) -> Column:
    """``choose(language)`` by the row's language; in any other one no word is known."""
    chosen = None
    for code in KNOWN:
        chosen = F.when(lang == code, choose(code)) if chosen is None else chosen.when(lang == code, choose(code))
    return chosen.otherwise(F.lit(0))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def known_score(text: Column, words: Column, lang: Column) -> Column:
    """Glad minus sad known words and emoji of a text; a word that is negated counts the other way.

    ``words`` are the text's ``word_runs``.
    """
    return _once(words, lambda words: _known_score(text, words, lang))


def _known_score(text: Column, words: Column, lang: Column) -> Column:
    def net(code: str) -> Column:
        known = KNOWN[code]
        near = lambda at, among: F.coalesce(F.get(words, at).isin(*among), F.lit(False)) if among else F.lit(False)

        def value(word, at):
            mood = F.when(word.isin(*known.glad), 1).when(word.isin(*known.sad), -1).otherwise(0)
            turned = near(at - 1, known.turning) | near(at - 2, known.turning) | near(at + 1, known.turning_back)
            return F.when(mood == 0, 0).when(turned, -mood).otherwise(mood)

        return F.aggregate(F.transform(words, value), F.lit(0), lambda total, one: total + one)

    # What is missing without the emoji is their number.
    return _in_language(lang, net) + F.length(F.translate(text, SAD_EMOJI, "")) - F.length(F.translate(text, GLAD_EMOJI, ""))


def learn_mood(tweets: DataFrame) -> dict[str, Words]:
    """Words that go with known glad or sad ones, by language.

    ``tweets`` has ``text``, ``lang`` and ``is_retweet_id``. Retweets are left out, as their text may be in another language. Each text counts once, however
    often it was repeated. At most ``LEARNT_WORDS`` of each mood and language come back.
    """
    texts = tweets.where("text IS NOT NULL AND is_retweet_id IS NULL").select("text", "lang").distinct()
    # In a generator, so that no filter on the mood is pushed below it and scores the text again.
    score = F.inline(F.array(F.struct(F.signum(known_score(F.col("text"), word_runs(F.col("text")), F.col("lang"))).alias("mood"))))
    mood = stage(texts.select("text", "lang", score).where("mood <> 0"))
    used = mood.select("lang", "mood", F.explode(F.array_distinct(word_runs(F.col("text")))).alias("word"))
    counts = used.groupBy("lang", "word").agg(F.count_if(F.col("mood") > 0).alias("glad"), F.count_if(F.col("mood") < 0).alias("sad"))
    totals = mood.groupBy("lang").agg(F.count_if(F.col("mood") > 0).alias("all_glad"), F.count_if(F.col("mood") < 0).alias("all_sad"))
    odds = lambda n, of: F.log((n + 0.5) / (of - n + 0.5))
    spread = F.sqrt(1 / (F.col("glad") + 0.5) + 1 / (F.col("sad") + 0.5))
    clear = (odds(F.col("glad"), F.col("all_glad")) - odds(F.col("sad"), F.col("all_sad"))) / spread
    told = counts.join(F.broadcast(totals), "lang").select("lang", "word", clear.alias("clear")).where(F.abs("clear") >= CLEARLY)
    known = [word for words in KNOWN.values() for word in (*words.glad, *words.sad, *words.turning)]
    rank = F.row_number().over(Window.partitionBy("lang", F.col("clear") > 0).orderBy(F.desc(F.abs("clear")), "word"))
    best = told.where(~F.col("word").isin(*known)).withColumn("rank", rank).where(F.col("rank") <= LEARNT_WORDS).collect()
    return {
        code: Words(
            tuple(sorted(r.word for r in best if r.lang == code and r.clear > 0)), tuple(sorted(r.word for r in best if r.lang == code and r.clear < 0))
        )
        for code in KNOWN
    }


def sentiment(text: Column, words: Column, lang: Column, learnt: dict[str, Words], known: Column | None = None) -> Column:
    """The mood of a text from -1 to 1; 0 if nothing tells it, null texts included.

    ``known`` is its ``known_score``, if that is at hand.

    All learnt words together weigh less than one known word, so they never turn its mood.
    """

    def score(words: Column) -> Column:
        used = lambda among: F.size(F.filter(words, lambda word: word.isin(*among))) if among else F.lit(0)
        hints = _in_language(lang, lambda code: used(learnt[code].glad) - used(learnt[code].sad))
        return (_known_score(text, words, lang) if known is None else known) + 0.5 * hints / (1 + F.abs(hints))

    return F.coalesce(_once(_once(words, score), lambda total: total / F.sqrt(total * total + 4)), F.lit(0.0))


def _place(location: Column) -> Column:
    return F.lower(strip_space(F.substring_index(location, ",", 1)))


def place_sentiment(tweets: DataFrame, learnt: dict[str, Words], places=None) -> DataFrame:
    """``place, tweets, sentiment``: the mean mood of the tweets from each place.

    A place is the location up to its first comma, in lower case. ``places`` names those to report,
    such as the host cities, in any spelling that this brings to the same form; all by default.
    """
    rows = tweets.select(_place(F.col("user_location")).alias("place"), "text", "lang").where("place <> ''")
    if places is not None:
        names = tweets.sparkSession.createDataFrame([(p,) for p in places], "place string").select(_place(F.col("place")).alias("place"))
        rows = rows.join(names.distinct(), "place", "left_semi")
    mood = sentiment(F.col("text"), word_runs(F.col("text")), F.col("lang"), learnt)
    return rows.select("place", mood.alias("mood")).groupBy("place").agg(F.count(F.lit(1)).alias("tweets"), F.avg("mood").alias("sentiment"))
