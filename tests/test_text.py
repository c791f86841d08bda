"""Column expressions on hand-written examples, including odd inputs."""

import pytest
from pyspark.sql import functions as F

from cardmill.functions import text as T


def one(spark, expr, *values):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    return df.select(expr(*[F.col(c) for c in cols]).alias("r")).first()["r"]


@pytest.mark.parametrize("value, expected", [
    ("<b>der Hund</b>", "der Hund"),
    ('<img src="a.png">', ""),
    ("a < b", "a < b"),
    ("<script>x</script>", "x"),
    ("<br\n/>z", "z"),
])
def test_strip_markup(spark, value, expected):
    assert one(spark, T.strip_markup, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("Hallo [sound:a.mp3]", "Hallo "),
    ("[Sound:x]", "[Sound:x]"),
    ("a.mp3", "a.mp3"),
    ("[sound:]", "[sound:]"),
])
def test_strip_sound_refs(spark, value, expected):
    assert one(spark, T.strip_sound_refs, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("<b>der Hund</b>, -e / Köter", "der Hund"),
    ("(sich) freuen", "freuen"),
    ("Bank (Geld, Sitz)", "Bank (Geld"),
    ("Haus (das)- ", "Haus"),
    (" Wort　", "Wort"),
])
def test_speakable_text(spark, value, expected):
    assert one(spark, T.speakable_text, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("", ""),
    (", nur danach", ""),
    ("  <i>eine   rote  Ampel</i> ", "rote Ampel"),
    ("EIN Zelt (SG.)", "Zelt"),
    ("derselbe Weg", "derselbe Weg"),
    ("Ein, zwei", "Ein"),
    ("Ferien (pl) (pl)", "Ferien (pl)"),
    ("das\u00a0Kissen(s.g.) ", "Kissen"),
])
def test_base_word(spark, value, expected):
    assert one(spark, T.base_word, value) == expected


def test_sentence_split(spark):
    got = one(spark, T.sentence_split, "Eins [sound:a.mp3]<br><hr><br><i>Zwei</i>")
    assert got == ["Eins", "Zwei"]
    assert one(spark, T.sentence_split, "A<br> <hr id=x> <br> <br><hr><br>B") == ["A", "B"]


def test_audio_file_names(spark):
    plain = one(spark, lambda t: T.audio_file_name(F.lit("gtts"), F.lit("word"), F.lit("default"), t), "ciao")
    assert plain == "gtts-word-abe94da1-ecb86862-cb410b6a-92de32a8-88cfb683.mp3"
    dialogue = one(spark, lambda t: T.audio_file_name(
        F.lit("edge-tts"), F.lit("sent"), F.lit("v"), t, dialogue=F.lit(True)), "● Hallo ■ Tag")
    assert dialogue == "edgetts-sent-61cca3c0-31c3b41b-11319569-e1a4d07b-75bf2530.mp3"


@pytest.mark.parametrize("value, expected", [
    (" [sound:a.mp3] ", "a.mp3"),
    ("[sound:a.mp3][sound:b.mp3]", "a.mp3b.mp3"),
    ("bare.mp3", "bare.mp3"),
])
def test_sound_ref_name(spark, value, expected):
    assert one(spark, T.sound_ref_name, value) == expected


@pytest.mark.parametrize("source, translated, flag", [
    ("12", "12", "identical to source"),
    ("ja", "da", "very short source"),
    ("1,5 %", "1.5%", "numbers only"),
    ("Haus", " ", "empty translation"),
    ("Haus", "house", None),
    ("١٢٣ ", "x", "numbers only"),
])
def test_translation_flag(spark, source, translated, flag):
    assert one(spark, T.translation_flag, source, translated) == flag


@pytest.mark.parametrize("word, expected", [
    ("sich freuen", "freuen"), ("(sich)freuen", "freuen"), ("<b>gehen</b>", "gehen"),
    ("anbieten, bot an", "anbieten"),
])
def test_infinitive(spark, word, expected):
    assert one(spark, T.infinitive, word) == expected


@pytest.mark.parametrize("word, conj, past, expected", [
    ("anbieten", "bietet an, hat angeboten", "anbot", "anbieten, <b>bot an</b>, hat <b>angeboten</b>"),
    ("sich freuen", "freut sich, hat sich gefreut", "freute", "sich freuen, freute, hat sich gefreut"),
    ("aufmachen", "macht auf, hat aufgemacht", "aufmachte",
     "aufmachen, <b>machte auf</b>, hat <b>aufgemacht</b>"),
    ("(sich)freuen", "freut sich, hat sich gefreut", "freute", "freuen, freute, hat sich gefreut"),
    ("gehen", "geht", "ging", "gehen"),
])
def test_verb_display(spark, word, conj, past, expected):
    def expr(w, c, p):
        inf = T.infinitive(w)
        return T.verb_display(w, T.separable_past(p, inf, c), c, inf)
    assert one(spark, expr, word, conj, past) == expected


def test_regular_verb(spark):
    assert one(spark, T.regular_verb, "machte auf") is False
    assert one(spark, T.regular_verb, "brachte") is True


def test_a_text_is_cleaned_once_for_each_step(spark):
    df = spark.createDataFrame([("der Hund, -e (sg)", True)], "c string, g boolean")
    plan = df.select(T.translation_text(F.col("c"), F.col("g")).alias("r"))._jdf.queryExecution().analyzed().toString()
    assert plan.count(T.MARKUP_RE) == 2  # for the text, and again for its base word
    assert plan.count("[sound:") == 1
