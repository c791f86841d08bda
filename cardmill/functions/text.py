"""Column expressions for cleaning flashcard text.

Every function here maps ``Column -> Column`` and is built from Spark's
built-in string, regex and array functions, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  Spark's trim() only removes spaces, so
# note text is stripped with this set everywhere.
WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2028), (0x2029, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
]

WHITESPACE = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))


def _class_item(lo: int, hi: int) -> str:
    if lo == hi:
        return f"\\x{{{lo:X}}}"
    return f"\\x{{{lo:X}}}-\\x{{{hi:X}}}"


# Java regex character class body matching one white space character.
WS = "".join(_class_item(lo, hi) for lo, hi in WHITESPACE_RANGES)
WS_CLASS = f"[{WS}]"

MARKUP_RE = r"<[^>]+>"
SOUND_REF_RE = r"\[sound:[^\]]+\]"
# Visual separator between sentences of one cell: <br>, <hr ...>, <br>.
SENTENCE_SEPARATOR_RE = f"<br>{WS_CLASS}*<hr[^>]*>{WS_CLASS}*<br>"

# Leading articles dropped from a multi-word base word.
ARTICLES = ["der", "die", "das", "ein", "eine"]
# Number markers removed from the end of a base word, matched case-insensitively.
NUMBER_MARKER_RE = r"(?i)\((?:sg\.|s\.g\.|pl\.|sg|pl)\)$"

# Separable-verb particles that move behind the past form (anbot -> bot an).
SEPARABLE_PARTICLES = [
    "ab", "an", "auf", "aus", "bei", "ein", "fern", "fest", "her", "hin",
    "kennen", "los", "mit", "nach", "spazieren", "statt", "teil", "um", "vor",
    "vorbei", "weg", "weiter", "zu", "zurück", "zusammen",
]


def col_or_lit(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.get(F.transform(F.array(value), body), 0)


def strip(c) -> Column:
    """Remove white space (the set above) at both ends."""
    return F.btrim(col_or_lit(c), F.lit(WHITESPACE))


def split_words(c) -> Column:
    """Split an already stripped string on runs of white space.

    An empty string gives an empty array, as Python's str.split() does.
    """
    c = col_or_lit(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(c, WS_CLASS + "+")
    )


def strip_markup(c) -> Column:
    """Delete every ``<...>`` tag; adds no space and decodes no entities."""
    return F.regexp_replace(col_or_lit(c), MARKUP_RE, "")


def strip_sound_refs(c) -> Column:
    """Delete every ``[sound:NAME]`` reference (case-sensitive)."""
    return F.regexp_replace(col_or_lit(c), SOUND_REF_RE, "")


def clean_text(c) -> Column:
    """Markup removed, then stripped."""
    return strip(strip_markup(c))


def speakable_text(c) -> Column:
    """The part of a word or sentence a speech engine should read.

    Markup removed; cut at the first ``/`` and then the first ``,``;
    parenthesised asides (with one directly following hyphen) deleted;
    trailing hyphens and spaces removed.
    """
    t = strip_markup(c)
    t = strip(F.substring_index(t, "/", 1))
    t = strip(F.substring_index(t, ",", 1))
    # (?d): only \n ends a line, so '.' may cross \r as in Python.
    t = strip(F.regexp_replace(t, r"(?d)\(.*?\)-?", ""))
    return F.rtrim(t, F.lit("- "))


def sound_ref_name(c) -> Column:
    """File name inside an audio cell: stripped, every ``[sound:`` and ``]`` deleted."""
    t = strip(c)
    t = F.replace(F.replace(t, F.lit("[sound:"), F.lit("")), F.lit("]"), F.lit(""))
    return strip(t)


def wrap_sound_ref(name) -> Column:
    return F.concat(F.lit("[sound:"), col_or_lit(name), F.lit("]"))


def base_word(c) -> Column:
    """Translatable base word: articles, forms after a comma and number markers removed."""
    def without_article(words: Column) -> Column:
        drop_article = (F.size(words) >= 2) & F.lower(F.get(words, 0)).isin(ARTICLES)
        return F.array_join(F.when(drop_article, F.slice(words, 2, F.size(words))), " ")

    def without_marker(t: Column) -> Column:
        return F.when(
            t.rlike(NUMBER_MARKER_RE), F.rtrim(strip(F.regexp_replace(t, NUMBER_MARKER_RE, "")), F.lit(","))
        ).otherwise(t)

    # each step is bound, as every use of a plain expression would compute all steps before it again
    def from_text(t: Column) -> Column:
        return let(F.coalesce(let(split_words(t), without_article), t), without_marker)

    return strip(let(strip(F.substring_index(clean_text(c), ",", 1)), from_text))


def sentence_split(c) -> Column:
    """Sentences of a multi-sentence cell, cleaned, empty ones dropped (array<string>)."""
    pieces = F.split(strip_sound_refs(c), SENTENCE_SEPARATOR_RE)
    cleaned = F.transform(pieces, lambda p: clean_text(p))
    return F.filter(cleaned, lambda p: p != "")


def translation_text(c, strip_grammar) -> Column:
    """Text sent for translation: sound refs and markup removed, stripped,
    reduced to the base word when grammar stripping is on."""
    grammar = col_or_lit(strip_grammar)
    return let(clean_text(strip_sound_refs(c)),
               lambda clean: F.when(grammar & (clean != ""), base_word(clean)).otherwise(clean))


def infinitive(c) -> Column:
    """Bare infinitive: markup, a leading ``sich``/``(sich)`` and forms after a comma removed."""
    t = clean_text(c)
    t = F.regexp_replace(t, f"^sich{WS_CLASS}+", "")
    t = F.regexp_replace(t, f"^\\(sich\\){WS_CLASS}*", "")
    return strip(F.substring_index(t, ",", 1))


def separable_past(past, infinitive_, conjugation) -> Column:
    """Move a separable particle behind the past form (``anbot`` -> ``bot an``).

    The particle is the last of two or more words before the first comma of
    the conjugation; it moves only if listed, both the infinitive and the
    past start with it, and something remains of the past.
    """
    past = col_or_lit(past)
    inf = col_or_lit(infinitive_)
    words = split_words(strip(F.substring_index(col_or_lit(conjugation), ",", 1)))
    particle = F.try_element_at(words, F.lit(-1))
    moves = (
        (F.size(words) >= 2)
        & particle.isin(SEPARABLE_PARTICLES)
        & inf.startswith(particle)
        & past.startswith(particle)
        & (F.length(past) > F.length(particle))
    )
    return F.when(
        moves,
        F.concat(past.substr(F.length(particle) + 1, F.length(past)), F.lit(" "), particle),
    ).otherwise(past)


def regular_verb(fixed) -> Column:
    """True when the last word of the past form ends in ``te``."""
    words = split_words(strip(fixed))
    return F.coalesce(F.try_element_at(words, F.lit(-1)).endswith("te"), F.lit(False))


def verb_display(word, fixed, conjugation, infinitive_) -> Column:
    """``<reflexive><infinitive>, <past>, <aux> <participle>``, irregular forms in bold."""
    word = col_or_lit(word)
    conj = col_or_lit(conjugation)
    ap_words = split_words(strip(F.substring_index(conj, ",", -1)))
    aux = F.get(ap_words, 0)
    part = F.array_join(F.slice(ap_words, 2, F.greatest(F.size(ap_words) - 1, F.lit(1))), " ")
    bare = clean_text(word)
    reflexive = (
        F.when(bare.startswith("sich "), F.lit("sich "))
        .when(bare.startswith("(sich) "), F.lit("(sich) "))
        .otherwise(F.lit(""))
    )
    regular = regular_verb(fixed)
    p = F.when(regular, fixed).otherwise(F.concat(F.lit("<b>"), fixed, F.lit("</b>")))
    q = F.when(regular, part).otherwise(F.concat(F.lit("<b>"), part, F.lit("</b>")))
    display = F.concat(
        reflexive, col_or_lit(infinitive_), F.lit(", "), p, F.lit(", "), aux, F.lit(" "), q
    )
    return F.when(F.size(ap_words) < 2, word).otherwise(display)


def hash_groups(hex40) -> Column:
    """A 40-digit hex digest as five hyphen-joined groups of eight digits."""
    h = col_or_lit(hex40)
    return F.concat_ws("-", *[F.substring(h, 1 + 8 * i, 8) for i in range(5)])


def engine_tag(engine) -> Column:
    return F.when(col_or_lit(engine) == "edge-tts", F.lit("edgetts")).otherwise(F.lit("gtts"))


def audio_file_name(engine, prefix, voice, text, dialogue=None) -> Column:
    """Content-addressed audio name ``<tag>-<prefix>-<sha1 groups>.mp3``.

    The hash covers ``prefix:voice:text``, or ``dialogue:prefix:text`` for a
    dialogue, so the same text and voice always map to the same file.
    """
    prefix = col_or_lit(prefix)
    key = F.concat_ws(":", prefix, col_or_lit(voice), col_or_lit(text))
    if dialogue is not None:
        key = F.when(
            col_or_lit(dialogue), F.concat_ws(":", F.lit("dialogue"), prefix, col_or_lit(text))
        ).otherwise(key)
    return F.concat(
        engine_tag(engine), F.lit("-"), prefix, F.lit("-"), hash_groups(F.sha1(key)), F.lit(".mp3")
    )


def normalize_column_name(c) -> Column:
    """Archive field name as a CSV column: lower case, spaces as underscores."""
    return F.replace(F.lower(col_or_lit(c)), F.lit(" "), F.lit("_"))


def bundle_file_name(c) -> Column:
    return F.concat(F.replace(col_or_lit(c), F.lit(" "), F.lit("_")), F.lit(".apkg"))


def language_of_locale(c) -> Column:
    return F.substring_index(col_or_lit(c), "-", 1)


def translation_flag(source, translated) -> Column:
    """First doubt that applies to a translation, else null."""
    s = strip(source)
    t = strip(translated)
    numbers_only = f"^[\\p{{Nd}}{WS}.,+%-]+$"
    return (
        F.when(t == "", F.lit("empty translation"))
        .when(F.lower(s) == F.lower(t), F.lit("identical to source"))
        .when(F.length(s) <= 2, F.lit("very short source"))
        .when(s.rlike(numbers_only), F.lit("numbers only"))
    )
