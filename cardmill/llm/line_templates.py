"""Lines that recur across documents, found with a tree of line templates.

A line is parsed to a fixed depth: its number of words, then its first three words. Words
with digits are variable. What follows is cut into four stretches, and a template leaves one
of them variable too, so lines that differ in a name, a date or one phrase share a template.
A template that recurs in several unrelated texts is boilerplate: only the first document keeps it.

Near copies of one text count as one. They are told by the smallest hashes of their word
shingles, which estimate how much two texts share. Lines that only copies share are theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.components import components
from cardmill.llm.storage import stored

LEAD, STRETCHES = 3, 4
#: Words in a shingle, hashes in a text's sketch, and how many of them lead to texts that may be copies.
SHINGLE, SKETCH, LEADS = 5, 128, 12
#: Texts of each first hash, besides the most frequent one, that all others with it are compared with.
HUBS = 6
#: Similarity from which texts are copies, and what estimates may fall short of it.
SIMILAR, ERROR = 0.75, 0.07
VARIABLE = r"\S*[0-9]\S*"


def words_of(line: Column) -> Column:
    """Words of a line, with ``<*>`` for those that hold a digit. A line that is mostly such
    words, like a table's row, is taken as it stands."""
    plain = F.split(F.trim(line), r"\s+")
    mostly = 2 * F.char_length(F.regexp_replace(line, VARIABLE, "")) < F.char_length(line)
    return F.when(~line.rlike("[0-9]") | mostly, plain).otherwise(F.split(F.trim(F.regexp_replace(line, VARIABLE, "<*>")), r"\s+"))


def template_keys(words: Column, variable_from: int) -> Column:
    """Keys of the templates that a line fits: one with each stretch left variable, or for
    lines of fewer than ``variable_from`` words the line itself."""
    size = F.size(words)
    step = F.ceil((size - LEAD) / STRETCHES).cast("int")
    # each stretch is hashed once; as a lambda's argument the hashes are shared by all keys
    parts = F.array(F.xxhash64(size, F.slice(words, 1, LEAD)), *(F.xxhash64(F.slice(words, F.lit(1 + LEAD) + step * i, step)) for i in range(STRETCHES)))
    open_keys = F.transform(F.array(parts), lambda p: F.array(*(F.xxhash64(F.lit(i), *(p[k] for k in range(STRETCHES + 1) if k != i + 1)) for i in range(STRETCHES))))[0]
    return F.when(size < variable_from, F.array(F.xxhash64(size, words))).otherwise(open_keys)


def sketch(text: Column) -> Column:
    """The smallest distinct hashes of a text's word shingles, in order."""

    def shingles(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.hash(w, *(F.get(words, i + k) for k in range(1, SHINGLE))))
        return F.slice(hashes, F.lit(1), F.greatest(F.lit(1), F.size(words) - SHINGLE + 1))

    def smallest(hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)

    def low_first(hashes: Column) -> Column:
        # nearly always enough hashes lie below this limit, which saves sorting the others
        limit = F.least(F.lit(2.0**31 - 1), F.lit(2.0**32 * 1.6 * SKETCH) / F.size(hashes) - 2.0**31).cast("int")
        low = F.transform(F.array(limit), lambda most: smallest(F.filter(hashes, lambda h: h <= most)))
        return F.transform(low, lambda found: F.when(F.size(found) == SKETCH, found).otherwise(smallest(hashes)))[0]

    # as a lambda's argument the words are split once, not once a shingle
    words = F.array(F.split(F.lower(F.btrim(text, F.lit(" \t\n\x0b\f\r"))), r"\s+"))
    return F.transform(F.transform(words, shingles), lambda hashes: F.when(F.size(hashes) <= SKETCH, smallest(hashes)).otherwise(low_first(hashes)))[0]


def copies(texts: DataFrame) -> DataFrame:
    """Groups of near copies: ``text_key`` and ``group`` of each text that has any.

    ``texts`` holds ``text_key``, ``sketch`` and ``times``, the number of documents with the text. Under each of its first hashes a text is compared with
    the most frequent text there and a few others, so comparisons do not grow with the square of a group.
    """
    rows = texts.where("sketch is not null").groupBy("text_key").agg(F.first("sketch").alias("sketch"), F.first("times").alias("times"))
    texts = rows.select("text_key", "sketch")
    leads = rows.select("text_key", "times", F.explode(F.slice("sketch", 1, LEADS)).alias("lead"))
    some = [F.min(F.struct(F.xxhash64("text_key", F.lit(i)), "text_key"))["text_key"] for i in range(HUBS)]
    hubs = leads.groupBy("lead").agg(F.array_distinct(F.array(F.max(F.struct("times", "text_key"))["text_key"], *some)).alias("hubs"), F.count("*").alias("n"))
    pairs = leads.join(hubs.where("n > 1"), "lead").select("text_key", F.explode("hubs").alias("hub")).where("text_key != hub")
    pairs = pairs.select(F.greatest("text_key", "hub").alias("text_key"), F.least("text_key", "hub").alias("hub")).distinct()
    pairs = pairs.join(texts, "text_key").join(texts.toDF("hub", "other"), "hub")
    # both sketches are complete up to the smaller of their ends
    ends = [F.when(F.size(c) == SKETCH, F.element_at(c, -1)) for c in ("sketch", "other")]
    end = F.least(*ends)
    upto = [F.when(end.isNull() | (F.element_at(c, -1) <= end), F.size(c)).otherwise(F.size(F.filter(c, lambda h: h <= end))) for c in ("sketch", "other")]
    shared = F.array_intersect("sketch", "other")
    pairs = pairs.select("text_key", "hub", end.alias("end"), (upto[0] + upto[1]).alias("both"), F.when(end.isNull(), F.size(shared)).otherwise(F.size(F.filter(shared, lambda h: h <= end))).alias("shared"))
    least = F.when(F.col("end").isNull(), SIMILAR).otherwise(SIMILAR - ERROR) * (F.col("both") - F.col("shared"))
    return components(pairs.where(F.col("shared") >= least).select(F.col("text_key").alias("a"), F.col("hub").alias("b"))).toDF("text_key", "group")


def drop_recurring_lines(docs: DataFrame, documents: int = 3, least_words: int = 4, variable_from: int = 16) -> DataFrame:
    """Remove lines whose template recurs in at least ``documents`` different texts, near copies counted once.

    ``docs`` holds ``doc_id`` and ``text``. The text of the smallest ``doc_id`` with a template keeps its
    lines, and so do its near copies, which thereby stay near copies. Lines of fewer than ``least_words``
    words stay. A text of nothing but recurring lines becomes empty. All rows stay, with ``text`` replaced
    and ``dropped_lines`` added (an existing column of this name is replaced). Null texts stay null; equal
    texts get equal results.
    """
    docs = docs.drop("dropped_lines")
    words = F.transform(F.split("text", "\n"), words_of)
    keys = F.transform("words", lambda w: F.when(F.size(w) >= least_words, template_keys(w, variable_from)))
    parsed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"))
    parsed = stored(parsed.select("doc_id", "text_key", keys.alias("keys")), "line-templates")
    lines = parsed.select("doc_id", "text_key", F.posexplode("keys").alias("line", "keys")).where("keys is not null")
    fits = lines.select("doc_id", "text_key", "line", F.explode("keys").alias("key"))
    # what recurs within a text or its exact copies alone falls out below, where groups of texts are counted
    often = fits.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= documents).select("key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key"))
    # a text at a time, so that a frequent template never meets in one task
    found = stored(fits.join(often, "key").groupBy("key", "text_key").agg(first.alias("first"), F.count("*").alias("rows"), F.collect_set("line").alias("lines")), "recurring-lines")
    # only texts with such lines need to be told apart, each in one of its documents
    texts = found.groupBy("text_key").agg(F.min("first")["doc_id"].alias("id"), F.max(F.expr("rows div size(lines)")).alias("times"))
    whole = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("key"), "text")
    texts = whole.join(texts, (F.col("key") == F.col("text_key")) & F.col("doc").eqNullSafe(F.col("id"))).select("text_key", "times", "text")
    groups = copies(stored(texts.select("text_key", "times", sketch(F.col("text")).alias("sketch")), "line-sketches"))
    found = stored(found.join(groups, "text_key", "left").withColumn("group", F.coalesce("group", "text_key")), "grouped-lines")
    groups = found.groupBy("key", "group").agg(F.min("first").alias("first"))
    recurring = groups.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("first", "group")).alias("keeper")).where(F.col("n") >= documents)
    drops = found.join(recurring.select("key", F.col("keeper.group").alias("keeper")), "key").where("group != keeper")
    drops = drops.groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("drop"))
    # names with a space at the end do not clash with the documents' own
    drops = drops.toDF("text_key ", "drop ")
    rows = docs.withColumn("text_key ", F.xxhash64("text")).join(drops, "text_key ", "left")
    changed = F.col("drop ").isNotNull()
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("drop ", i)), "\n")
    return rows.select(
        *(F.when(changed, kept).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        F.when(changed, F.size("drop ")).otherwise(0).alias("dropped_lines"),
    )
