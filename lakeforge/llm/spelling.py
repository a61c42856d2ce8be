"""Grouping spelling variants: rare words that are one edit away from a far more frequent one.

Words are compared by asymmetric chunks.  One word is cut into two disjoint
chunks, and a single edit leaves one of them whole.  The other word offers its
grams of the same sizes at the places where such a chunk can stand: where it
stood, or one further on if a letter was put in before it.  The half that the edit
hit is cut into two chunks in turn, so words meet only if they agree in one half
and in half of the other, and few unlike ones do.  Those that meet are
compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import lower_ascii, text_or_empty, written

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Two chunks, each cut into two in turn.
QUARTERS = 4


def frequent_words(words: DataFrame, least_times: int) -> DataFrame:
    """(word, n) of the words that occur ``least_times`` times or more."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_times)


def document_words(docs: DataFrame, least_letters: int) -> DataFrame:
    """(doc_id, word) of every run of at least ``least_letters`` letters, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(lower_ascii(text_or_empty(F.col("text"))), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def with_slips(words: DataFrame, one_in: int) -> DataFrame:
    """The words with one letter lost in about one of ``one_in`` (doc_id, word) pairs, as typing does; always the same ones."""
    draw = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = (draw % F.length("word")).cast("int")
    slipped = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    return words.select("doc_id", F.when(draw % one_in == 0, slipped).otherwise(F.col("word")).alias("word"))


def untouched(word: Column, length: Column, inserted: int) -> Column:
    """For each quarter that an edit can hit, a key of the chunks it leaves whole.

    The quarters are those of a word of ``length`` letters, of which ``word`` has ``inserted`` more.
    """
    edge = lambda i: F.floor(length * i / QUARTERS).cast("int")
    rest = lambda i: F.concat(word.substr(F.lit(1), edge(i)), word.substr(edge(i + 1) + 1 + inserted, F.length(word)))
    return F.array(*[F.xxhash64(length, F.lit(i), rest(i)) for i in range(QUARTERS)])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words (word, n, other, other_n) that one inserted, deleted or replaced letter turns into each other, both ways round."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(untouched(F.col("word"), length, 0)).alias("key"))
    grams = F.concat(*[F.transform(untouched(F.col("word"), length - d, d), lambda key: F.struct(key.alias("key"), F.lit(d).alias("inserted"))) for d in (0, 1)])
    grams = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline(grams))
    once = (F.col("inserted") == 1) | (F.col("word") < F.col("other"))
    pairs = chunks.join(grams, "key").where(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    turned = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(turned))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead from each word with a ``form``.

    Each step follows the forms found so far, so chains of any length take few
    steps.  A form is always more frequent than its word, so none leads back.
    """
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return roots.drop("moved")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word's usual spelling: (word, form, root, n, n_near, form_n) for distinct words (word, n).

    ``form`` is the most frequent word one edit away (the first in code-point
    order, if several are), if it occurs at least ``times`` times as often as the word;
    ``root`` is where the forms lead, or the word itself.  ``n_near`` counts the words one
    edit away.  Words need two letters or more; null words are passed over.
    """
    words = written(words.where("word is not null").select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    near = written(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    return (
        words.join(near, "word", "left").join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
