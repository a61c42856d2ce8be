"""Quality rules that clean a document line by line before judging it as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import text_or_empty

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5
#: Bits that hold a word's position beside its window's hash.
POSITION_BITS = 24

#: A line of prose holds at least one sentence end, perhaps before closing quotes or brackets.
SENTENCE_END = r"[.!?:;…。！？।؟][\"'’”»)\]]*([\x20\x09-\x0D]|$)"
#: Menus and breadcrumbs: several links in one line.
NAVIGATION = r"([|»›•·>].*){3}"
#: Phrases of page furniture rather than content.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie (policy|settings)|privacy policy|terms of (use|service)|"
    r"enable javascript|click here|sign (in|up)|log ?in|subscribe (now|to)|share (this|on)|"
    r"licensed under|copyright (\(c\)|©|[0-9]{4}))"
)
SYMBOLS = r"[#*$%&|<>]"


def word_list(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, GAP), "")


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule: no sentence end, navigation, page furniture, or symbols in place of words."""
    many_symbols = 10 * F.regexp_count(line, F.lit(SYMBOLS)) > F.regexp_count(line, F.lit(GAP)) + 1
    return ~line.rlike(SENTENCE_END) | line.rlike(NAVIGATION) | line.rlike(BOILERPLATE) | many_symbols


def repeated_window_words(words: Column, codes: Column) -> Column:
    """How many words lie in a window of five that the text holds at least twice.

    ``codes`` holds a hash and the position of every window.  Sorted, equal
    windows are neighbours; neighbours are compared word by word.
    """
    place = (1 << POSITION_BITS) - 1
    ordered = F.sort_array(codes)
    window = lambda code: F.slice(words, code.bitwiseAND(F.lit(place)).cast("int") + 1, WINDOW)
    twins = lambda a, b: F.coalesce((F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)) & (window(a) == window(b)), F.lit(False))

    def marked(sorted_codes: Column) -> Column:
        again = F.filter(sorted_codes, lambda c, i: twins(c, F.get(sorted_codes, i + 1)) | twins(c, F.get(sorted_codes, i - 1)))
        starts = F.sort_array(F.transform(again, lambda c: c.bitwiseAND(F.lit(place))))
        first = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
        step = lambda acc, s: F.struct((s + WINDOW).alias("end"), (acc["n"] + s + WINDOW - F.greatest(s, acc["end"])).alias("n"))
        return F.aggregate(starts, first, step)["n"]

    return F.transform(F.array(ordered), marked)[0]


def judged(docs: DataFrame, max_lost_percent: int = 50) -> DataFrame:
    """Add each text's counts, its cleaned text and the verdict to ``docs``.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, cleaned (the lines that pass) and kept.  Each line is judged
    first, and lines that fail are taken out.  A document is rejected when it
    has fewer than ten words, when over a fifth of its words repeat in
    windows of five, or when more than ``max_lost_percent`` percent of its
    characters went with the failed lines.  A null text counts as empty and is
    rejected; columns of ``docs`` with the names of new ones are replaced;
    each row is judged by itself, so repeated rows get equal verdicts.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept"]
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in names]
    text = text_or_empty(F.col("text"))
    read = docs.select(
        F.struct("*").alias("row"),
        word_list(text).alias("_words"),
        F.length(F.regexp_replace(text, GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    hashed = read.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    following = lambda i: [F.get("_hashes", i + k) for k in range(1, WINDOW)]
    spots = F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0)))
    windows = hashed.withColumn("_windows", F.transform(spots, lambda h, i: F.xxhash64(h, *following(i)))).drop("_hashes")
    codes = F.transform("_windows", lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long")))
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), repeated_window_words(F.col("_words"), codes)).otherwise(0)
    good = windows.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        F.concat_ws("\n", F.filter("_lines", lambda line: ~line_fails(line))).alias("cleaned"),
        F.length(F.concat_ws("\n", "_lines")).alias("_chars"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    lost = F.col("_chars") - F.length("cleaned")
    kept = ~F.col("base_failed") & (100 * lost <= max_lost_percent * F.col("_chars"))
    return good.withColumn("base_failed", failed).withColumn("kept", kept).select(*own, *names)
