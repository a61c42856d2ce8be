"""Removing passages that repeat earlier text, by winnowing over line hashes.

A line is what ends with a line break or a sentence end, so a passage pasted
into the middle of a paragraph still brings whole lines along.  Two lines in a row are
hashed together, and the smallest hash of every window of such pairs is a
fingerprint: two texts that share a full window are certain to share one.  A line
as long as a passage is a fingerprint by itself.

Fingerprints are counted first as bare hashes.  Only those that occur again get
places, and each place is matched with the first.  A match is extended both ways, line
by line and then word by word, and a run that is long enough is cut from the
later text.  Texts that repeat an earlier one as a whole never get that far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import as_rows, keyed, same_document, small_side, written

#: Just behind a line break, or behind the space that follows a sentence end.
LINE_START = r"(?<=[\n\x20])(?<=\n|[.!?]\x20)"
BLANKS = " \t\r\n"
#: Two lines of so many bytes for each word of a passage are a fingerprint whatever their hash.
WIDE_PAIR = 4
#: Stands where a text is cut; texts that hold it themselves are cut by the pattern instead.
CUT = "\x01"
#: Places or runs, some tens of bytes each, that are sent to all executors at most.
LISTED = 4_000_000
#: What tells a run of repeated lines from all others, and its number of words.
RUN = ("doc_id", "text_key", "source_id", "source_key", "shift", "first", "last", "n")


def text_lines(text: Column) -> Column:
    """The text cut into lines that keep their own ends, with the empty lines behind them; put together they are the text."""
    marked = text
    for end in ("\n", ". ", "! ", "? "):
        marked = F.replace(marked, F.lit(end), F.lit(end + CUT))
    marked = F.replace(marked, F.lit(CUT + "\n"), F.lit("\n"))
    return F.when(F.contains(text, F.lit(CUT)), F.split(text, LINE_START)).otherwise(F.split(marked, CUT))


def plain(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def n_words(line: Column) -> Column:
    """Number of words of a line without blanks around it; words are told by single spaces."""
    return F.when(line == "", 0).otherwise(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1)


def is_least(pairs: Column, i: Column, window: int) -> Column:
    """Whether the hash at ``i`` is the first smallest of any ``window`` hashes in a row; a shorter list is one window."""
    mine, found = F.get(pairs, i), F.lit(False)
    for first in range(1 - window, 1):
        least = (i + first == 0) | ((i + first > 0) & (i + first + window <= F.size(pairs)))
        for other in range(first, first + window):
            if other:
                theirs = F.get(pairs, i + other)
                least &= F.coalesce(mine < theirs if other < 0 else mine <= theirs, F.lit(True))
        found |= least
    return found


def fingerprints(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """(doc_id, text_key, key, at) of the window minima over pairs of lines, of pairs that fill most of a passage, and of lines of ``min_words`` words or more."""
    read = texts.where(F.octet_length("text") >= 2 * min_words - 1)
    read = read.select("doc_id", "text_key", F.transform(text_lines(F.col("text")), plain).alias("_lines"))
    read = read.select("doc_id", "text_key", "_lines", F.transform("_lines", lambda x: F.xxhash64(x)).alias("_hashes"), F.transform("_lines", lambda x: F.octet_length(x)).alias("_sizes"))
    long = F.array_compact(F.transform("_sizes", lambda n, i: F.when(n >= 2 * min_words - 1, i)))
    long = F.filter(long, lambda i: n_words(F.get("_lines", i)) >= min_words)
    long = F.transform(long, lambda i: F.struct(F.xxhash64(F.get("_lines", i), F.lit(min_words)).alias("key"), i.alias("at")))
    pairs = F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1)))
    read = read.select("doc_id", "text_key", "_sizes", long.alias("_long"), pairs.alias("_pairs"))
    wide = lambda i: F.get("_sizes", i) + F.get("_sizes", i + 1) >= WIDE_PAIR * min_words
    chosen = F.transform("_pairs", lambda key, i: F.when(wide(i) | is_least(F.col("_pairs"), i, window), F.struct(key.alias("key"), i.alias("at"))))
    return read.select("doc_id", "text_key", F.inline(F.concat("_long", F.array_compact(chosen))))


def small_lists(df: DataFrame, items: str) -> DataFrame:
    """A written table marked for broadcast only if its rows and the entries of its lists ``items`` are few together."""
    size = df.agg(F.sum(F.coalesce(F.size(items), F.lit(0)) + 1).alias("n")).first()["n"]
    return F.broadcast(df) if (size or 0) <= LISTED else df


def equal_words(a: Column, b: Column, from_end: bool) -> Column:
    """How many words two lines without blanks around them have in common at their start, or at their end.

    Most lines differ in the very word that comes first, up to a space; those are not cut into words.
    """
    nearest = lambda line: F.substring_index(line, " ", -1 if from_end else 1)
    words = lambda line: F.array_remove(F.split(line, " "), "")
    turned = (lambda line: F.reverse(words(line))) if from_end else words
    equal = F.zip_with(turned(a), turned(b), lambda x, y: x.eqNullSafe(y))
    return F.when(nearest(a) != nearest(b), 0).otherwise(F.array_position(F.concat(equal, F.array(F.lit(False))), False) - 1).cast("int")


def shared_runs(match: Column, min_words: int) -> Column:
    """Runs of lines whose hashes in ``_mine`` equal those ``shift`` lines earlier in ``_theirs``.

    Lines are compared as far from the fingerprints found at this shift as a passage of one-word lines would reach.
    ``before`` and ``after`` tell whether both texts have a line beside the run, whose words may be common in part.
    Runs that would be too short even with the whole lines beside them are left out.
    """
    shift = match["shift"]
    low = F.greatest(shift, F.lit(0), match["from"] - min_words)
    high = F.least(F.size("_mine"), F.size("_theirs") + shift, match["to"] + 2 + min_words)
    inner = F.filter(F.sequence(low, F.greatest(high - 1, low)), lambda i: ~F.coalesce(F.get("_mine", i) == F.get("_theirs", i - shift), F.lit(False)))
    breaks = F.concat(F.array(low - 1), inner, F.array(high))

    def between(stops: Column) -> Column:
        gaps = F.transform(stops, lambda b, j: F.struct((b + 1).alias("first"), (F.get(stops, j + 1) - 1).alias("last")))
        runs = F.transform(F.filter(gaps, lambda r: r["last"] >= r["first"]), lambda r: F.struct(
            shift.alias("shift"),
            r["first"].alias("first"),
            r["last"].alias("last"),
            F.aggregate(F.slice("_counts", r["first"] + 1, r["last"] - r["first"] + 1), F.lit(0), lambda acc, n: acc + n).alias("n"),
            (r["first"] > low).alias("before"),
            (r["last"] + 1 < high).alias("after"),
        ))
        beside = lambda i: F.coalesce(F.get("_counts", i), F.lit(0))
        return F.filter(runs, lambda r: beside(r["first"] - 1) + r["n"] + beside(r["last"] + 1) >= min_words)

    return F.flatten(F.transform(F.array(breaks), between))


def with_edge_words(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """``runs`` with words_before and words_after: how many words the lines beside a run have in common with those beside its source.

    Only these lines are fetched from the texts, each once however many runs ask for it.
    """
    edge = lambda at, leads: F.struct(at.alias("at"), (at - F.col("shift")).alias("source_at"), F.lit(leads).alias("leads"))
    edges = F.array_compact(F.array(F.when(F.col("before"), edge(F.col("first") - 1, True)), F.when(F.col("after"), edge(F.col("last") + 1, False))))
    edges = runs.select(*RUN, F.inline(edges))
    asked = edges.select("doc_id", "text_key", "at").union(edges.select("source_id", "source_key", "source_at"))
    asked = written(asked.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("asked")).toDF("_doc", "_key", "asked"), "edge-places")
    found = texts.join(small_lists(asked, "asked"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
    # The text is cut once, outside the loop over the lines asked for.
    lines = F.transform(F.array(text_lines(F.col("text"))), lambda cut: F.transform("asked", lambda at: F.struct(at.alias("_at"), plain(F.get(cut, at)).alias("line"))))
    lines = written(found.select("_doc", "_key", F.inline(F.flatten(lines))).dropDuplicates(["_doc", "_key", "_at"]), "edge-lines")

    def beside(rows: DataFrame, doc: str, key: str, at: str, name: str) -> DataFrame:
        same = F.col(doc).eqNullSafe(F.col("_doc")) & (F.col(key) == F.col("_key")) & (F.col(at) == F.col("_at"))
        return rows.join(lines, same).drop("_doc", "_key", "_at").withColumnRenamed("line", name)

    both = beside(beside(edges, "doc_id", "text_key", "at", "_mine"), "source_id", "source_key", "source_at", "_theirs")
    common = lambda leads: F.when(F.col("leads") == leads, equal_words(F.col("_mine"), F.col("_theirs"), leads)).otherwise(0)
    counted = both.select(*RUN, common(True).alias("words_before"), common(False).alias("words_after"))
    alone = runs.select(*RUN, F.lit(0).alias("words_before"), F.lit(0).alias("words_after"))
    return counted.union(alone).groupBy(*RUN).agg(F.max("words_before").alias("words_before"), F.max("words_after").alias("words_after"))


def joined_runs(runs: Column) -> Column:
    """Runs that overlap or touch made one, in order of their lines."""
    ends = ("first", "last", "words_before", "words_after")
    ordered = F.array_sort(F.transform(runs, lambda r: F.struct(r["first"].alias("first"), (-r["words_before"]).alias("_most"), *[r[c].alias(c) for c in ends[1:]])))
    ordered = F.transform(ordered, lambda r: F.struct(*[r[c].alias(c) for c in ends]))

    def step(acc: Column, r: Column) -> Column:
        open_run = acc["open"]
        after = F.when(r["last"] > open_run["last"], r["words_after"]).when(r["last"] == open_run["last"], F.greatest(r["words_after"], open_run["words_after"])).otherwise(open_run["words_after"])
        longer = F.struct(open_run["first"].alias("first"), F.greatest(open_run["last"], r["last"]).alias("last"), open_run["words_before"].alias("words_before"), after.alias("words_after"))
        touches = r["first"] <= open_run["last"] + 1
        return F.struct(F.when(touches, acc["done"]).otherwise(F.array_append(acc["done"], open_run)).alias("done"), F.when(touches, longer).otherwise(r).alias("open"))

    begin = F.struct(F.slice(ordered, 1, 0).alias("done"), F.get(ordered, F.lit(0)).alias("open"))
    return F.aggregate(F.slice(ordered, 2, F.size(ordered)), begin, step, lambda acc: F.array_append(acc["done"], acc["open"]))


def remaining(lines: Column, runs: Column) -> Column:
    """The text between joined runs: their lines go, and the common words of the lines beside them."""

    def cut(line: Column, head: Column, tail: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(r"\s*[^\s]+\s*"), F.lit(0))
        return F.when(head + tail == 0, line).otherwise(F.concat_ws("", F.slice(words, head + 1, F.greatest(F.size(words) - head - tail, F.lit(0)))))

    def before(run: Column, i: Column) -> Column:
        """What stands between the run and the one before it; the last, made up, ends the text."""
        start = F.when(i > 0, F.get(runs, i - 1)["last"] + 1).otherwise(0)
        head = F.when(i > 0, F.get(runs, i - 1)["words_after"]).otherwise(0)
        n, tail = run["first"] - start, run["words_before"]
        one, zero = F.get(lines, start), F.lit(0)
        whole = F.concat(cut(one, head, zero), F.concat_ws("", F.slice(lines, start + 2, F.greatest(n - 2, zero))), cut(F.get(lines, run["first"] - 1), zero, tail))
        return F.when(n <= 0, "").when(n == 1, cut(one, head, tail)).otherwise(whole)

    end = F.struct(F.size(lines).alias("first"), F.size(lines).alias("last"), F.lit(0).alias("words_before"), F.lit(0).alias("words_after"))
    return F.concat_ws("", F.transform(F.array_append(runs, end), before))


def later_copies(texts: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key) of the texts of ``min_words`` words or more that stand as a whole in a document before."""
    long = texts.where(F.octet_length("text") >= 2 * min_words - 1)
    copied = long.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count_if(F.col("doc_id").isNull()).alias("none"), F.count(F.lit(1)).alias("n"))
    copied = small_side(written(copied.where("n > 1").drop("n"), "copied-texts"))
    later = F.when(F.col("none") > 0, F.col("doc_id").isNotNull()).otherwise(F.col("doc_id") > F.col("first"))
    enough = F.size(F.array_remove(F.split(F.translate("text", "\t\r\n", "   "), " "), "")) >= min_words
    # Words are counted behind the join only: the condition names both sides, so it is not moved below it.
    return written(long.join(copied, "text_key").where(F.when(F.col("none").isNotNull() & later, enough)).select("doc_id", "text_key").distinct(), "later-copies")


def line_matches(texts: DataFrame, min_words: int, window: int) -> DataFrame:
    """(doc_id, text_key, source_id, source_key, shifts) of texts that share fingerprints with the first text to hold them."""
    prints = written(fingerprints(texts, window, min_words), "fingerprints")
    again = prints.groupBy("key").count().where("count > 1").select("key")
    places = written(prints.join(small_side(written(again, "repeated-prints")), "key"), "print-places")
    first = places.groupBy("key").agg(F.min(F.struct("doc_id", "text_key", "at")).alias("source"))
    itself = F.col("doc_id").eqNullSafe(F.col("source.doc_id")) & (F.col("text_key") == F.col("source.text_key")) & (F.col("at") == F.col("source.at"))
    return written(
        places.join(small_side(written(first, "first-places"), 300_000), "key").where(~itself)
        .groupBy("doc_id", "text_key", F.col("source.doc_id").alias("source_id"), F.col("source.text_key").alias("source_key"), (F.col("at") - F.col("source.at")).alias("shift"))
        .agg(F.min("at").alias("from"), F.max("at").alias("to"))
        .groupBy("doc_id", "text_key", "source_id", "source_key").agg(F.collect_list(F.struct("shift", "from", "to")).alias("shifts")),
        "line-matches",
    )


def repeated_runs(texts: DataFrame, min_words: int = 50, window: int = 2) -> DataFrame:
    """(doc_id, text_key, runs) of the documents that repeat earlier text: the runs to cut, in order.

    Earlier means a smaller doc_id, or an earlier place in the same document.
    Texts are compared by the hashes of their lines; the lines themselves are read only beside a run.
    """
    matches = line_matches(texts, min_words, window)
    sides = matches.select("doc_id", "text_key", F.lit(True).alias("later")).union(matches.select("source_id", "source_key", F.lit(False)))
    wanted = sides.groupBy("doc_id", "text_key").agg(F.bool_or("later").alias("later"), F.bool_or(~F.col("later")).alias("earlier"))
    wanted = small_side(written(wanted.toDF("_doc", "_key", "later", "earlier"), "line-sources"))
    same_doc = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    lines = texts.join(wanted, same_doc).select("_doc", "_key", "later", "earlier", F.transform(text_lines(F.col("text")), plain).alias("lines"))
    hashed = lines.select("_doc", "_key", "later", "earlier", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", n_words).alias("counts"))
    hashed = written(hashed.dropDuplicates(["_doc", "_key"]), "line-hashes")

    mine = hashed.where("later").select("_doc", "_key", F.col("hashes").alias("_mine"), F.col("counts").alias("_counts"))
    theirs = hashed.where("earlier").select(F.col("_doc").alias("_other"), F.col("_key").alias("_other_key"), F.col("hashes").alias("_theirs"))
    runs = written(
        matches.join(mine, same_doc)
        .join(theirs, F.col("source_id").eqNullSafe(F.col("_other")) & (F.col("source_key") == F.col("_other_key")))
        .select("doc_id", "text_key", "source_id", "source_key", F.inline(F.flatten(F.transform("shifts", lambda match: shared_runs(match, min_words))))),
        "line-runs",
    )
    long = with_edge_words(runs, texts).where(F.col("n") + F.col("words_before") + F.col("words_after") >= min_words)
    found = long.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last", "words_before", "words_after")).alias("runs"))
    return found.select("doc_id", "text_key", joined_runs(F.col("runs")).alias("runs"))


def without_repeats(docs: DataFrame, min_words: int = 50, window: int = 2) -> DataFrame:
    """The documents with later repeats of passages of ``min_words`` words or more cut out.

    All columns stay; ``text`` holds what is left, and n_runs is added: the
    number of runs cut, 0 where the text is unchanged.  The first occurrence of a
    passage (by doc_id, null ids first, then by place) is never cut.  A
    document that only repeats others is left with an empty text.  Null texts
    stay null; rows that repeat both id and text count as one document and get
    equal results.
    """
    texts = keyed(docs).where(F.col("text").isNotNull())
    copies = later_copies(texts, min_words)
    seen = small_side(copies)
    runs = repeated_runs(texts.join(seen, same_document(texts, seen), "left_anti"), min_words, window)
    # A copy has no runs of its own: all of it goes.
    cut = written(runs.unionByName(copies, allowMissingColumns=True).withColumn("n_runs", F.coalesce(F.size("runs"), F.lit(1))), "line-dedup")
    rows, cut = as_rows(docs), small_lists(cut.toDF("_doc", "_key", "_runs", "_n"), "_runs")
    text = F.col("row")["text"]
    left = F.get(F.transform(F.array(text_lines(text)), lambda lines: remaining(lines, F.col("_runs"))), F.lit(0))
    same_doc = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    left = rows.join(cut, same_doc, "left").select(
        "row",
        F.when(F.col("_n").isNull(), text).when(F.col("_runs").isNull(), "").otherwise(left).alias("text"),
        F.coalesce("_n", F.lit(0)).alias("n_runs"),
    )
    # Names of the caller's columns come last, where no expression can take them for its own.
    return left.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("text", "n_runs")], "text", "n_runs")
