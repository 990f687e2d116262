"""Removal of passages that the corpus repeats, found by overlapping windows of three lines.

A line ends at a newline and after each sentence, so a passage is found wherever it stands in a
paragraph. Each run of three consecutive lines with text is one window. The first place where a window stands
in the corpus keeps it; at each later place its lines are covered, and covered lines are removed. As
windows overlap, a long repeated passage is covered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.common import text_or_empty
from fleetgauge.session import written

WINDOW = 3
#: The space after a sentence. A full stop after a single letter, as in initials, doesn't end one.
AFTER_SENTENCE = r" (?<=[^\s.]{2}[.!?] )(?=\s*\S)"


def lines_of(text: Column) -> Column:
    """The lines of a text, each with the number of newlines before it."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda paragraph, n: F.transform(
        F.split(paragraph, AFTER_SENTENCE), lambda line: F.struct(n.alias("newlines"), line.alias("line")))))


def joined_lines(lines: Column) -> Column:
    """The text of lines, with a space between those of one paragraph and a newline between others."""
    def with_separator(x: Column, i: Column) -> Column:
        same = F.get(lines, i - 1)["newlines"] == x["newlines"]
        return F.concat(F.when(i == 0, "").when(same, " ").otherwise("\n"), x["line"])

    return F.array_join(F.transform(lines, with_separator), "")


def windows(text: Column) -> Column:
    """The windows of a text: each with a 128-bit hash and the numbers of its first and last line, from 0."""
    numbered = F.transform(lines_of(text), lambda x, i: F.struct(i.alias("i"), F.trim(x["line"]).alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike(r"\S"))
    hashed = F.transform(filled, lambda x: F.struct(
        x["i"].alias("i"), F.xxhash64(x["line"]).alias("a"), F.xxhash64(F.lit("second"), x["line"]).alias("b")))

    def window(lines: Column) -> Column:
        each = lambda i, k, part: F.get(lines, i + k)[part]
        return F.when(F.size(lines) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(lines) - WINDOW),
            lambda i: F.struct(F.xxhash64(*[each(i, k, "a") for k in range(WINDOW)]).alias("a"),
                               F.xxhash64(*[each(i, k, "b") for k in range(WINDOW)]).alias("b"),
                               each(i, 0, "i").alias("start"), each(i, WINDOW - 1, "i").alias("end"))))

    # A lambda's argument is evaluated once; an expression in its place would be, for each element.
    return F.transform(F.array(hashed), window)[0]


def remove_repeats(documents: DataFrame, keys: tuple[str, str] = ("doc_id", "text")) -> DataFrame:
    """Remove from ``text`` the lines of every window of three lines that stands earlier in the corpus.

    Earlier means a smaller ``doc_id`` (null first), or further up in the same text. Lines end at
    newlines and after sentences; what stays keeps the newlines and spaces between them. Lines are
    compared without the spaces around them, and lines without text don't count as lines, though they
    go with a covered passage around them. All rows and columns stay; ``lines_removed`` counts the
    lines that went. Null texts, and texts with fewer than three lines, stay as they are. Rows with
    the same id and text are one document and stay alike.
    """
    doc_id, text = keys
    known = documents.select(F.struct("*").alias("document"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("code"))
    body = F.col("document")[text]
    found = known.select("id", "code", F.inline(windows(text_or_empty(body))))
    place = F.struct("id", "code", "start")
    # Written first, so that both sides of the join are plain shuffles, which Spark splits at a window that many texts hold.
    repeated = written(found.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places"))
                       .filter("places > 1").select("a", "b", "first"), "repeated_windows")
    covered = (found.join(repeated, ["a", "b"]).filter(~F.col("first").eqNullSafe(place))
               .groupBy("id", "code").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered"))
               .select(F.col("id").alias("same_id"), F.col("code").alias("same_code"), "covered"))
    joined = known.join(covered, F.col("same_id").eqNullSafe(F.col("id")) & (F.col("same_code") == F.col("code")), "left")
    lines = lines_of(body)
    # Windows are in order of start and of end: cut out each one's lines that the one before left.
    after = lambda c: F.transform(c, lambda x: x["end"] + 1)
    starts = lambda c: F.concat(F.transform(c, lambda x: x["start"]), F.array(F.size(lines)))
    kept = F.transform(F.array(F.struct(lines.alias("lines"), F.concat(F.array(F.lit(0)), after(F.col("covered"))).alias("from"),
                                        starts(F.col("covered")).alias("to"))),
                       lambda x: F.flatten(F.transform(x["from"], lambda a, i: F.slice(
                           x["lines"], a + 1, F.greatest(F.get(x["to"], i) - a, F.lit(0))))))[0]
    whole = F.col("kept").isNull()
    return (joined.withColumn("kept", F.when(F.col("covered").isNotNull(), kept)).select(
        F.col("document").withField(text, F.when(whole, body).otherwise(F.transform(F.array("kept"), joined_lines)[0])).alias("document"),
        F.when(whole, 0).otherwise(F.size(lines) - F.size("kept")).alias("lines_removed"))
        .select(*[F.col("document")[c].alias(c) for c in documents.columns if c != "lines_removed"], "lines_removed"))
