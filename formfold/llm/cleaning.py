"""Quality rules that clean a document line by line before they judge it.

Every line is tested on its own: does it end like a sentence, is it a navigation bar, is
it boilerplate?  Failing lines are taken out.  A document that loses too much of its text
in this way is rejected, and so is one that is too short or repeats itself too much.  All
rules are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.functions.columns import evaluate_once
from formfold.llm.words import WORD, windows, words
from formfold.sources.tables import read_table

#: A line ends in a sentence mark, maybe followed by a closing quote or bracket.
SENTENCE_END = r"""[.!?:;…。！？][)\]"'”’»]{0,3}[\x20\x09-\x0D]*$"""
#: Three words in a row that each end in two or more marks.
DECORATED = r"[!?#*$%&]{2,}[ \t]+[^ \t!?#*$%&]*+[!?#*$%&]{2,}[ \t]+[^ \t!?#*$%&]*+[!?#*$%&]{2,}"
#: Two separators with text between them, as in a menu.
NAVIGATION = r"[|»›>•·][ \t]+[^|»›>•·]{1,40}+[|»›>•·]"
#: Phrases of page furniture, in lower case.
BOILERPLATE = ("accept cookies", "use of cookies", "enable javascript", "all rights reserved",
               "privacy policy", "terms of use", "terms of service", "sign up for our newsletter",
               "click here to subscribe", "share on facebook", "log in to comment")

MIN_WORDS = 50
#: A document may lose this share of its characters before it is rejected.
MAX_LOST = 0.5


def clean_line(line: Column) -> Column:
    """True for a line that passes the punctuation, navigation and boilerplate rules."""
    return (line.rlike(SENTENCE_END) & ~line.rlike(DECORATED) & ~line.rlike(NAVIGATION)
            & ~F.lower(line).rlike("|".join(BOILERPLATE)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          max_lost: float = MAX_LOST) -> DataFrame:
    """Counts, verdict and cleaned text of every row of ``docs``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_share, clean_text``.  A null text counts as empty; a text
    without words fails.  Repeated rows are judged alike, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = evaluate_once(
        rows, words=words(F.col("text")),
        lines=F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)))
    rows = evaluate_once(
        rows, good=F.filter("lines", clean_line),
        # A hash of every three-word window beside its position, equal windows together.
        grams=F.sort_array(F.transform(windows(F.size("words"), 3), lambda i: F.struct(
            F.xxhash64(*[F.get("words", i + k) for k in range(3)]).alias("h"), i.alias("at")))))
    found_twice = F.filter("grams", lambda g, i: (
        (F.get("grams", i - 1)["h"] == g["h"]) | (F.get("grams", i + 1)["h"] == g["h"])))
    rows = evaluate_once(rows, repeats=F.transform(found_twice, lambda g: g["at"]))
    covered = F.array_distinct(F.flatten(F.transform(
        "repeats", lambda at: F.array(at, at + 1, at + 2))))
    long = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(covered),
    }
    total = F.char_length(F.array_join("lines", ""))
    rows = rows.select("doc_id", *[c.cast("long").alias(name) for name, c in long.items()],
                       F.when(total > 0, 1 - F.char_length(F.array_join("good", "")) / total)
                       .otherwise(0.0).alias("lost_share"),
                       F.array_join("good", "\n").alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", *long, failed.alias("base_failed"),
                       (~failed & (F.col("lost_share") <= max_lost)).alias("kept"),
                       "lost_share", "clean_text")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents")).drop("clean_text")
