"""Quality rules that clean a document line by line before judging it.

Each line is tried against rules for punctuation, navigation and boilerplate.
Lines that fail are removed, and a document that loses too much of its text is
rejected.  Good articles thus lose their menus, and pages of menus go.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import BLANK_CHARS, packed, quoted, unpacked, words

#: Words that separate the entries of a menu.
SEPARATING = "|>»›•·/"
SEPARATORS = rf"(?:^|\s)[{SEPARATING}]+(?=\s|$)"
#: Marks that prose rarely holds.
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of page furniture; a short line with one of them goes.
BOILERPLATE = (r"(?i)enable javascript|use of cookies|accept (?:all )?cookies|cookie policy|"
               r"privacy policy|terms of (?:use|service)|skip to (?:main )?content|"
               r"click here to|sign in to|subscribe to our newsletter|back to top|lorem ipsum")
BOILERPLATE_WORDS = 20
#: Words over which the share of different words is taken, and words of a passage.
STRETCH, PASSAGE = 1000, 8


def repeats(tokens: Column) -> Column:
    """Whether words come four times each on average, or passages do.

    Prose of any length comes back to its words but not to its passages.  Words
    are therefore compared within stretches of a long line, and passages over
    all of it.
    """
    n_words = F.size(tokens)
    different = lambda values: F.size(F.array_distinct(values))
    by_stretch = F.transform(tokens, lambda word, i: F.xxhash64(word, F.floor(i / STRETCH)))
    passages = F.transform(F.sequence(F.lit(0), n_words - PASSAGE),
                           lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(PASSAGE)]))
    return (F.when(n_words <= STRETCH, different(tokens) < 0.25 * n_words)
            .otherwise((different(by_stretch) < 0.25 * n_words) | (different(passages) < 0.25 * n_words)))


def failing_rule(line: Column) -> Column:
    """The name of the first rule that ``line`` breaks, or null."""
    def rule(tokens: Column) -> Column:
        n_words = F.size(tokens)
        share = lambda pattern, most: F.regexp_count(line, F.lit(pattern)) > most * n_words
        # Plain searches spare most lines the patterns.
        holds = lambda *marks: reduce(or_, [F.contains(line, F.lit(m)) for m in marks])
        return (F.when(n_words == 0, F.lit(None))
                .when((n_words >= 3) & holds(*SEPARATING) & share(SEPARATORS, 0.25), "navigation")
                .when(share(SYMBOLS, 0.5), "symbols")
                .when((n_words >= 5) & holds("!!", "??", "!?", "?!") & share(r"[!?]{2,}", 0.3), "punctuation")
                .when((n_words >= 10) & repeats(tokens), "repetition")
                .when((n_words <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE), "boilerplate"))
    # The words are split once for all rules.
    return F.transform(F.array(words(line)), rule)[0]


def clean_lines(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """``docs`` with the failing lines removed from ``text``, and

    * ``kept_share``: the part of the text's characters, blanks aside, that stays,
    * ``kept``: whether that is at least ``least_share``.

    Rejected documents are returned too, marked.  Blank lines stay, in case a
    document is kept.  A null, empty or blank text has share 0 and is rejected,
    its text unchanged.  Rows are judged alone, so repeated ones get the same
    result.  Columns of ``docs`` named ``kept_share`` or ``kept`` are replaced.
    """
    lines = F.split(F.coalesce(F.col("doc.text"), F.lit("")), "\n", -1)
    judged = (docs.select(packed(docs).alias("doc"))
              .withColumn("lines", lines)
              .withColumn("good", F.filter("lines", lambda x: failing_rule(x).isNull())))
    size = lambda lines: F.aggregate(
        lines, F.lit(0), lambda n, x: n + F.char_length(F.btrim(x, F.lit(BLANK_CHARS))))
    share = F.coalesce(F.try_divide(size(F.col("good")), size(F.col("lines"))), F.lit(0.0))
    text = F.when(F.col("doc.text").isNotNull(), F.array_join("good", "\n"))
    return (judged.withColumn("kept_share", share)
            .withColumn("kept", F.col("kept_share") >= least_share)
            .withColumn("doc", F.col("doc").withField("text", text))
            .select(*unpacked(docs, "doc", ["kept_share", "kept"])))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text: ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that an earlier line equals) and ``n_repeat_words`` (words in three-word
    windows that occur twice or more).  A null text counts as empty."""
    value = F.coalesce(quoted(text), F.lit(""))
    # Windows are sorted as hashes whose low bits hold their places, so equal
    # windows stand together and each still says where it is.
    bits = F.ceil(F.log2(F.greatest(F.size("tokens"), F.lit(2))))
    low = F.coalesce((F.pow(F.lit(2.0), bits) - 1).cast("long"), F.lit(0).cast("long"))
    window = lambda i: F.xxhash64(F.get("tokens", i), F.get("tokens", i + 1), F.get("tokens", i + 2))
    windows = F.when(F.size("tokens") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("tokens") - 3, F.lit(0))),
        lambda i: window(i).bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long"))))
    ).otherwise(F.array().cast("array<bigint>"))
    equal = lambda w, i: F.coalesce(
        w.bitwiseXOR(F.get("windows", i)).between(F.lit(0).cast("long"), F.col("low")), F.lit(False))
    repeated = F.filter("windows", lambda w, i: equal(w, i + 1) | equal(w, i - 1))
    covered = F.aggregate(
        F.sort_array(F.transform("repeated", lambda w: w.bitwiseAND(F.col("low")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, at: F.struct((a.n + at + 3 - F.greatest(a.end, at)).alias("n"), (at + 3).alias("end")),
        lambda a: a.n)
    lines = F.filter(F.split(value, "\n", -1), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (docs.select(packed(docs).alias("doc"), words(value).alias("tokens"), lines.alias("lines"),
                        F.regexp_count(value, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
            .withColumn("low", low).withColumn("windows", windows).withColumn("repeated", repeated)
            .withColumn("n_words", F.size("tokens").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("tokens", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", covered.cast("long"))
            .select(*unpacked(docs, "doc", added)))
