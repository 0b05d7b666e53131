"""Quality filtering with thresholds that follow each language and source."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Rows that a language and source need for thresholds of their own; smaller ones use those of
# their language, and rare languages those of the whole corpus.
MIN_GROUP_ROWS = 200
# A measure fails beyond the outer quartile by this many interquartile ranges...
FENCE_RANGES = 4.0

# ...and by the slack that is always allowed, so that a group whose documents hardly vary does
# not reject one for an odd sign.
SLACK = {"symbol_share": 0.05, "mark_share": 0.05, "repeat_share": 0.3, "dup_line_share": 0.5,
         "word_length": 3.0}


def text_measures(text: Column) -> Column:
    """Counts over a whole text as one native struct; a NULL text counts as an empty one.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_marks``, the
    exclamation marks; ``n_lines``, the lines with a word; ``n_dup_lines``, those that equal an
    earlier line; ``n_repeat_words``, the words inside runs of three words that the text holds
    twice or more, the first occurrence included.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(_replaced(text, SPACES[1:], " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    by_words = _let(words, lambda w: F.struct(
        F.size(w), F.char_length(F.array_join(w, "")), _repeated_words(w)))
    by_lines = _let(lines, lambda x: F.struct(F.size(x), F.size(F.array_distinct(x))))
    # Symbols and marks take one byte each, so the bytes that vanish with them count them.
    symbols, marks = (F.octet_length(text) - F.octet_length(_replaced(text, chars, ""))
                      for chars in (SYMBOLS, "!"))
    return _let(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda x: F.struct(*[
        value.cast("long").alias(name) for name, value in {
            "n_words": x["w"]["col1"], "word_chars": x["w"]["col2"], "n_symbols": symbols,
            "n_marks": marks, "n_lines": x["l"]["col1"],
            "n_dup_lines": x["l"]["col1"] - x["l"]["col2"], "n_repeat_words": x["w"]["col3"],
        }.items()]))


def _replaced(text: Column, chars: str, by: str) -> Column:
    return reduce(lambda value, char: F.replace(value, F.lit(char), F.lit(by)), chars, text)


def _repeated_words(words: Column) -> Column:
    """The number of words inside runs of three words that occur twice or more.

    Each run is one number: its hash above, its position in the lowest bits. Sorting them makes
    equal runs neighbours, in time that grows with the text alone. The position takes as many
    bits as the text needs, so a false match is expected in one of millions of texts of 20,000
    words.
    """
    def packed(bits: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
            lambda i: F.call_function("shiftleft", F.xxhash64(
                F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits) + i)

    def covered(runs: Column, bits: Column) -> Column:
        def run_hash(at: Column) -> Column:
            return F.call_function("shiftright", F.get(runs, at), bits)

        repeated = F.filter(runs, lambda run, at: (run_hash(at) == run_hash(at - 1))
                            | (run_hash(at) == run_hash(at + 1)))
        first = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.size(F.array_distinct(F.flatten(F.transform(
            repeated, lambda run: _let(run.bitwiseAND(first),
                                       lambda i: F.array(i, i + 1, i + 2))))))

    return _let(F.length(F.bin(F.size(words))), lambda bits: _let(
        F.sort_array(packed(bits)), lambda runs: covered(runs, bits)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` reads it per element."""
    return F.transform(F.array(value), body)[0]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of each row with its counts, ``base_failed`` and shares.

    ``base_failed`` marks texts that fail whatever their group: under 50 words, or over half of
    the words inside repeated runs.
    """
    counts = docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m")) \
        .select("doc_id", "lang", "source", "m.*")
    chars, words, lines = (F.greatest(F.col(c), F.lit(1))
                           for c in ("word_chars", "n_words", "n_lines"))
    return counts.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / chars, "mark_share": F.col("n_marks") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "word_length": F.col("word_chars") / words,
    })


def group_limits(measures: DataFrame) -> DataFrame:
    """The highest value that each language and source accepts of every share.

    One quantile sketch per language, source and share is built where the rows lie and merged.
    Merging the sketches further gives those of each language and of the corpus, which stand in
    for groups of under ``MIN_GROUP_ROWS`` rows. NULL is a language and a source of its own.
    """
    passing = measures.filter(~F.col("base_failed"))
    own = stage(passing.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(c).alias(c) for c in SLACK]),
        "quality-sketches")
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(c).alias(c) for c in SLACK]]
    whole = own.agg(*merged).select(*[F.when(F.col("rows") > 0, _limit(F.col(c), c))
                                      for c in SLACK]).first()
    of_lang = own.groupBy(F.col("lang").alias("l")).agg(*merged).select(
        "l", *[F.when(F.col("rows") >= MIN_GROUP_ROWS, _limit(F.col(c), c))
               .otherwise(F.lit(whole[i])).alias(f"lang_{c}") for i, c in enumerate(SLACK)])
    return own.join(of_lang, F.col("lang").eqNullSafe(F.col("l"))).select(
        "lang", "source", *[F.when(F.col("rows") >= MIN_GROUP_ROWS, _limit(F.col(c), c))
                            .otherwise(F.col(f"lang_{c}")).alias(f"max_{c}") for c in SLACK])


def _limit(sketch: Column, measure: str) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + F.greatest(FENCE_RANGES * (high - low), F.lit(SLACK[measure]))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Each row's counts and whether it is ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A row
    is kept unless ``base_failed`` or a share lies beyond the limit of its language and source.
    An empty or NULL text has no words and fails.
    """
    measures = stage(measured(docs), "quality-measures")
    limits = stage(group_limits(measures), "quality-limits") \
        .withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    judged = measures.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                           & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    within = reduce(lambda a, b: a & b, [F.col(c) <= F.col(f"max_{c}") for c in SLACK])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
        *SLACK)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects; all columns stay.

    Rows that repeat an id are one document, which goes if any of them is rejected; rows without
    an id stay.
    """
    rejected = judge_quality(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(stage(rejected, "low-quality"), "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judge_quality(read_table(spark, tables, "documents"))
