"""Quality rules whose cut-offs adapt to each language and source.

Two fixed rules reject texts that are broken in any corpus: too few words, or
mostly repeated word sequences.  All other limits come from the corpus: KLL
quantile sketches of each measure are built per (language, source) in one
partial aggregation and merged into one sketch per language.  A document is
rejected when a measure lies far outside the usual range of its group.

Everything is a Catalyst expression; a text is measured inside its own row,
so no words are shuffled however long or frequent a text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.tables import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SPACE = r"[ \t-\r]+"

# Measure -> the least spread its group is taken to have, so that groups of
# nearly equal texts don't reject harmless differences.
MEASURES = {"marks_per_word": 0.05, "mean_word_chars": 1.0, "dup_line_share": 0.1}
# A document is an outlier this many spreads beyond the group's quartiles.
FENCE = 6.0
# A group's range is blended with its language's as if that had so many rows.
PRIOR_ROWS = 100.0
SKETCH_K = 800


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """(row, the measures below) for each document; `row` is a struct of the columns to keep.

    n_words, word_chars      words (runs without ASCII white space), their code points
    n_symbols                characters of #*$%&|<>
    n_marks                  characters that are no letter, digit or white space
    n_lines, n_dup_lines     lines with a word; those equal to an earlier line
    n_repeat_words           words inside 5-word windows that occur twice or more

    A NULL, empty or blank text has 0 of everything.  Windows are compared by
    64-bit hashes within one text.
    """
    spaces = " \t\n\x0b\f\r"
    split = docs.select(
        F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).select("row", "text", F.btrim("text", F.lit(spaces)).alias("trimmed"))
    worded = split.select(
        "row",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("trimmed", SPACE))
        .alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(spaces)) != "").alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_marks"),
    )
    word_at = lambda i, k: F.get(F.col("words"), i + k)
    windows = worded.select(
        "row",
        "n_symbols",
        "n_marks",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda i: F.xxhash64(*[word_at(i, k) for k in range(WINDOW)]),
            ),
        ).alias("windows"),
    )
    # Equal windows become neighbours when sorted; only texts that have any are sorted.
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    near = lambda i: F.get(F.col("ordered"), i)["h"]
    starts = F.sort_array(
        F.transform(
            F.filter(
                "ordered",
                lambda x, i: (x["h"] == F.when(i > 0, near(i - 1))).eqNullSafe(True)
                | (x["h"] == near(i + 1)).eqNullSafe(True),
            ),
            lambda x: x["i"],
        )
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, i: F.struct(
            (seen["n"] + i + WINDOW - F.greatest(i, seen["end"])).alias("n"),
            (i + WINDOW).alias("end"),
        ),
        lambda seen: seen["n"].cast("long"),
    )
    return ordered.select(
        "row", "n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """The fixed rules: under 10 words, or over a fifth of the words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def usual_ranges(measured: DataFrame) -> DataFrame:
    """(lang, source, <measure>_low, <measure>_high): the accepted range of each group.

    Texts that fail the fixed rules don't count.  Quartiles are read from the
    group's sketch and from the merged sketch of its language, and blended by
    the group's rows, so that a small group leans on its language.
    """
    sketches = (
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES],
        )
    )
    languages = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m, F.lit(SKETCH_K)).alias(f"all_{m}") for m in MEASURES]
    )
    joined = sketches.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))

    def quartile(m: str, q: float) -> Column:
        own = F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
        all_ = F.kll_sketch_get_quantile_double(F.col(f"all_{m}"), F.lit(q))
        return (F.col("n") * own + PRIOR_ROWS * all_) / (F.col("n") + PRIOR_ROWS)

    ranges = []
    for m, least in MEASURES.items():
        low, high = quartile(m, 0.25), quartile(m, 0.75)
        reach = FENCE * F.greatest(high - low, F.lit(least))
        # Rounded, since a sketch's quantiles vary a little from run to run.
        ranges += [F.round(low - reach, 2).alias(f"{m}_low"), F.round(high + reach, 2).alias(f"{m}_high")]
    return joined.select("lang", "source", *ranges)


def judge(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """(row, measures, base_failed, kept) for each document, repeated rows included.

    `row` holds the columns that `keep` names, `lang` and `source` among them.

    `kept` is false for a text that fails the fixed rules or is an outlier of
    its (language, source) group; NULL languages and sources are groups too.
    An empty table gives an empty result.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = stored(
        measure(docs, text, keep).select(
            "*",
            base_failed().alias("base_failed"),
            F.col("row.lang").alias("lang"),
            F.col("row.source").alias("source"),
            (F.col("n_marks") / words).alias("marks_per_word"),
            (F.col("word_chars") / words).alias("mean_word_chars"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        ),
        "quality_measures",
    )
    ranges = stored(usual_ranges(measured), "quality_ranges").select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[f"{m}_{end}" for m in MEASURES for end in ("low", "high")],
    )
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return measured.join(
        ranges,
        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        "left",
    ).select(
        "row", "n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines",
        "n_repeat_words", "base_failed", (~F.col("base_failed") & usual).alias("kept"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs).where("kept").select("row.*")
