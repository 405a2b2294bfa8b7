"""Quality rules: drop texts whose make-up is unlike that of their language.

Every text gets two histograms, one of character classes and one of very common words,
and is compared with the average histograms of each language by Jensen-Shannon distance.
A text is kept if some language is near in both. Texts shorter than a guard are not
compared, because short histograms are mostly noise. A few base rules (too few words,
too much repetition) come first. All of it is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbook.llm.words import split_words
from classbook.session import checkpoint_root, work_dir

#: The most frequent function words of some languages, as they stand inside sentences.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "für", "ein"],
    "fr": ["de", "la", "et", "le", "les", "des", "en", "un", "une", "du", "que", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
}
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REFERENCE_CHARS = 300
#: Languages that every text is compared with, beside its own.
COMMON_LANGUAGES = 20
FEW_REPEATED = 50


def _common() -> list[str]:
    return sorted({w for words in COMMON_WORDS.values() for w in words})


def _repeated_words() -> Column:
    """How many words lie in a window of five words that the text has twice or more.

    Most texts repeat no window or few, which a sort of plain hashes finds; only texts with
    many repeated windows have their hashes sorted together with the places.
    """
    next_to = "zip_with(slice({0}, 1, size({0}) - 1), slice({0}, 2, size({0}) - 1), {1})"
    repeated = f"""transform(array(sort_array(window_hashes)), s ->
        array_distinct(flatten({next_to.format('s', '(a, b) -> if(a = b, array(a), cast(array() AS array<bigint>))')})))[0]"""
    by_sort = f"""transform(array(sort_array(transform(window_hashes, (h, i) -> struct(h, i)))), s -> sort_array(array_distinct(
        flatten({next_to.format('s', '(a, b) -> if(a.h = b.h, array(a.i, b.i), cast(array() AS array<int>))')}))))[0]"""
    by_search = """filter(transform(window_hashes, (h, i) -> if(array_contains(r, h), i, -1)), i -> i >= 0)"""
    return F.expr(f"""
        CASE WHEN size(window_hashes) = size(array_distinct(window_hashes)) THEN 0L
        ELSE transform(transform(array({repeated}), r -> if(size(r) <= {FEW_REPEATED}, {by_search}, {by_sort})), p ->
             {WINDOW}L + aggregate({next_to.format('p', f'(a, b) -> least({WINDOW}, b - a)')}, 0L, (n, x) -> n + x))[0] END""")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words, char_counts (lower case and other letters, upper case,
    digits, punctuation, symbols, white space) and word_counts (each common word, then all others).
    NULL text counts as empty: every count is 0.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumns({
        "words_": split_words(F.col(text)),
        "lines_": F.filter(F.split(raw, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        # What is left without small letters and blanks is short, so that several patterns may run over it.
        "rest_": F.regexp_replace(raw, r"[\p{Ll}\p{Lo}\p{M}\x20]+", ""),
        "n_all_": F.length(raw).cast("long"),
    })

    def rest(pattern: str) -> Column:
        return F.length(F.regexp_replace("rest_", pattern, "")).cast("long")

    df = df.withColumns({
        "n_words": F.size("words_").cast("long"),
        "word_chars": F.length(F.array_join("words_", "")).cast("long"),
        "n_symbols": rest(r"[^#*$%&|<>]+"),
        "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"),
        "n_upper_": rest(r"[^\p{Lu}]+"), "n_digits_": rest(r"[^\p{Nd}]+"), "n_marks_": rest(r"[^.,;:!?'\"()-]+"),
        "hashes_": F.transform("words_", lambda w: F.xxhash64(w)),
        "common_": F.concat(F.lit(" "), F.array_join(F.filter("words_", lambda w: w.isin(_common())), "  "), F.lit(" ")),
    })
    # Three foldings of neighbours make the hash of five words: 2, then 3, then 5.
    for step, name in ((1, "pairs_"), (1, "threes_"), (2, "fives_")):
        of = {"pairs_": "hashes_", "threes_": "pairs_", "fives_": "threes_"}[name]
        df = df.withColumn(name, F.expr(f"zip_with({of}, slice({of}, {1 + step}, greatest(size({of}) - {step}, 0)),"
                                        " (a, b) -> xxhash64(a, b))"))
    df = df.withColumn("window_hashes", F.expr(f"slice(fives_, 1, greatest(size(fives_) - {WINDOW - 1}, 0))"))
    hits = [((F.octet_length("common_") - F.octet_length(F.replace("common_", F.lit(f" {w} "), F.lit(""))))
             / (len(w.encode()) + 2)).cast("long") for w in _common()]
    letters = F.col("word_chars") - F.col("n_upper_") - F.col("n_digits_") - F.col("n_marks_") - F.col("n_symbols")
    df = df.withColumns({"n_repeat_words": _repeated_words(), "hits_": F.array(*hits), "char_counts": F.array(
        letters, "n_upper_", "n_digits_", "n_marks_", "n_symbols", F.col("n_all_") - F.col("word_chars"))})
    return df.select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_counts",
                     F.concat("hits_", F.array(F.expr("n_words - aggregate(hits_, 0L, (n, x) -> n + x)"))).alias("word_counts"))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _shares(counts: str) -> Column:
    total = F.expr(f"greatest(aggregate({counts}, 0L, (n, x) -> n + x), 1L)")
    return F.transform(F.col(counts), lambda x: x / total)


def language_references(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """The usual histograms of every language: lang, n (texts), chars and words (shares).

    Each share is the median over the language's texts that pass the base rules and have ``REFERENCE_CHARS`` characters
    or more, so that odd ones among them don't count.
    """
    long_enough = F.expr(f"aggregate(char_counts, 0L, (n, x) -> n + x) >= {REFERENCE_CHARS}")
    good = measured.where(~base_failed() & long_enough & F.col(lang).isNotNull())
    n_chars, n_words = 6, len(_common()) + 1
    shares = good.select(F.col(lang).alias("lang"), _shares("char_counts").alias("c"), _shares("word_counts").alias("w"))
    usual = {k: F.array(*[F.percentile_approx(F.col(k)[i], 0.5, 1000) for i in range(n)]).alias(k)
             for k, n in (("c", n_chars), ("w", n_words))}

    def whole(k: str) -> Column:
        return F.expr(f"transform(array(greatest(aggregate({k}, 0D, (n, x) -> n + x), 1e-9D)), t -> transform({k}, x -> x / t))[0]")

    return shares.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *usual.values()).select(
        "lang", "n", whole("c").alias("chars"), whole("w").alias("words"))


def distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference, both given as SQL."""
    total = f"greatest(aggregate({counts}, 0L, (n, x) -> n + x), 1L)"
    term = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0D)"
    return F.expr(f"""sqrt(greatest(0D, transform(array({total}), t -> aggregate(
        zip_with(transform({counts}, x -> x / t), {reference}, (p, q) -> ({term.format('p')} + {term.format('q')}) / 2),
        0D, (a, x) -> a + x))[0]))""")


def _with_verdict(measured: DataFrame, lang: str, max_char_distance: float, max_word_distance: float,
                  char_guard: int, word_guard: int) -> DataFrame:
    """``measured`` with base_failed, kept, char_distance, word_distance and nearest."""
    spark = measured.sparkSession
    path = work_dir(spark, "language_references")
    language_references(measured, lang).write.parquet(path)
    references = spark.read.parquet(path)  # Spark knows the size of a written table, and so broadcasts a small one
    common = references.orderBy(F.desc("n"), "lang").limit(COMMON_LANGUAGES).collect()
    n_chars = F.expr("aggregate(char_counts, 0L, (n, x) -> n + x)")

    def compared(name: Column, chars: str, words: str) -> Column:
        c, w = distance("char_counts", chars), distance("word_counts", words)
        return F.struct(F.greatest(F.when(n_chars >= char_guard, c / max_char_distance).otherwise(0.0),
                                   F.when(F.col("n_words") >= word_guard, w / max_word_distance).otherwise(0.0)).alias("over"),
                        c.alias("char_distance"), w.alias("word_distance"), name.alias("nearest"))

    def literal(shares: list[float]) -> str:
        return "array(" + ",".join(f"{x!r}D" for x in shares) + ")"

    own = references.select(F.col("lang").alias("own_"), F.col("chars").alias("own_chars_"), F.col("words").alias("own_words_"))
    df = measured.join(own, F.col(lang) == F.col("own_"), "left")
    near = [compared(F.lit(r.lang), literal(r.chars), literal(r.words)) for r in common]
    listed = F.col("own_").isin([r.lang for r in common])
    near.append(F.when(F.col("own_").isNotNull() & ~listed, compared(F.col("own_"), "own_chars_", "own_words_")))
    best = F.array_min(F.filter(F.array(*near), lambda x: x.isNotNull()))
    unknown = (F.col(lang).isNotNull() & F.col("own_").isNull()) | F.col("best_").isNull()
    return df.withColumn("best_", best).withColumn("base_failed", base_failed()).withColumns({
        "kept": ~F.col("base_failed") & (unknown | (F.col("best_.over") <= 1)),
        "char_distance": F.col("best_.char_distance"), "word_distance": F.col("best_.word_distance"),
        "nearest": F.col("best_.nearest")}).drop("best_", "own_", "own_chars_", "own_words_")


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
                  max_char_distance: float = 0.2, max_word_distance: float = 0.5, char_guard: int = 300,
                  word_guard: int = 100) -> DataFrame:
    """One row per text: its id, the counts of ``measures``, base_failed, both distances and kept.

    A text is compared with its own language and with the ``COMMON_LANGUAGES`` most frequent ones, so that a NULL or wrong
    language doesn't fail it. The distances belong to the nearest (the larger distance, each against its limit, decides).
    Texts under ``char_guard`` characters or ``word_guard`` words pass that comparison, and so do texts of a language
    that has no reference: then, and without any reference (where the distances are NULL), only the base rules decide.
    Repeated rows give repeated rows.
    """
    checkpoint_root(docs.sparkSession)
    slim = docs.select(F.col(id_column).alias("id_"), F.col(text).alias("text_"), F.col(lang).alias("lang_"))
    measured = measures(slim, "text_").drop("text_").checkpoint()
    judged = _with_verdict(measured, "lang_", max_char_distance, max_word_distance, char_guard, word_guard)
    return judged.select(
        F.col("id_").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "char_distance", "word_distance", "nearest")


def quality_rules_job(spark, tables_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_good(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that the quality rules reject.

    The texts are written once beside their counts, so that no text is shuffled to meet its verdict.
    """
    path = work_dir(spark, "measured_texts")
    measures(docs.select(F.struct(*docs.columns).alias("doc_"), F.col("text").alias("text_"), F.col("lang").alias("lang_")),
             "text_").drop("text_").write.parquet(path)
    return _with_verdict(spark.read.parquet(path), "lang_", 0.2, 0.5, 300, 100).where("kept").select("doc_.*")
