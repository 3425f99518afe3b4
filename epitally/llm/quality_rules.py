"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The remaining cutoffs are chosen per stratum from a labelled holdout,
following Angelopoulos et al., "Learn then Test" (2021). Each combination of cutoffs gets an exact
binomial test of the null hypothesis that it rejects too many good documents, with a Bonferroni
correction across all strata and combinations. The best passing combination is used.

All logic uses Spark expressions. Texts are read once and never shuffled, and the holdout is
aggregated into a small histogram per stratum before any cutoff is evaluated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    reduce,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from epitally.llm.corpus import (
    select_keyed_texts,
    let,
    read_corpus,
    stored,
    exclude_by_keys,
)
from epitally.operators.lookups import skew_aware_join, lookup

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8
_MIN_WORDS, _MAX_REPEAT_PERCENT = 20, 30


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the signal ratio ``part / whole`` exceeds the chosen cutoff."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]

    def highest_exceeded(self) -> Column:
        """Return the highest cutoff that would reject the document, or -1 if none would."""
        ratio = try_divide(self.part, self.whole)
        return greatest(
            lit(-1.0), *(when(ratio > cutoff, cutoff) for cutoff in self.cutoffs)
        )


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (0.02, 0.05, 0.1)),
    Rule("capitals", "n_capitals", "word_chars", (0.3, 0.5, 0.8)),
    Rule("stutter", "n_stutters", "n_words", (0.15, 0.3, 0.5)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.3, 0.5, 0.7)),
)


@dataclass(frozen=True)
class RiskGuarantee:
    """A false rejection rate bound that holds jointly for all strata at the given confidence.

    The rate is measured over good documents that pass the base rules, and the holdout must be a
    random sample of them.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "the share must lie between 0 and 1, the confidence between 0.5 and 1"
            )


def compute_text_signals(documents: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute each row's quality signals and whether it fails a base rule.

    Words are delimited by ASCII whitespace. Only lines containing a word are counted, and a line is
    a duplicate if it equals an earlier one. ``n_repeat_words`` counts words covered by a repeated
    8-gram, and ``n_stutters`` counts words equal to the previous word. The base rules reject texts
    with fewer than 20 words (including empty and null texts) or more than 30% of their words in
    repeated 8-grams. A null stratum becomes the empty string.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_build_ngrams(words), _count_repeated_ngram_words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    stratum = coalesce(col(stratum_col).cast("string"), lit("")).alias("stratum")
    too_short = col("n_words") < _MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * col("n_words")
    return (
        select_keyed_texts(documents, stratum)
        .withColumn("words", regexp_extract_all(text, lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def _build_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    return transform(
        start_words,
        lambda word, i: concat_ws(
            " ", word, *(words[i + k] for k in range(1, _WINDOW_WORDS))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each repeated n-gram contributes only the words before the
    next one starts, so overlaps are counted once.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(ordered, i - 1)["window"]
            after = get(ordered, i + 1)["window"]
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda n, gap: n + least(gap, lit(_WINDOW_WORDS))
        )

    indexed = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    starts = let(sort_array(indexed), find_duplicate_starts)
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def binomial_tail(k: Column, n: Column, rate: Column) -> Column:
    """Return the exact probability of at most ``k`` events in ``n`` trials, summed in log space."""

    def add_term(acc: Column, i: Column) -> Column:
        term = acc[0] + log((n - i + 1) / i * rate / (1 - rate))
        return array(term, greatest(term, acc[1]) + log1p(exp(-F.abs(term - acc[1]))))

    log_p0 = n * log1p(-rate)
    ks = sequence(lit(1), k)
    return exp(
        when(k == 0, log_p0).otherwise(reduce(ks, array(log_p0, log_p0), add_term)[1])
    )


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: float) -> Column:
    """Find the Clopper-Pearson upper bound, the rate where ``P(X <= k) = alpha``, by bisection."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        candidate = bound - F.pow(0.5, step)
        return when(binomial_tail(k, n, candidate) <= alpha, candidate).otherwise(bound)

    return reduce(sequence(lit(1), lit(30)), lit(1.0), tighten_bound)


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return the ``cutoffs`` for each ``stratum``, in rule order, with their holdout statistics.

    Among the combinations that satisfy the guarantee, the one with the fewest holdout errors is
    chosen, with ties going to the strictest. An infinite cutoff disables its rule. ``risk_bound``
    is the exact upper bound on the stratum's false rejection rate. Strata whose holdout is too
    small to reach significance are omitted.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Null labels are ignored, conflicting
    labels count as good, and duplicate rows count once.
    """
    histogram = stored(_holdout_histogram(signals, labels, rules), "holdout")
    n_strata = max(histogram.select("stratum").distinct().count(), 1)
    alpha = (
        (1 - guarantee.confidence)
        / n_strata
        / math.prod(len(r.cutoffs) + 1 for r in rules)
    )

    grid = histogram.withColumn("cutoffs", array().cast("array<double>"))
    for rule in rules:
        grid = grid.withColumn("cutoff", explode(lit([*rule.cutoffs, math.inf])))
        grid = grid.withColumn("cutoffs", array_append("cutoffs", col("cutoff")))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_good = col("good")
    is_rejected = size(_failed_rules(rules)) > 0
    n = col("n_good")
    k = col("good_rejected")
    rate = lit(guarantee.max_false_rejection)
    sort_key = struct(
        (k + col("bad_kept")).alias("errors"), "cutoffs", n, k, "bad_kept"
    )
    return (
        grid.groupBy("stratum", "cutoffs")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("good_rejected"),
            count_where(~is_good & ~is_rejected).alias("bad_kept"),
        )
        .filter(when(k < n * rate, binomial_tail(k, n, rate) <= alpha))
        .groupBy("stratum")
        .agg(F.min(sort_key).alias("best"))
        .select("stratum", "best.*")
        .withColumn("risk_bound", clopper_pearson_upper_bound(k, n, alpha))
        .drop("errors")
    )


def _holdout_histogram(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good")
    )
    binned = _with_exceeded_cutoffs(signals.filter("NOT base_failed"), rules)
    binned = binned.select("doc_id", "text_hash", "stratum", "exceeded").distinct()
    labelled = skew_aware_join(binned, doc_labels.dropna(), ["doc_id"], "inner")
    return labelled.groupBy("stratum", "good", "exceeded").count()


def _with_exceeded_cutoffs(signals: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return signals.withColumn(
        "exceeded", array(*(rule.highest_exceeded() for rule in rules))
    )


def _failed_rules(rules: Sequence[Rule]) -> Column:
    exceeded = col("exceeded")
    cutoffs = col("cutoffs")
    names = (when(exceeded[i] >= cutoffs[i], rule.name) for i, rule in enumerate(rules))
    return array_compact(array(*names))


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``kept``, the comma-separated ``failed_rules`` and the stratum's ``risk_bound``.

    Strata without cutoffs use only the base rules, so the guarantee still holds for them.
    """
    stratum_cutoffs = cutoffs.select("stratum", "cutoffs", "risk_bound")
    failed_rules = _failed_rules(rules)
    return lookup(
        _with_exceeded_cutoffs(signals, rules), stratum_cutoffs, "stratum"
    ).select(
        *signals.columns,
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        concat_ws(",", failed_rules).alias("failed_rules"),
        "risk_bound",
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return each row's signals and filter result, using cutoffs calibrated on the labelled rows.

    Texts are evaluated without truncation, and empty or null texts fail the base rules. Null ids
    are preserved, duplicate rows are evaluated separately, other columns are ignored, and empty
    input produces no rows. See ``calibrate`` for tie-breaking and null or conflicting labels.
    """
    signals = stored(compute_text_signals(documents, stratum_col), "signals")
    cutoffs = stored(calibrate(signals, labels, rules, guarantee), "cutoffs")
    return apply_cutoffs(signals, cutoffs, rules)


def drop_rejected(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``evaluate_quality``, preserving all columns."""
    return exclude_by_keys(documents, results.filter("NOT kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and filter result, with rules calibrated per language."""
    results = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules", "stratum", "risk_bound"),
    )


BASE_SIGNALS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, whole AS text,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
), windows AS (
    SELECT row_id, start, string_agg(word, ' ') OVER eight AS words, count(*) OVER eight AS size
    FROM (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    WINDOW eight AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT row_id, start FROM windows WHERE size = 8
    QUALIFY count(*) OVER (PARTITION BY row_id, words) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
"""
