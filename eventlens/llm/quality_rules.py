"""Quality rules whose cutoffs keep a promise: few good documents are rejected.

Each rule rejects texts whose score reaches a cutoff.  Cutoffs are chosen on
labelled documents, separately in every stratum (by language, say), so that the
share of good documents that all rules together reject stays below ``risk``
with the given confidence.  Everything runs on built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Columns that :func:`measure_texts` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Shares from 0 to 1 that a rule compares with its cutoff; higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}

#: Cutoffs are multiples of one over this.
STEPS = 200

#: Words in a window that counts as repeated when it stands twice in a text.
WINDOW = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window that the text has twice or more.

    Windows are told apart by a hash, packed into one number with the place of
    the window: sorting these numbers brings equal windows together.
    """
    def hashed(words: Column) -> Column:
        return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                           lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))

    def places(windows: Column, bits: Column) -> Column:
        high = lambda x: F.call_function("shiftright", x, bits)
        packed = F.transform(windows, lambda h, i: F.call_function("shiftleft", high(h), bits) + i)
        twins = lambda ordered: F.filter(ordered, lambda x, i: (high(x) == high(F.get(ordered, i + 1)))
                                         | (high(x) == high(F.get(ordered, i - 1))))
        return F.sort_array(F.transform(_let(F.sort_array(packed), twins), lambda x: x - F.call_function("shiftleft", high(x), bits)))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(_let(words, hashed), lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        _let(_let(F.ceil(F.log2(F.size(windows) + 1)).cast("int"), lambda bits: places(windows, bits)), covered)).otherwise(0))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` what the rules look at, as long counts; a null text counts as empty.

    ``n_words`` (runs without ASCII blanks), ``word_chars`` (characters in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in three-word windows that stand twice or more in
    the text).  Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    of_lines = _let(lines, lambda rows: F.struct(
        F.size(rows).alias("n_lines"), (F.size(rows) - F.size(F.array_distinct(rows))).alias("n_dup_lines")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    w, n = (f"_{'_' * max(map(len, docs.columns))}{c}" for c in "wn")  # longer than any column, so free
    part = {"n_lines": f"{n}.n_lines", "n_dup_lines": f"{n}.n_dup_lines"}
    return docs.select(*kept, F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), of_words.alias(w), of_lines.alias(n)).select(
        *kept, *[(F.col(m) if m == "n_symbols" else F.col(part.get(m, f"{w}.{m}")).cast("long")).alias(m) for m in MEASURES])


def base_failed() -> Column:
    """Fixed rules that come first: under 50 words, or over half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _steps(rule: str) -> Column:
    """The score of a rule in whole steps, 0 where it is undefined."""
    share = F.expr("try_divide({}, {})".format(*RULES[rule].split(" / ")))
    return F.floor(F.coalesce(F.least(share, F.lit(1.0)), F.lit(0.0)) * STEPS).cast("int")


def allowed_rejections(n: Column, risk: float, error: Column) -> Column:
    """The most rejections among ``n`` good documents that still prove a rate below ``risk``.

    This is the largest k for which k or fewer rejections would happen with a
    probability of at most ``error`` if the rate were ``risk`` (an exact
    binomial bound); -1 if even no rejection proves it.
    """
    def step(state: Column, k: Column) -> Column:
        below = state["below"] + F.exp(state["term"])
        return F.struct((state["term"] + F.log((n - k) / (k + 1)) + F.log(F.lit(risk / (1 - risk)))).alias("term"),
                        below.alias("below"), F.when(below <= error, k).otherwise(state["most"]).alias("most"))

    start = F.struct((n * F.log(F.lit(1 - risk))).alias("term"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("most"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * risk).cast("long")), start, step)["most"]


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.02,
                confidence: float = 0.95) -> DataFrame:
    """Choose every rule's cutoff in every stratum from labelled documents.

    ``measured`` has ``doc_id``, the column named by ``stratum`` and the
    measures; ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: poor) for
    a random share of the documents.  Documents that fail the fixed rules,
    have no id, or are labelled both good and poor are not used.

    The rules share ``risk`` equally.  Cutoffs are tested from the highest
    down, until one rejects more good documents than the exact binomial bound
    allows; going down in this fixed order needs no correction, while the
    tolerated error is divided by the number of strata times rules.  Of the
    cutoffs that hold, the one with the best balance of poor and good documents
    rejected is taken, the higher one on ties.  A rule without such a cutoff,
    for instance where a stratum has too few labels to prove anything, is left
    out and rejects nothing there.

    Returns ``stratum``, ``rule``, ``cutoff`` (in steps of 1/``STEPS``),
    ``n_good``, ``good_rejected`` and ``poor_rejected``.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("good"), F.max("quality").alias("_most")).where("good = _most").drop("_most")
    held = measured.where(~base_failed()).select(
        "doc_id", F.col(f"`{stratum}`").alias("stratum"),
        F.array(*[F.struct(F.lit(r).alias("rule"), _steps(r).alias("at")) for r in RULES]).alias("scores"))
    counts = materialize(held.join(known, "doc_id").select("stratum", "good", F.inline("scores")).groupBy("stratum", "rule", "at").agg(
        F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("poor")))
    per_rule = counts.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n_good"), F.sum("poor").alias("n_poor"),
        F.collect_list(F.struct("at", "good", "poor")).alias("bins"))  # at most STEPS + 1 bins
    tests = per_rule.count()
    rejected = lambda kind: F.aggregate(F.filter("bins", lambda b: b["at"] >= F.col("cutoff")), F.lit(0).cast("long"),
                                        lambda total, b: total + b[kind])
    tried = per_rule.withColumn("most", allowed_rejections(F.col("n_good"), risk / len(RULES), F.lit((1 - confidence) / max(1, tests))))
    tried = tried.where("most >= 0").withColumn("cutoff", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))
    tried = tried.withColumns({"good_rejected": rejected("good"), "poor_rejected": rejected("poor")})
    balance = F.col("poor_rejected") / F.col("n_poor") - F.col("good_rejected") / F.col("n_good")
    best = tried.where("good_rejected <= most AND poor_rejected > 0").groupBy("stratum", "rule").agg(F.max(F.struct(
        balance.alias("balance"), "cutoff", "n_good", "good_rejected", "poor_rejected")).alias("best"))
    return best.where("best.balance > 0").select("stratum", "rule", "best.cutoff", "best.n_good", "best.good_rejected", "best.poor_rejected")


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names) and ``kept`` to measured documents.

    Documents of a stratum without cutoffs only answer to the fixed rules.
    Existing columns of these names are replaced.
    """
    measured = measured.drop("base_failed", "failed_rules", "kept")
    of_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    judged = measured.join(of_stratum, F.col(f"`{stratum}`").eqNullSafe(F.col("_stratum")), "left")
    failed = F.array_compact(F.array(*[F.when(_steps(r) >= F.col("_cutoffs")[r], F.lit(r)) for r in RULES]))
    judged = judged.withColumns({"base_failed": base_failed(), "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_stratum", "_cutoffs")
