"""Quality rules: simple limits, and robust multivariate outliers per language and source.

Junk differs from the prose around it in several statistics at once, and what
is usual depends on language and source.  For each such group, a minimum
covariance determinant estimate describes the bulk of the documents: starting
from medians, it repeatedly takes mean and covariance of the most central part
and ranks all documents anew by Mahalanobis distance, so that outliers do not
shape the yardstick.  Documents too far from the bulk are rejected.

All of it is built-in column functions: nothing but one row of estimates per
group is ever joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.store import settled, small

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Part of a group that shapes its estimate, and the relative change of its spread below which an estimate stands still.
CORE = 0.75
STILL = 0.01
# Documents of its language that each source is judged with besides its own, and documents of all languages for each language.
SHARED = 200
# Median of the chi-square distribution with as many degrees of freedom as there are FEATURES.
MEDIAN_DISTANCE = 4.3515
# One in 10^11 draws from that distribution is larger, so size alone makes no outliers.
MAX_DISTANCE = 60.0
# Statistics, and the standard deviation that each has at least: differences far below it mean nothing.
FEATURES = {"f_length": 0.05, "f_symbols": 0.05, "f_capitals": 0.05, "f_repeats": 0.15, "f_lines": 0.1}


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_capitals``.

    A word is repeated when a window of three words that holds it occurs
    elsewhere in the text; the first occurrence counts too.  A line counts as
    duplicate when it has a word and equals an earlier line.
    """
    rest = [c for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = docs.select(
        *rest, (F.length(whole) - _count(whole, SPACES)).alias("word_chars"), _count(whole, SYMBOLS).alias("n_symbols"),
        _count(whole, CAPITALS).alias("n_capitals"), lines.alias("_lines"), F.btrim(whole, F.lit(SPACES)).alias("_bare"),
    ).withColumn("_words", F.when(F.col("_bare") == "", F.array().cast("array<string>")).otherwise(
        F.split("_bare", "[\\x20\\x09-\\x0D]+")))
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    grams = words.withColumn("_grams", F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    placed = grams.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(
        "_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))

    def again(x, k):
        near = [F.get("_sorted", k + step)["g"].eqNullSafe(x["g"]) for step in (1, -1)]
        return F.when((near[0]) | ((k > 0) & near[1]), x["i"])

    found = placed.withColumn("_at", F.array_sort(F.array_compact(F.transform("_sorted", again))))
    covered = F.aggregate(F.transform("_at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - p, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    return found.select(
        *rest, F.size("_words").cast("long").alias("n_words"), F.col("word_chars").cast("long"), F.col("n_symbols").cast("long"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), F.col("n_capitals").cast("long"))


def _features() -> dict[str, Column]:
    """Statistics on scales on which ordinary prose is roughly normal."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "f_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / words),
        "f_capitals": F.sqrt(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))),
        "f_repeats": F.sqrt(F.col("n_repeat_words") / words),
        "f_lines": F.sqrt(F.col("n_dup_lines") / words),
    }


def _key(*columns: str) -> Column:
    return F.concat_ws("\x01", *(F.when(F.col(c).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(c).cast("string"))) for c in columns))


def _levels(rows: DataFrame) -> DataFrame:
    """The features of each row three times: for its language and source, for its language, and for all rows."""
    levels = [(F.col("_group"), F.col("_lang")), (F.col("_lang"), F.lit("")), (F.lit(""), F.lit(None).cast("string"))]
    return rows.select(*FEATURES, F.inline(F.array(*(F.struct(g.alias("_group"), p.alias("_parent")) for g, p in levels))))


def _blended(groups: DataFrame, columns: list[str]) -> DataFrame:
    """Each group's ``columns``, averaged with those of its parent as if ``SHARED`` of the parent's documents were its own."""
    own = F.col("_n") / (F.col("_n") + SHARED)
    done = [groups.filter("_parent IS NULL")]
    for level in ("_parent = ''", "_parent != ''"):
        above = small(done[-1]).select(F.col("_group").alias("_parent"), *(F.col(c).alias(f"{c}_above") for c in columns))
        done.append(settled(groups.filter(level).join(above, "_parent").select("_group", "_parent", "_n", *(
            (own * F.col(c) + (1 - own) * F.col(f"{c}_above")).alias(c) for c in columns)), "blended"))
    return done[0].select(done[1].columns).union(done[1]).union(done[2])


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``_d``, the squared Mahalanobis distance: forward substitution with the Cholesky factor of the covariance."""
    out = rows.join(small(estimates), "_group")
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"_z{j}")
        out = out.withColumn(f"_z{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("_d", sum((F.col(f"_z{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0))).select(*rows.columns, "_d")


def _factored(moments: DataFrame) -> DataFrame:
    """Means ``m`` and the Cholesky factor ``l`` of the covariance, from means and mean products ``p``."""
    size, least = len(FEATURES), [*FEATURES.values()]
    out = moments
    for i in range(size):
        for j in range(i + 1):
            value = F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + least[i] ** 2) if i == j else value / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out.select("_group", *(f"m{i}" for i in range(size)), *(f"l{i}{j}" for i in range(size) for j in range(i + 1)))


def robust_distances(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, squared and scaled so that its median in each ``_group`` is that of normal data.

    ``_lang`` names the language of each ``_group``.  A group's estimate is
    blended with that of its language in proportion to its size, so it changes
    smoothly as the group grows.

    The start is deterministic, medians and median deviations, so repeated
    runs agree.  Every step can only lower the determinant of the covariance,
    up to the floor that keeps constant statistics harmless, so the steps come
    to an end: when every group's estimate stands still.
    """
    every = _levels(settled(rows.select(*FEATURES, "_group", "_lang"), "features"))
    size, names = range(len(FEATURES)), [*FEATURES]
    centre = every.groupBy("_group").agg(*(F.percentile_approx(f, 0.5).alias(f"m{i}") for i, f in enumerate(FEATURES)))
    centre = settled(centre, "medians")
    spread = every.join(small(centre), "_group").groupBy("_group", *(f"m{i}" for i in size)).agg(
        *(F.percentile_approx(F.abs(F.col(f) - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i, f in enumerate(FEATURES)))
    estimates = settled(spread.select("_group", *(f"m{i}" for i in size), *(
        (F.sqrt((1.4826 * F.col(f"s{i}")) ** 2 + least**2) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
        for i, least in enumerate(FEATURES.values()) for j in range(i + 1))), "estimates")
    spread_of = sum((F.log(f"l{i}{i}") for i in size), F.lit(0.0))
    change = 1.0
    while change > STILL:
        before = estimates.select("_group", spread_of.alias("_before"))
        ranked = _distance(every, estimates)
        limits = settled(ranked.groupBy("_group").agg(F.percentile_approx("_d", CORE).alias("_limit")), "limits")
        core = ranked.join(small(limits), "_group").filter("_d <= _limit")
        moments = settled(core.groupBy("_group", "_parent").agg(
            F.count(F.lit(1)).alias("_n"), *(F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)),
            *(F.avg(F.col(names[i]) * F.col(names[j])).alias(f"p{i}{j}") for i in size for j in range(i + 1))), "moments")
        estimates = settled(_factored(moments), "estimates")
        change = before.join(estimates, "_group").agg(F.max(F.abs(F.col("_before") - spread_of))).first()[0] or 0.0
    estimates = settled(_factored(_blended(moments, [c for c in moments.columns if c[0] in "mp"])), "estimates")
    scales = _distance(every, estimates).groupBy("_group", "_parent").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_d", 0.5).alias("_median"))
    scale = settled(_blended(settled(scales, "scales"), ["_median"]).select("_group", "_median"), "scales")
    wide = F.greatest(F.col("_median") / MEDIAN_DISTANCE, F.lit(1.0))
    return _distance(rows, estimates).join(small(scale), "_group").withColumn("distance", F.col("_d") / wide).drop("_d", "_median")


def judged(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source",
           max_distance: float = MAX_DISTANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Id, language and source of each row, with the statistics, ``base_failed``, ``distance`` and ``kept``.

    ``keep`` names more columns of ``docs`` to carry into the result.

    Texts of fewer than ``MIN_WORDS`` words (null and empty ones too) or with
    more than ``MAX_REPEATED_PERCENT`` % repeated words fail the base rules;
    they have no distance and do not shape any estimate.  Null languages and
    sources are values of their own.
    """
    rows = settled(statistics(docs.select(id_col, lang, source, text, *keep), text).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "text-statistics")
    groups = {"_group": _key(lang, source), "_lang": _key(lang)}
    passed = robust_distances(rows.filter("not base_failed").withColumns(_features() | groups))
    failed = rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = [*rows.columns, "distance"]
    return passed.select(columns).union(failed.select(columns)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
