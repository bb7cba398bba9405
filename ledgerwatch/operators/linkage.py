"""Duplicate-registration linkage: one identity per beneficiary, blocked candidate pairs, similarity scores,
threshold tuning against planted pairs, and the stored matches.

Candidate pairs come from equi self-joins on blocking keys, never from all pairs.  A block that is very large (one date of
birth shared by a third of the registry, say) is dealt out on a square grid: its left rows go to one line of cells each and its
right rows to one column, so the pairs of one hot block are produced by many tasks, each pair exactly once.  Pairs are unordered
and written once with beneficiary_id_a < beneficiary_id_b.

Pairs grow much faster than the registry.  So identities bring along what their pairs are compared by, no pair comes from two
passes, and pairs are scored where they arise: no shuffle moves them, and only those that are alike are ever written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import exact_percentile
from ledgerwatch.functions.similarity import (
    indel_similarity, letters, most_similar, name_initials, prepare_text, token_sort, within_one_typo,
)
from ledgerwatch.session import staged

PAIR = ["beneficiary_id_a", "beneficiary_id_b"]
# Upper bound of candidate pairs one task generates for a single block before the block is salted.
PAIRS_PER_TASK = 2_000_000


def linkage_identities(clean_registry: DataFrame) -> DataFrame:
    """One identity per beneficiary (exact copies dropped first, then the lowest row_id) with its blocking keys."""
    rows = clean_registry.where(~F.col("is_duplicate_row") & F.col("beneficiary_id").isNotNull())
    first = rows.groupBy("beneficiary_id").agg(
        F.min(F.struct("row_id", "full_name", "address_line", "city", "date_of_birth_clean")).alias("_f"))
    dob = F.date_format(F.col("_f.date_of_birth_clean"), "yyyy-MM-dd")
    city = F.lower(F.trim(F.col("_f.city")))
    return first.select(
        "beneficiary_id",
        F.col("_f.row_id").alias("row_id"),
        F.col("_f.full_name").alias("full_name"),
        F.col("_f.address_line").alias("address_line"),
        dob.alias("dob_text"),
        name_initials(F.col("_f.full_name"), schemas.NAME_STOPWORDS).alias("block_name_key"),
        F.when(city != "", city).alias("block_city"),
        F.substring(dob, 1, 4).alias("block_year"),
        F.substring(dob, 6, 5).alias("block_month_day"),
    )


def block_pairs(identities: DataFrame, keys: list[str], carry: list[str] | None = None,
                pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """All unordered pairs of identities equal and non-null on every key in `keys`.

    Rows are shuffled once by their keys, for both sides of the join.  Only large blocks are dealt out: one of n identities, where
    n*n is over `pairs_per_task`, gets a grid with sides of ceil(sqrt(n*n/pairs_per_task)), so a cell makes about `pairs_per_task`
    pairs, and each row is copied once per side.  There are few such blocks, so a list of them goes to every task.
    `carry` columns are kept for both sides with suffixes _a/_b.
    """
    carry = carry or []
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    rows = identities.where(present).select("beneficiary_id", *dict.fromkeys([*keys, *carry]))
    sides = F.ceil(F.col("_n") / F.sqrt(F.lit(float(pairs_per_task)))).cast("int")
    large = F.broadcast(rows.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, sides.alias("_side")).where("_side > 1"))

    def side(df: DataFrame, suffix: str, *cell: Column) -> DataFrame:
        return df.select(F.col("beneficiary_id").alias(f"beneficiary_id_{suffix}"), *keys, *[F.col(c).alias(f"{c}_{suffix}") for c in carry], *cell)

    whole, dealt = rows.join(large, keys, "left_anti"), rows.join(large, keys)
    own = F.pmod(F.xxhash64("beneficiary_id"), F.col("_side")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_side") - 1))
    pairs = side(whole, "a").join(side(whole, "b"), keys).unionByName(
        side(dealt, "a", own.alias("_line"), every.alias("_column")).join(
            side(dealt, "b", own.alias("_column"), every.alias("_line")), [*keys, "_line", "_column"]).drop("_line", "_column"))
    return pairs.where(F.col("beneficiary_id_a") < F.col("beneficiary_id_b")).select(*PAIR, *[f"{c}_a" for c in carry], *[f"{c}_b" for c in carry])


def candidate_pairs_dob(identities: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Pairs of identities with the same non-null date of birth."""
    return block_pairs(identities, ["dob_text"], carry)


def candidate_pairs_multi(identities: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Same date of birth, or same initials, town and birth year / month-day with at most one typo between the two
    dates of birth; each pair once, `from_dob` marking pairs of the same-date pass."""
    carry = carry or []
    pairs = candidate_pairs_dob(identities, carry).withColumn("from_dob", F.lit(True))
    other_date = (F.col("dob_text_a") != F.col("dob_text_b")) & within_one_typo(F.col("dob_text_a"), F.col("dob_text_b"))
    same = ["block_name_key", "block_city"]
    by_year = block_pairs(identities, [*same, "block_year"], [*carry, "dob_text"]).where(other_date)
    by_day = block_pairs(identities, [*same, "block_month_day"], [*carry, "dob_text", "block_year"]).where(
        other_date & (F.col("block_year_a") != F.col("block_year_b")))  # those of one year have been found by it
    for near in (by_year, by_day):
        pairs = pairs.unionByName(near.withColumn("from_dob", F.lit(False)).select(pairs.columns))
    return pairs


#: What pairs are scored by.
TEXTS = ["name_text", "address_text", "name_letters", "address_letters"]


def with_texts(identities: DataFrame) -> DataFrame:
    """Add, computed once per identity, token-sorted, stop-word-free name and address texts, and the letters they hold."""
    texts = identities.withColumns({
        "name_text": token_sort(prepare_text(F.col("full_name"), schemas.NAME_STOPWORDS)),
        "address_text": token_sort(prepare_text(F.col("address_line"), schemas.ADDRESS_STOPWORDS))})
    return texts.withColumns({"name_letters": letters("name_text"), "address_letters": letters("address_text")})


def score_pairs(pairs: DataFrame, least: float = 0.0) -> DataFrame:
    """Name and address similarity of each pair that carries its `TEXTS`, and their 0.6/0.4 combination (other columns kept).

    With `least`, pairs are left out whose texts are too different in length and letters for such a combined score.  Most
    strangers are, and what is left out can't reach it, so no pair with that score is lost.
    """
    if least > 0:
        name, address = [most_similar(f"{t}_text_a", f"{t}_text_b", f"{t}_letters_a", f"{t}_letters_b") for t in ("name", "address")]
        pairs = pairs.where(F.lit(schemas.NAME_WEIGHT) * name + F.lit(schemas.ADDRESS_WEIGHT) * address >= least - 1e-9)
    scored = pairs.withColumn("name_score", indel_similarity("name_text_a", "name_text_b")).withColumn(
        "address_score", indel_similarity("address_text_a", "address_text_b"))
    extra = [c for c in pairs.columns if c not in PAIR and c[:-2] not in TEXTS]
    return scored.select(
        *PAIR, "name_score", "address_score",
        (F.lit(schemas.NAME_WEIGHT) * F.col("name_score") + F.lit(schemas.ADDRESS_WEIGHT) * F.col("address_score"))
        .alias("combined_score"),
        *extra,
    )


def scored_candidates(identities: DataFrame, mode: str = "multi", least: float = 0.0) -> DataFrame:
    """The scored candidate pairs of one blocking mode; with `least`, those with at least that combined score."""
    if mode not in ("multi", "dob"):
        raise ValueError(f"blocking must be 'multi' or 'dob', got {mode!r}")
    known = staged(with_texts(identities), "identities")  # every blocking pass reads them
    pairs = candidate_pairs_multi(known, TEXTS) if mode == "multi" else candidate_pairs_dob(known, TEXTS).withColumn("from_dob", F.lit(True))
    scored = score_pairs(pairs, least)
    return scored.where(F.col("combined_score") >= least) if least > 0 else scored


def truth_pairs(answer_key: DataFrame) -> DataFrame:
    """Planted duplicate registrations as unordered pairs (ids trimmed, self pairs dropped)."""
    dup = answer_key.where(F.col("fraud_type") == "duplicate_identity").select(
        F.trim("original_beneficiary_id").alias("_o"), F.trim("duplicate_beneficiary_id").alias("_d"))
    dup = dup.where(F.col("_o").isNotNull() & F.col("_d").isNotNull() & (F.col("_o") != "") & (F.col("_d") != "")
                    & (F.col("_o") != F.col("_d")))
    return dup.select(F.least("_o", "_d").alias("beneficiary_id_a"), F.greatest("_o", "_d").alias("beneficiary_id_b")
                      ).distinct()


def with_planted(identities: DataFrame, truth: DataFrame) -> DataFrame:
    """Add `planted`: the greater ids that the identity makes a planted pair with.  Pairs that carry it need no join to be marked."""
    partners = truth.groupBy(F.col("beneficiary_id_a").alias("beneficiary_id")).agg(F.collect_set("beneficiary_id_b").alias("planted"))
    return identities.join(partners, "beneficiary_id", "left")


def mark_truth(pairs: DataFrame, truth: DataFrame) -> DataFrame:
    """Add is_true: the pair is a planted duplicate pair."""
    if "planted_a" in pairs.columns:
        return pairs.withColumn("is_true", F.coalesce(F.array_contains("planted_a", F.col("beneficiary_id_b")), F.lit(False)))
    t = truth.select(*PAIR, F.lit(True).alias("_t"))
    return pairs.join(t, PAIR, "left").withColumn("is_true", F.coalesce(F.col("_t"), F.lit(False))).drop("_t")


def _prf(tp, fp, fn):
    p = F.when((tp + fp) > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    r = F.when((tp + fn) > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return p.cast("double"), r.cast("double"), f1.cast("double")


def threshold_sweep(scored: DataFrame, truth: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Pair metrics at every threshold and the best-F1 one (ties to the lowest threshold).

    Each pair is reduced to the number of thresholds it reaches and counted by (that number, is_true): the sweep
    is then arithmetic over at most 2*(len(thresholds)+1) rows, not a cross join of pairs with thresholds.
    """
    spark = scored.sparkSession
    ts = sorted(thresholds or schemas.THRESHOLDS)
    arr = F.array(*[F.lit(float(t)) for t in ts])
    marked = mark_truth(scored.select(*PAIR, "combined_score"), truth)
    reach = marked.select(F.size(F.filter(arr, lambda t: F.col("combined_score") >= t)).alias("_k"), "is_true")
    hist = reach.groupBy("_k").agg(F.count("*").alias("_n"), F.count_if("is_true").alias("_tp"))
    grid = spark.createDataFrame([(i, float(t)) for i, t in enumerate(ts)], "_j int, threshold double")
    n_truth = truth.agg(F.count("*").alias("n_truth"))
    per_t = grid.join(hist, hist["_k"] > grid["_j"], "left").groupBy("_j", "threshold").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_flagged"),
        F.coalesce(F.sum("_tp"), F.lit(0)).cast("bigint").alias("tp"))
    m = per_t.crossJoin(n_truth).select(
        "threshold", "n_flagged", "tp", (F.col("n_flagged") - F.col("tp")).alias("fp"),
        (F.col("n_truth") - F.col("tp")).alias("fn"))
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    m = m.select("threshold", "n_flagged", "tp", "fp", "fn", p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    best = m.agg(F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold"))).alias("_best"))
    return m.crossJoin(best).select(
        "threshold", "n_flagged", "tp", "fp", "fn", "precision", "recall", "f1",
        (F.col("threshold") == F.col("_best")).alias("is_best")).orderBy("threshold")


def metrics_at(scored: DataFrame, truth: DataFrame, threshold: float) -> DataFrame:
    """Pair metrics at one threshold."""
    return threshold_sweep(scored, truth, [threshold]).drop("is_best")


def best_threshold(sweep: DataFrame) -> float:
    """The tuned threshold (one small row read back to the driver)."""
    return float(sweep.where("is_best").first()["threshold"])


def score_separation(scored: DataFrame, truth: DataFrame) -> DataFrame:
    """n, min, median, p90 and max of combined scores for planted and other pairs (exact, interpolated)."""
    spark = scored.sparkSession
    marked = staged(mark_truth(scored.select(*PAIR, "combined_score"), truth), "pairs")
    stats = marked.groupBy("is_true").agg(
        F.count("*").alias("n_pairs"), F.min("combined_score").alias("min_score"),
        F.max("combined_score").alias("max_score"))
    groups = spark.createDataFrame(
        [(kind, *[exact_percentile(marked.where(F.col("is_true") == kind), "combined_score", p) for p in (0.5, 0.9)])
         for kind in (True, False)], "is_true boolean, median_score double, p90_score double")
    found = marked.agg(F.count_if("is_true").alias("n_truth_found"))
    out = groups.join(stats, "is_true", "left").crossJoin(found)
    return out.select(
        "is_true", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.col("n_truth_found").cast("bigint"), F.col("min_score").cast("double"),
        F.col("median_score").cast("double"), F.col("p90_score").cast("double"), F.col("max_score").cast("double"))


def extra_pass_value(scored_multi: DataFrame, truth: DataFrame, threshold: float) -> DataFrame:
    """What pairs found only by the initials-and-town passes add: how many, how many planted, how many stored,
    the best-scoring non-planted one and how many non-planted ones reach the tuned threshold."""
    extra = mark_truth(scored_multi.where(~F.col("from_dob")).select(*PAIR, "combined_score"), truth)
    counts = extra.agg(
        F.count("*").alias("n_extra"),
        F.count_if("is_true").alias("n_extra_true"),
        F.count_if(F.col("combined_score") >= schemas.MIN_STORED_SCORE).alias("n_stored"),
        F.count_if(~F.col("is_true") & (F.col("combined_score") >= threshold)).alias("n_strangers_flagged"),
    )
    # Best non-planted pair: highest score, ties to the smallest a, then b.
    best = extra.where(~F.col("is_true")).agg(
        F.max("combined_score").alias("best_stranger_score"),
        F.min_by(F.struct(*PAIR), F.struct(-F.col("combined_score"), *PAIR)).alias("_best"))
    return counts.crossJoin(best).select(
        F.col("n_extra").cast("bigint"), F.col("n_extra_true").cast("bigint"), F.col("n_stored").cast("bigint"),
        F.col("best_stranger_score").cast("double"),
        F.col("_best.beneficiary_id_a").alias("best_stranger_a"),
        F.col("_best.beneficiary_id_b").alias("best_stranger_b"),
        F.col("n_strangers_flagged").cast("bigint"))


def blocking_quality(identities: DataFrame, dob_pairs: DataFrame, multi_pairs: DataFrame,
                     truth: DataFrame) -> DataFrame:
    """Per blocking mode: candidates, planted pairs reachable, all planted pairs, reduction ratio."""
    n = identities.agg(F.count("*").cast("double").alias("_n"))
    n_truth = truth.agg(F.count("*").alias("n_truth"))
    parts = []
    for mode, pairs in (("dob", dob_pairs), ("multi", multi_pairs)):
        marked = mark_truth(pairs, truth)
        parts.append(marked.agg(F.lit(mode).alias("mode"), F.count("*").alias("n_candidates"),
                                F.count_if("is_true").alias("n_true_reachable")))
    out = parts[0].unionByName(parts[1]).crossJoin(n_truth).crossJoin(n)
    total = F.col("_n") * (F.col("_n") - 1) / 2
    return out.select(
        "mode", F.col("n_candidates").cast("bigint"), F.col("n_true_reachable").cast("bigint"),
        F.col("n_truth").cast("bigint"),
        F.when(total > 0, 1 - F.col("n_candidates") / total).cast("double").alias("reduction_ratio"))


def typo_recall(identities: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Per blocking mode, how many planted duplicates would still be found after a typo in the duplicate's date of birth.

    A typo puts another digit in one place so that the date stays one of the calendar.  Every such typo of every pair counts
    once.  As a typo changes one identity only, each is judged on its own pair: no other pairs are made.  `recall` is the mean
    over pairs of found typos / typos, 0 for a pair whose duplicate has no date.
    """
    pairs = answer_key.where(F.col("fraud_type") == "duplicate_identity").select(
        F.trim("original_beneficiary_id").alias("original"), F.trim("duplicate_beneficiary_id").alias("duplicate"))
    pairs = pairs.where((F.col("original") != F.col("duplicate")) & (F.col("original") != "") & (F.col("duplicate") != "")).distinct()
    keys = identities.select("beneficiary_id", F.struct("dob_text", "block_name_key", "block_city").alias("keys"))
    known = pairs.join(keys.toDF("original", "a"), "original", "left").join(keys.toDF("duplicate", "b"), "duplicate", "left")
    date = F.col("b.dob_text")
    changed = [F.concat(F.substring(date, 1, at), F.lit(str(digit)), F.substring(date, at + 2, 10))
               for at in (0, 1, 2, 3, 5, 6, 8, 9) for digit in range(10)]
    typos = known.select("original", "duplicate", "a", "b", F.explode_outer(F.filter(F.array(*changed), lambda d: (
        d != date) & F.try_to_date(d, "yyyy-MM-dd").isNotNull() & ~d.startswith("0000"))).alias("typo"))
    same_date = F.col("a.dob_text") == F.col("typo")
    same_part = (F.substring("a.dob_text", 1, 4) == F.substring("typo", 1, 4)) | (F.substring("a.dob_text", 6, 5) == F.substring("typo", 6, 5))
    near = (F.col("a.block_name_key") == F.col("b.block_name_key")) & (F.col("a.block_city") == F.col("b.block_city")) & same_part & within_one_typo(
        F.col("a.dob_text"), F.col("typo"))
    per_pair = typos.groupBy("original", "duplicate").agg(
        F.count("typo").alias("n"), F.count_if(same_date).alias("dob"), F.count_if(F.coalesce(same_date, F.lit(False)) | F.coalesce(near, F.lit(False))).alias("multi"))
    rows = per_pair.select("n", F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("found")) for m in ("dob", "multi")])).alias("m"))
    modes = identities.sparkSession.createDataFrame([("dob",), ("multi",)], "mode string")
    share = F.when(F.col("n") > 0, F.col("m.found") / F.col("n")).otherwise(0.0)
    counted = rows.groupBy(F.col("m.mode").alias("mode")).agg(
        F.count("*").alias("n_truth"), F.sum("n").alias("n_typos"), F.sum("m.found").alias("n_found"), F.avg(share).alias("recall"))
    return modes.join(counted, "mode", "left").select(
        "mode", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_truth", "n_typos", "n_found")], "recall")


def matches(scored: DataFrame, threshold: float, run_id: str) -> DataFrame:
    """Stored matches: pairs with combined score >= 0.50, rounded to 4 places, flagged at the tuned threshold."""
    kept = scored.where(F.col("combined_score") >= schemas.MIN_STORED_SCORE)
    return kept.select(
        F.col("beneficiary_id_a").alias("beneficiary_id"), F.col("beneficiary_id_b").alias("matched_record_id"),
        F.lit(schemas.FUZZY_SIGNAL).alias("match_method"),
        F.round("combined_score", 4).cast("decimal(5,4)").alias("confidence_score"),
        (F.col("combined_score") >= threshold).alias("is_flagged"), F.lit(run_id).alias("run_id"))


def pair_tie_out(match_rows: DataFrame, truth: DataFrame) -> DataFrame:
    """Pair-level precision and recall of flagged matches against planted pairs (NULL when undefined)."""
    f = match_rows.where(F.col("is_flagged")).select(
        F.least("beneficiary_id", "matched_record_id").alias("beneficiary_id_a"),
        F.greatest("beneficiary_id", "matched_record_id").alias("beneficiary_id_b")).distinct()
    marked = mark_truth(f, truth)
    agg = marked.agg(F.count("*").alias("n_flagged"), F.count_if("is_true").alias("tp")).crossJoin(
        truth.agg(F.count("*").alias("n_truth")))
    return agg.select(
        F.col("n_flagged").cast("bigint"), F.col("n_truth").cast("bigint"), F.col("tp").cast("bigint"),
        F.when(F.col("n_flagged") > 0, F.col("tp") / F.col("n_flagged")).cast("double").alias("precision"),
        F.when(F.col("n_truth") > 0, F.col("tp") / F.col("n_truth")).cast("double").alias("recall"))


# Reference SQL (DuckDB) for identities, blocking and planted pairs.
def _identities_sql() -> str:
    from ledgerwatch.operators.clean import CLEAN_REGISTRY_SQL

    stop = ", ".join(f"'{w}'" for w in schemas.NAME_STOPWORDS)
    toks = "list_filter(string_split_regex(lower(full_name), '\\s+'), lambda t: t <> '')"
    kept = f"list_filter({toks}, lambda t: NOT list_contains([{stop}], regexp_replace(t, '^[,.]+|[,.]+$', '', 'g')))"
    letters = f"list_filter(list_transform({kept}, lambda t: regexp_replace(t, '[^a-z]', '', 'g')), lambda t: t <> '')"
    key = f"nullif(array_to_string(list_transform({letters}, lambda t: t[1]), ''), '')"
    return f"""cr AS ({CLEAN_REGISTRY_SQL}),
ids AS (
  SELECT beneficiary_id, row_id, full_name, address_line, strftime(date_of_birth_clean, '%Y-%m-%d') AS dob_text,
    {key} AS block_name_key, nullif(lower(trim(city)), '') AS block_city
  FROM (SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY row_id) AS _rn FROM cr
        WHERE NOT is_duplicate_row AND beneficiary_id IS NOT NULL) WHERE _rn = 1
),
li AS (SELECT *, substr(dob_text, 1, 4) AS block_year, substr(dob_text, 6, 5) AS block_month_day FROM ids)"""


LINKAGE_IDENTITIES_SQL = f"WITH {_identities_sql()} SELECT * FROM li"

_DOB_PAIRS = """SELECT a.beneficiary_id AS beneficiary_id_a, b.beneficiary_id AS beneficiary_id_b FROM li a
  JOIN li b ON a.dob_text = b.dob_text AND a.beneficiary_id < b.beneficiary_id"""

CANDIDATE_PAIRS_DOB_SQL = f"WITH {_identities_sql()} {_DOB_PAIRS}"


def _near_pairs(second: str) -> str:
    return f"""SELECT a.beneficiary_id AS beneficiary_id_a, b.beneficiary_id AS beneficiary_id_b FROM li a
  JOIN li b ON a.block_name_key = b.block_name_key AND a.block_city = b.block_city AND a.{second} = b.{second}
   AND a.beneficiary_id < b.beneficiary_id
  WHERE a.dob_text IS NOT NULL AND b.dob_text IS NOT NULL AND length(a.dob_text) = length(b.dob_text)
    AND damerau_levenshtein(a.dob_text, b.dob_text) <= 1"""


CANDIDATE_PAIRS_MULTI_SQL = f"""WITH {_identities_sql()}
SELECT beneficiary_id_a, beneficiary_id_b, bool_or(from_dob) AS from_dob FROM (
  SELECT *, true AS from_dob FROM ({_DOB_PAIRS})
  UNION ALL SELECT *, false FROM ({_near_pairs('block_year')})
  UNION ALL SELECT *, false FROM ({_near_pairs('block_month_day')})
) GROUP BY beneficiary_id_a, beneficiary_id_b"""

TRUTH_PAIRS_SQL = """
SELECT DISTINCT least(o, d) AS beneficiary_id_a, greatest(o, d) AS beneficiary_id_b FROM (
  SELECT trim(original_beneficiary_id) AS o, trim(duplicate_beneficiary_id) AS d FROM planted_cases
  WHERE fraud_type = 'duplicate_identity')
WHERE o IS NOT NULL AND d IS NOT NULL AND o <> '' AND d <> '' AND o <> d
"""
