"""Matching jobs: link two sources, deduplicate one, or link N sources pairwise.

The stages are pair -> compare -> classify -> label, each a lazy DataFrame
transformation; nothing runs until a result is written or collected.  Only
the columns the rules need travel through the pair join; full records are
joined back to the (far fewer) kept pairs when a result asks for them.
"""

from __future__ import annotations

import itertools
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators import classify as clf
from linkwright.operators import labels
from linkwright.operators.allpairs import neighbours_of_all
from linkwright.operators.blocking import block_pairs, neighbour_ranks, sorted_neighbourhood_pairs
from linkwright.operators.compare import left_fields, right_fields, score
from linkwright.operators.fullpairs import full_pairs
from linkwright.operators.largeblocks import block_pairs_reaching, can_narrow
from linkwright.session import checkpoint
from linkwright.sources.tables import load_source, require_columns
from linkwright.spec import ClassifierSpec, IndexSpec, JobSpec, RuleSpec, SpecError


def carried_columns(index: IndexSpec, rules) -> list[str]:
    return list(dict.fromkeys(left_fields(rules) + right_fields(rules)))


def candidates(left: DataFrame, right: DataFrame | None, index: IndexSpec, rules, *,
               min_total: float | None = None, strict: bool = False, **kw) -> DataFrame:
    """Candidate pair frame for ``index``; ``right=None`` deduplicates ``left``."""
    carry = carried_columns(index, rules)
    if index.method == "block":
        if can_narrow(rules, index.key, min_total, strict):
            return block_pairs_reaching(left, right, list(index.key), rules, carry, min_total=min_total, strict=strict, **kw)
        return block_pairs(left, right, list(index.key), carry, **kw)
    if index.method == "sortedneighbourhood":
        return sorted_neighbourhood_pairs(left, right, index.key[0], carry, window=index.window, **kw)
    if min_total is None:
        raise ValueError("full comparison needs a score cut (threshold or sum classifier)")
    return full_pairs(left, right, rules, carry, min_total=min_total, strict=strict, **kw)


def classifier_cut(classifier: ClassifierSpec, n_rules: int) -> tuple[float | None, bool]:
    """(minimum total, strict) implied by a threshold-type classifier."""
    if classifier.method == "threshold":
        return clf.threshold_minimum(classifier.threshold, n_rules), False
    if classifier.method == "sum_at_least":
        return float(classifier.threshold), False
    if classifier.method == "sum_greater":
        return float(classifier.threshold), True
    return None, False


def scored_pairs(left: DataFrame, right: DataFrame | None, index: IndexSpec, rules, *,
                 prune_to: ClassifierSpec | None = None, **kw) -> DataFrame:
    """Candidate pairs with one feature per rule and ``total_score``.

    With ``prune_to`` (a threshold-type classifier), pairs that cannot pass it
    may be left out early.
    """
    rules = list(rules)
    cut, strict = classifier_cut(prune_to, len(rules)) if prune_to is not None else (None, False)
    pairs = candidates(left, right, index, rules, min_total=cut, strict=strict, **kw)
    return score(pairs, rules, min_total=cut, strict=strict)


def apply_classifier(scored: DataFrame, rules, classifier: ClassifierSpec, *,
                     training: DataFrame | None = None) -> DataFrame:
    """Keep the matching pairs."""
    rules = list(rules)
    names = [r.name for r in rules]
    cut, strict = classifier_cut(classifier, len(rules))
    if cut is not None:
        return clf.keep_greater(scored, cut) if strict else clf.keep_at_least(scored, cut)
    # Fitting reads the scores once and applying the model reads them again:
    # compute them once.
    scored = checkpoint(scored)
    if classifier.method == "ecm":
        model = clf.fit_ecm(scored, names, max_rounds=classifier.max_rounds or clf.ECM_MAX_ROUNDS,
                            tolerance=classifier.tolerance)
        return clf.apply_ecm(scored, model).where("is_match").drop("is_match")
    if classifier.method == "kmeans":
        binary = all(r.binary for r in rules)
        model = clf.fit_kmeans(scored, names, binary=binary, max_rounds=classifier.max_rounds or clf.KMEANS_MAX_ROUNDS)
        return clf.apply_kmeans(scored, model).where("is_match").drop("is_match")
    if classifier.method == "svm":
        if training is None:
            raise ValueError("the SVM classifier needs labelled pairs (id_l, id_r, is_match); none were given")
        model = clf.fit_svm(training, names, binary=all(r.binary for r in rules))
        return clf.apply_svm(scored, model).where("is_match").drop("is_match")
    raise ValueError(f"unknown classifier {classifier.method!r}")


def add_labels(matches: DataFrame, rules, *, dedup: bool) -> DataFrame:
    """score_ratio, max_possible_score, match_quality, confidence."""
    rules = list(rules)
    k = len(rules)
    names = [r.name for r in rules]
    exact = [r.name for r in rules if r.method == "exact"]
    ratio = F.col("total_score") / F.lit(float(k))
    out = matches.withColumns({
        "max_possible_score": F.lit(k).cast("int"),
        "score_ratio": ratio,
    })
    out = out.withColumn("match_quality", labels.match_quality(F.col("score_ratio")))
    if dedup:
        return out.withColumn("confidence", labels.dedup_confidence(F.col("score_ratio")))
    return out.withColumn("confidence", labels.link_confidence(exact, names))


def match(left: DataFrame, right: DataFrame | None, index: IndexSpec, rules, classifier: ClassifierSpec, *,
          training: DataFrame | None = None, **kw) -> DataFrame:
    """Kept pairs: id_l, id_r, features, total_score, labels."""
    scored = scored_pairs(left, right, index, rules, prune_to=classifier, **kw)
    kept = apply_classifier(scored, rules, classifier, training=training)
    return add_labels(kept, rules, dedup=right is None)


def link_result(matches: DataFrame, left: DataFrame, right: DataFrame, rules, *,
                left_name: str = "source", right_name: str = "target") -> DataFrame:
    """Full link rows: both ids, scores, both records, features, labels."""
    rules = list(rules)
    lcols = [c for c in left.columns if c != "id"]
    rcols = [c for c in right.columns if c != "id"]
    L = left.select(F.col("id").alias("id_l"), *[F.col(c).alias(f"_L_{c}") for c in lcols])
    R = right.select(F.col("id").alias("id_r"), *[F.col(c).alias(f"_R_{c}") for c in rcols])
    rows = matches.join(L, "id_l").join(R, "id_r")
    return rows.select(
        F.col("id_l").alias(f"{left_name}_id"), F.col("id_r").alias(f"{right_name}_id"),
        "total_score", "max_possible_score", "score_ratio",
        *[F.col(f"_L_{c}").alias(f"{left_name}_{c}") for c in lcols],
        *[F.col(f"_R_{c}").alias(f"{right_name}_{c}") for c in rcols],
        *[F.col(r.name).alias(f"feature_{r.name}") for r in rules],
        "match_quality", "confidence",
    )


def dedup_result(matches: DataFrame, source: DataFrame, rules, name: str, *, with_records: bool = False) -> DataFrame:
    """Dedup rows: ids, total_score, confidence, (records), features, match_quality."""
    rules = list(rules)
    cols = [F.col("id_l").alias(f"{name}_id_1"), F.col("id_r").alias(f"{name}_id_2"), "total_score", "confidence"]
    rows = matches
    if with_records:
        others = [c for c in source.columns if c != "id"]
        A = source.select(F.col("id").alias("id_l"), *[F.col(c).alias(f"{name}_1_{c}") for c in others])
        B = source.select(F.col("id").alias("id_r"), *[F.col(c).alias(f"{name}_2_{c}") for c in others])
        rows = rows.join(A, "id_l").join(B, "id_r")
        cols += [f"{name}_1_{c}" for c in others] + [f"{name}_2_{c}" for c in others]
    cols += [F.col(r.name).alias(f"feature_{r.name}") for r in rules] + ["match_quality"]
    return rows.select(*cols)


# ---------------------------------------------------------------------------
# N sources
# ---------------------------------------------------------------------------

@dataclass
class Comparison:
    name: str
    left: str
    right: str | None
    matches: DataFrame | None = None
    error: str | None = None
    ranks: DataFrame | None = None     # key ranks of a sorted neighbourhood
    stats: dict = field(default_factory=dict)


# Comparisons planned and written concurrently: each is a modest job, and
# running several at once keeps the cluster's cores busy.
PARALLEL_COMPARISONS = 8


def comparison_name(left: str, right: str | None) -> str:
    return f"{left}_dedup" if right is None else f"{left}_{right}"


def load_all(spark: SparkSession, job: JobSpec, *, materialize: bool = False, limit: int = 0,
             problems: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Check every source's columns (schema only), then build the scans.

    With ``materialize``, sources that need work beyond a scan (repeated rows
    collapsed, latest version per id) are computed once and checkpointed to
    the shared folder, since every comparison reads them again.  ``limit`` keeps
    that many rows of each source, by smallest id (0: all).  A source that can't
    be read raises, or is left out and noted in ``problems`` if given.
    """
    out = {}
    for s in job.sources:
        try:
            require_columns(spark, [s])
            df = load_source(spark, replace(s, limit=limit) if limit else s)
            out[s.name] = checkpoint(df) if materialize and (s.distinct_rows or s.latest_by is not None) else df
        except SpecError:
            raise
        except Exception as exc:
            if problems is None:
                raise
            problems[s.name] = f"source {s.name}: {type(exc).__name__}: {exc}"
    return out


def _link_at_once(job: JobSpec, comps: list[Comparison], sources: dict[str, DataFrame]) -> None:
    """Match all comparisons in one job: one ranking of the keys, one join, one scoring of all pairs."""
    names = [s.name for s in job.sources if any(s.name in (c.left, c.right) for c in comps)]
    carry = carried_columns(job.index, job.rules)
    numbers = {pair: n for n, pair in enumerate(itertools.combinations(names, 2))}
    cut, strict = classifier_cut(job.classifier, len(job.rules))
    pairs, candidates = neighbours_of_all([sources[n] for n in names], job.index.key[0], carry, job.index.window,
                                          wanted={numbers[c.left, c.right] for c in comps}, rules=job.rules, min_total=cut, strict=strict)
    scored = score(pairs, job.rules, min_total=cut, strict=strict)
    kept = checkpoint(add_labels(apply_classifier(scored, job.rules, job.classifier), job.rules, dedup=False))
    for comp in comps:
        number = numbers[comp.left, comp.right]
        comp.matches = kept.where(F.col("comparison") == number).drop("comparison")
        comp.stats["candidates"] = candidates[number]


def _can_link_at_once(job: JobSpec, comps: list[Comparison], sources: dict[str, DataFrame]) -> bool:
    """Sorted neighbourhood with a fixed cut, over three or more sources whose compared columns have equal types."""
    fields = ["id", job.index.key[0], *carried_columns(job.index, job.rules)]
    types = {tuple(sources[n].schema[f].dataType for f in fields) for c in comps for n in (c.left, c.right)}
    return (job.index.method == "sortedneighbourhood" and classifier_cut(job.classifier, len(job.rules))[0] is not None
            and len(comps) > 2 and len(types) == 1)


def link_all(spark: SparkSession, job: JobSpec, sources: dict[str, DataFrame] | None = None, *,
             check=None, problems: dict[str, str] | None = None, done: frozenset[str] = frozenset(), **kw) -> list[Comparison]:
    """One comparison per unordered pair of sources (a before b, spec order);
    a single source is deduplicated instead.

    ``check(name, df) -> str | None`` may veto a source (e.g. unusable ids);
    comparisons touching a vetoed source, or one with a known problem, are
    recorded as failed and the others go on.  Plans are built here; errors found while building one
    comparison are recorded and do not stop the others.  Where the job allows, all
    comparisons are matched in one go; should that fail, each is tried for itself.
    Those named in ``done`` are listed without matches.
    """
    sources = sources if sources is not None else load_all(spark, job)
    names = [s.name for s in job.sources]

    def matched(comp: Comparison) -> Comparison:
        left, right = sources[comp.left], sources[comp.right] if comp.right else None
        own = dict(kw)
        if job.index.method == "sortedneighbourhood":
            comp.ranks = own["ranks"] = neighbour_ranks(left, right, job.index.key[0])
        comp.matches = match(left, right, job.index, job.rules, job.classifier, **own)
        return comp

    if len(names) == 1:
        return [matched(Comparison(comparison_name(names[0], None), names[0], None))]
    with ThreadPoolExecutor(max_workers=PARALLEL_COMPARISONS) as pool:
        vetoes = dict(problems or {})
        asked = [n for n in names if n not in vetoes] if check else []

        def veto(name):
            try:
                return check(name, sources[name])
            except Exception as exc:  # a source that can't be read is unusable
                return f"source {name}: {type(exc).__name__}: {exc}"

        vetoes |= zip(asked, pool.map(veto, asked))

        comps = [Comparison(comparison_name(a, b), a, b, error=vetoes.get(a) or vetoes.get(b)) for a, b in itertools.combinations(names, 2)]
        usable = [c for c in comps if c.error is None and c.name not in done]
        try:
            if not kw and _can_link_at_once(job, usable, sources):
                _link_at_once(job, usable, sources)
                return comps
        except Exception as exc:
            warnings.warn(f"comparisons are matched one by one, since together they failed: {type(exc).__name__}: {exc}")

        def build(comp):
            if comp.error or comp.name in done:
                return comp
            try:
                matched(comp)
            except Exception as exc:  # isolate one comparison's failure
                comp.error = f"{type(exc).__name__}: {exc}"
            return comp

        return list(pool.map(build, comps))


# ---------------------------------------------------------------------------
# Running a whole job: check -> load -> match -> write -> statistics
# ---------------------------------------------------------------------------

RUN_STATS_SCHEMA = ("comparison string, status string, left_records bigint, right_records bigint, "
                    "candidates bigint, reduction_pct double, matches bigint, min_score double, "
                    "avg_score double, max_score double, table_name string, csv_name string, error string")


@dataclass
class JobRun:
    comparisons: list[Comparison]
    statuses: list[dict]
    stats: DataFrame
    results_dir: str


def run_job(spark: SparkSession, job: JobSpec, results_dir: str, *, check=None, shape=None,
            with_stats: bool = True, limit: int = 0, resumable: bool = False, only=None, **kw) -> JobRun:
    """Run every comparison of ``job`` and write its results.

    Each non-empty comparison is written as table ``<prefix>_<comparison>``
    and CSV ``linkage_<comparison>``; empty ones are recorded as
    SKIPPED_EMPTY and write nothing; a comparison that fails, or one of whose
    sources can't be read, is recorded as FAILED and the others go on (with a
    single source, an error ends the run).  Results are stored best score first.
    ``limit`` keeps that many rows of each source, by smallest id (0: all).
    ``shape(comparison, matches, left_df, right_df)`` turns kept pairs into
    the written rows (default: link / dedup result layout).  A ``run_stats``
    table with one row per comparison is written next to the results.

    A ``resumable`` run of several sources keeps a record of each finished
    comparison with the state of its sources.  Started again on the same
    ``results_dir``, it leaves the results of those alone whose sources still hold
    the same rows and runs the others; their status says ``reused``.  ``only``
    names the comparisons to run (default: all).
    """
    from linkwright.operators import stats as st
    from linkwright.plans.resume import RunRecord
    from linkwright.sinks import best_first, write_result, write_table

    out = job.output
    single = len(job.sources) == 1
    problems: dict[str, str] = {}
    sources = load_all(spark, job, materialize=len(job.sources) > 2, limit=limit, problems=None if single else problems)
    counts: dict[str, int] = {}
    if with_stats:
        for name, df in sources.items():
            try:
                counts[name] = df.count()
            except Exception as exc:
                if single:
                    raise
                problems[name] = f"source {name}: {type(exc).__name__}: {exc}"
    readable = {name: df for name, df in sources.items() if name not in problems}
    record = RunRecord(spark, f"{out.results_dir or results_dir}/finished", readable) if resumable and not single else None
    reused = record.unchanged() if record else {}
    pairs = [comparison_name(a.name, b.name) for a, b in itertools.combinations(job.sources, 2)]
    skipped = {name for name in pairs if only is not None and name not in only}
    if not single:
        kw["done"] = frozenset(reused) | skipped
    comps = [c for c in link_all(spark, job, sources, check=check, problems=problems, **kw) if c.name not in skipped]

    def finish(comp: Comparison):
        if comp.name in reused:
            status, row = reused[comp.name]
            return status | {"reused": True}, row and tuple(row)
        if record:
            record.begin(comp)
        status, row = write(comp)
        if record and status["status"] != "FAILED":
            record.finish(comp, status, row)
        return status, row

    def write(comp: Comparison):
        left, right = sources.get(comp.left), sources.get(comp.right)
        status = {"comparison": comp.name, "status": "FAILED", "table_name": None, "csv_name": None,
                  "rows": 0, "table_path": None, "error": comp.error}
        if comp.error is None:
            try:
                if shape is not None:
                    rows_df = shape(comp, comp.matches, left, right)
                elif comp.right is None:
                    rows_df = dedup_result(comp.matches, left, job.rules, comp.left)
                else:
                    rows_df = link_result(comp.matches, left, right, job.rules, left_name=comp.left,
                                          right_name=comp.right)
                status = write_result(rows_df, out.results_dir or results_dir, comp.name,
                                      table_prefix=out.table_prefix, save_table=out.save_tables,
                                      csv=out.export_csv, order=best_first) | {"error": None}
            except Exception as exc:
                if single:
                    raise
                status["error"] = f"{type(exc).__name__}: {exc}"
        row = None
        if with_stats:
            n_left = counts.get(comp.left)
            n_right = counts.get(comp.right or comp.left)
            possible = None
            if n_left is not None and n_right is not None:
                possible = n_left * (n_left - 1) // 2 if comp.right is None else n_left * n_right
            cands = mins = avgs = maxs = None
            if status["status"] != "FAILED":
                try:
                    cands = comp.stats.get("candidates")
                    if cands is None:
                        cands = st.candidate_count(left, right, job.index, comp.ranks).first()["candidates"]
                    if status["status"] == "OK" and status.get("table_path"):
                        spread = st.score_spread(spark.read.parquet(status["table_path"])).first()
                        mins, avgs, maxs = spread["min_score"], spread["avg_score"], spread["max_score"]
                except Exception as exc:  # the result stands, its statistics don't
                    if single:
                        raise
                    status["error"] = f"statistics: {type(exc).__name__}: {exc}"
            red = None if not possible or cands is None else 100.0 * (1.0 - cands / possible)
            row = (comp.name, status["status"], n_left, n_right, cands, red, status["rows"],
                   mins, avgs, maxs, status["table_name"], status["csv_name"], status["error"])
        return status, row

    with ThreadPoolExecutor(max_workers=PARALLEL_COMPARISONS) as pool:
        done = list(pool.map(finish, comps))
    statuses = [d[0] for d in done]
    rows = [d[1] for d in done if d[1] is not None]
    stats_df = spark.createDataFrame(rows, RUN_STATS_SCHEMA)
    if with_stats:
        write_table(stats_df, f"{out.results_dir or results_dir}/run_stats")
    return JobRun(comps, statuses, stats_df, out.results_dir or results_dir)


def link(left: DataFrame, right: DataFrame, index: IndexSpec, rules, classifier: ClassifierSpec, *,
         left_name: str = "source", right_name: str = "target", **kw) -> DataFrame:
    """Source-to-target link: full result rows (both records, features, labels)."""
    return link_result(match(left, right, index, rules, classifier, **kw), left, right, rules,
                       left_name=left_name, right_name=right_name)


def dedup(source: DataFrame, index: IndexSpec, rules, classifier: ClassifierSpec, name: str, *,
          with_records: bool = False, **kw) -> DataFrame:
    """Deduplication of one source: result rows with ``<name>_id_1 > <name>_id_2``."""
    return dedup_result(match(source, None, index, rules, classifier, **kw), source, rules, name,
                        with_records=with_records)
