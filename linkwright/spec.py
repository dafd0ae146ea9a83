"""Job specification: sources, candidate indexing, field rules, classifier, output.

A job spec is plain data, built in Python or from a nested dict (for example a
parsed YAML document).  Everything is validated on the driver before any data
is read, so a broken spec fails fast and never starts a Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

INDEX_METHODS = ("block", "sortedneighbourhood", "full")
RULE_METHODS = ("exact", "string", "numeric", "date")
CLASSIFIER_METHODS = ("threshold", "sum_at_least", "sum_greater", "ecm", "kmeans", "svm")
STRING_ALGORITHMS = ("jarowinkler", "jaro_winkler", "jaro", "levenshtein", "damerau_levenshtein", "qgram", "cosine")


class SpecError(ValueError):
    """Raised when a job spec is incomplete or inconsistent."""


@dataclass(frozen=True)
class SourceSpec:
    """One input table and its logical columns.

    ``columns`` maps logical name -> physical column, in output order; a
    logical ``id`` column is required and identifies records.  ``path`` names a
    parquet (or ``fmt``) location; ``table`` names a catalog table instead.
    ``distinct_rows`` collapses exact repeated rows; ``latest_by`` keeps one
    row per id, the one with the greatest value of that physical column.
    ``limit`` keeps the rows with the smallest ids (None or 0: all rows).
    ``options`` are passed to the Spark reader (e.g. ``url``/``dbtable`` for
    ``fmt="jdbc"``, where ``path`` may stay empty).
    """

    name: str
    columns: dict[str, str]
    path: str | None = None
    table: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    distinct_rows: bool = True
    latest_by: str | None = None
    limit: int | None = None

    def __post_init__(self) -> None:
        if not self.name:
            raise SpecError("source needs a name")
        if not self.columns:
            raise SpecError(f"source {self.name!r}: column map is empty")
        if "id" not in self.columns:
            raise SpecError(f"source {self.name!r}: a logical 'id' column is required")
        if self.path is not None and self.table is not None:
            raise SpecError(f"source {self.name!r}: give either a path or a table, not both")
        if self.path is None and self.table is None and not self.options:
            raise SpecError(f"source {self.name!r}: give a path, a table or reader options")
        if self.limit is not None and self.limit < 0:
            raise SpecError(f"source {self.name!r}: limit must be >= 0")

    @property
    def logical(self) -> list[str]:
        return list(self.columns)


@dataclass(frozen=True)
class IndexSpec:
    """How candidate pairs are built.

    ``block``: equal values of ``key`` (one or more logical columns).
    ``sortedneighbourhood``: key values whose ranks among the distinct sorted
    keys of both sides differ by at most (window - 1) / 2.
    ``full``: every pair (resolved through exact equi-join signatures; see
    :mod:`linkwright.operators.fullpairs`).
    """

    method: str = "block"
    key: tuple[str, ...] = ()
    window: int = 3

    def __post_init__(self) -> None:
        if self.method not in INDEX_METHODS:
            raise SpecError(f"unknown indexing method {self.method!r}; use one of {INDEX_METHODS}")
        if isinstance(self.key, str):
            object.__setattr__(self, "key", (self.key,))
        else:
            object.__setattr__(self, "key", tuple(self.key))
        if self.method in ("block", "sortedneighbourhood") and not self.key:
            raise SpecError(f"indexing method {self.method!r} needs a key")
        if self.method == "sortedneighbourhood":
            if len(self.key) != 1:
                raise SpecError("sorted neighbourhood takes exactly one key column")
            if self.window < 1 or self.window % 2 == 0:
                raise SpecError("sorted neighbourhood window must be a positive odd number")

    @property
    def half_window(self) -> int:
        return (self.window - 1) // 2


@dataclass(frozen=True)
class RuleSpec:
    """One comparison rule -> one feature column.

    ``method`` exact | string | numeric | date.  For ``string`` the
    ``algorithm`` picks the similarity and ``threshold`` turns it into 0/1
    (None keeps the raw similarity).  For ``numeric`` the threshold is the
    offset within which values count as equal and ``scale`` the decay; for
    ``date`` the threshold is the largest gap in days.  ``right_field``
    compares against a differently named logical column on the right side.
    """

    field: str
    method: str = "exact"
    algorithm: str = "jarowinkler"
    threshold: float | None = None
    scale: float = 1.0
    label: str | None = None
    right_field: str | None = None

    def __post_init__(self) -> None:
        if self.method not in RULE_METHODS:
            raise SpecError(f"rule on {self.field!r}: unknown method {self.method!r}")
        if self.method == "string" and self.algorithm not in STRING_ALGORITHMS:
            raise SpecError(f"rule on {self.field!r}: unknown string algorithm {self.algorithm!r}")
        if self.method == "date" and self.threshold is None:
            object.__setattr__(self, "threshold", 365)
        if self.method == "numeric" and self.threshold is None:
            object.__setattr__(self, "threshold", 1.0)
        if self.scale <= 0:
            raise SpecError(f"rule on {self.field!r}: scale must be > 0")

    @property
    def name(self) -> str:
        return self.label or f"{self.field}_{self.method}"

    @property
    def other(self) -> str:
        return self.right_field or self.field

    @property
    def binary(self) -> bool:
        """True when the feature only takes the values 0 and 1."""
        return self.method in ("exact", "date") or (self.method == "string" and self.threshold is not None)


@dataclass(frozen=True)
class ClassifierSpec:
    """How scored pairs become matches.

    ``threshold``: keep total >= threshold * number of rules (computed in
    double).  ``sum_at_least`` / ``sum_greater``: keep total >= / > threshold.
    ``ecm`` and ``kmeans``: unsupervised; ``svm``: supervised, needs labels.
    """

    method: str = "threshold"
    threshold: float = 0.7
    max_rounds: int | None = None
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.method not in CLASSIFIER_METHODS:
            raise SpecError(f"unknown classifier {self.method!r}; use one of {CLASSIFIER_METHODS}")


@dataclass(frozen=True)
class OutputSpec:
    """Where results go: parquet tables ``<prefix>_<name>`` and CSV ``linkage_<name>``."""

    results_dir: str | None = None
    table_prefix: str = "linkage"
    save_tables: bool = True
    export_csv: bool = True


@dataclass(frozen=True)
class JobSpec:
    sources: tuple[SourceSpec, ...]
    index: IndexSpec
    rules: tuple[RuleSpec, ...]
    classifier: ClassifierSpec = field(default_factory=ClassifierSpec)
    output: OutputSpec = field(default_factory=OutputSpec)

    def __post_init__(self) -> None:
        object.__setattr__(self, "sources", tuple(self.sources))
        object.__setattr__(self, "rules", tuple(self.rules))
        if not self.sources:
            raise SpecError("job needs at least one source")
        names = [s.name for s in self.sources]
        if len(set(names)) != len(names):
            raise SpecError(f"source names must be unique: {names}")
        if not self.rules:
            raise SpecError("job needs at least one comparison rule")
        validate_rules(self.rules)
        for src in self.sources:
            needed = set(self.index.key) | {r.field for r in self.rules} | {r.other for r in self.rules}
            missing = sorted(needed - set(src.columns))
            if missing:
                raise SpecError(f"source {src.name!r} does not map logical columns {missing}")


def validate_rules(rules) -> None:
    labels = [r.name for r in rules]
    seen = set()
    for lab in labels:
        if lab in seen:
            raise SpecError(f"two rules yield the same feature label {lab!r}")
        seen.add(lab)


def _rule_from_dict(d: dict[str, Any]) -> RuleSpec:
    if "field" not in d or "method" not in d:
        raise SpecError(f"rule needs 'field' and 'method': {d}")
    threshold = d.get("threshold", 0.85 if d["method"] == "string" else None)
    return RuleSpec(
        field=d["field"],
        method=d["method"],
        algorithm=d.get("algorithm", "jarowinkler"),
        threshold=threshold,
        scale=d.get("scale", 1.0),
        label=d.get("label"),
        right_field=d.get("right_field"),
    )


def _source_from_dict(db: dict[str, Any], name: str, paths: dict[str, str]) -> SourceSpec:
    if "columns" not in db:
        raise SpecError(f"database entry {name!r} lacks 'columns'")
    path = paths.get(name, db.get("path"))
    table = db.get("table")
    fmt = db.get("format")
    options = dict(db.get("options", {}))
    if path is not None:
        table = None
    return SourceSpec(
        name=name, columns=dict(db["columns"]), path=path, table=table, fmt=fmt or "parquet", options=options,
        distinct_rows=db.get("distinct_rows", True), latest_by=db.get("latest_by"), limit=db.get("limit"),
    )


def job_from_dict(d: dict[str, Any], paths: dict[str, str] | None = None) -> JobSpec:
    """Build a job spec from a nested dict (e.g. a parsed YAML job file).

    Sources: ``databases`` (a list of {name, path, table, columns, ...}) or,
    for a source-to-target job, ``source_database`` and ``target_database``
    (named ``source`` and ``target``).  A path is read as parquet (or
    ``format``); a table without a path is a catalog table.  ``indexing``, ``comparison`` and ``classification`` may sit at the
    top or inside ``recordlinkage_config``.  A string rule without a threshold
    gets 0.85; an explicit None keeps the raw similarity.  ``paths`` may
    override source locations by name.
    """
    paths = paths or {}
    cfg = d.get("recordlinkage_config", d)
    if "databases" in d:
        if not d["databases"]:
            raise SpecError("job spec lists no databases")
        for db in d["databases"]:
            if "name" not in db:
                raise SpecError(f"database entry lacks 'name': {db}")
        sources = [_source_from_dict(db, db["name"], paths) for db in d["databases"]]
    elif "source_database" in d and "target_database" in d:
        sources = [_source_from_dict(d["source_database"], "source", paths),
                   _source_from_dict(d["target_database"], "target", paths)]
    else:
        raise SpecError("job spec needs 'databases' or 'source_database' and 'target_database'")
    for key in ("indexing", "comparison"):
        if key not in cfg:
            raise SpecError(f"job spec lacks {key!r}")
    ix = cfg["indexing"]
    index = IndexSpec(method=ix.get("method", "block"), key=ix.get("key", ()) or (), window=ix.get("window", 3))
    rules = [_rule_from_dict(r) for r in cfg["comparison"]]
    cl = cfg.get("classification", {})
    classifier = ClassifierSpec(method=cl.get("method", "threshold"), threshold=cl.get("threshold", 0.7))
    out = d.get("output", {})
    output = OutputSpec(
        results_dir=out.get("results_dir"), table_prefix=out.get("table_prefix", "linkage"),
        save_tables=out.get("save_to_db", True), export_csv=out.get("export_csv", True),
    )
    return JobSpec(sources=tuple(sources), index=index, rules=tuple(rules), classifier=classifier, output=output)
