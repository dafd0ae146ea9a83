"""linkwright: record matching (entity resolution) on Apache Spark.

Find records that describe the same real-world entity, within one table or
across several: build candidate pairs (blocking, sorted neighbourhood, full
comparison), score them rule by rule, classify them, and write the matches
with both records, per-rule features, quality and confidence labels.
"""

from linkwright.spec import (
    ClassifierSpec,
    IndexSpec,
    JobSpec,
    OutputSpec,
    RuleSpec,
    SourceSpec,
    SpecError,
    job_from_dict,
)

__all__ = ["ClassifierSpec", "IndexSpec", "JobSpec", "OutputSpec", "RuleSpec", "SourceSpec", "SpecError",
           "job_from_dict"]
