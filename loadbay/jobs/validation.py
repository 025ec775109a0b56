"""Quarantine order lines that violate a data quality rule."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from loadbay.plans.quality import with_rule_violations
from loadbay.sinks.tables import save_table


@dataclass(frozen=True)
class ValidationResult:
    """The output tables: valid lines, quarantined lines with the ``rules`` they violate, and line counts per rule."""

    passing: DataFrame
    quarantine: DataFrame
    rule_counts: DataFrame


def validate_lines(lines: DataFrame, output_dir: str) -> ValidationResult:
    """Split lines into passing and quarantine tables, and raise if their row counts do not add up to the input's."""
    validated = with_rule_violations(lines)
    passing = save_table(
        validated.filter("size(rules) = 0").drop("rules"), output_dir, "passing"
    )
    quarantine = save_table(
        validated.filter("size(rules) > 0"), output_dir, "quarantine"
    )
    rule_counts = (
        quarantine.select(explode("rules").alias("rule"))
        .groupBy("rule")
        .agg(count("*").alias("n_lines"))
    )
    n_read = lines.count()
    n_stored = passing.count() + quarantine.count()
    if n_stored != n_read:
        raise RuntimeError(
            f"{n_read} lines were read but {n_stored} stored in {output_dir}."
        )
    return ValidationResult(
        passing, quarantine, save_table(rule_counts, output_dir, "rule_counts")
    )
