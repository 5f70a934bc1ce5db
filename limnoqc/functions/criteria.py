"""Pass/fail rules, defined as column expressions over a QC result or pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnoqc import codes
from limnoqc.codes import FAIL, PASS

VERDICT_COLUMN = "qc_failed_overall"

# Results below 5x the limit of quantitation (LOQ) are low-level and may differ by up to 2x the LOQ.
LOW_LEVEL_LOQ_MULTIPLIER = 5
MAX_DIFF_LOQ_MULTIPLIER = 2


@dataclass(frozen=True)
class ScreeningRules:
    """Chemistry screening options. The defaults reproduce the programme's established verdicts.

    Attributes:
        rpd_limit: The relative percent difference above which a replicate fails.
        either_low: Apply the low-level tolerance when either result is low, as the written
            procedure specifies. By default it applies only if the field result alone is low.
        convert_limit: Scale the quantitation limit along with a QC value that was converted
            to mg/L. By default the limit stays in the lab's unit.
    """

    rpd_limit: float = 20.0
    either_low: bool = False
    convert_limit: bool = False


DEFAULT_SCREENING_RULES = ScreeningRules()


def is_replicate() -> Column:
    """Check whether `qc_type` is a duplicate or a split."""
    return F.col("qc_type").isin(*codes.REPLICATE_TYPES)


def is_blank() -> Column:
    """Check whether `qc_type` is a blank that must stay below the quantitation limit."""
    return F.col("qc_type").isin(*codes.BLANK_TYPES)


def is_contaminated_blank() -> Column:
    """Check whether a QC result, as reported by the lab, is a blank at or above its LOQ."""
    return is_blank() & (F.col("value") >= F.col("pquant"))


def has_verdict(verdict: str) -> Column:
    """Check whether a screened row has the given overall verdict. Never returns null."""
    return F.col(VERDICT_COLUMN).eqNullSafe(verdict)


def worst_verdict(condition: Column | bool = True) -> Column:
    """Aggregate matching rows to 'Fail' if any failed, else 'Pass' if any passed, else null."""
    any_failed, any_passed = (
        F.bool_or(has_verdict(v) & condition) for v in (FAIL, PASS)
    )
    return F.when(any_failed, FAIL).when(any_passed, PASS)


def worst_verdict_or_default(condition: Column) -> Column:
    """Like `worst_verdict`, but return a default instead of null.

    The default is 'Unknown' if no matching row has a verdict, or 'Absent' if no rows match.
    """
    default = F.when(F.bool_or(condition), codes.UNKNOWN).otherwise(codes.ABSENT)
    return F.coalesce(worst_verdict(condition), default)


def verdict_counts() -> list[Column]:
    """Aggregate overall verdicts into `pass_count`, `fail_count` and `na_count`."""
    return [
        F.count_if(has_verdict(PASS)).alias("pass_count"),
        F.count_if(has_verdict(FAIL)).alias("fail_count"),
        F.count_if(F.isnull(VERDICT_COLUMN)).alias("na_count"),
    ]


def _quantitation_limit(rules: ScreeningRules) -> Column:
    loq = F.col("qc_loq")
    if not rules.convert_limit:
        return loq
    return F.when(
        F.col("qc_converted"), loq / codes.MICROGRAMS_PER_MILLIGRAM
    ).otherwise(loq)


def is_within_low_level_tolerance(
    rules: ScreeningRules = DEFAULT_SCREENING_RULES,
) -> Column:
    """Check whether a pair is low-level and within the absolute tolerance. Never returns null."""
    qc = F.abs("qc_value")
    field = F.abs("field_value")
    loq = _quantitation_limit(rules)
    qc_low = qc < LOW_LEVEL_LOQ_MULTIPLIER * loq
    field_low = field < LOW_LEVEL_LOQ_MULTIPLIER * loq
    is_low = (qc_low | field_low) if rules.either_low else (~qc_low & field_low)
    return F.coalesce(
        is_low & (F.abs(qc - field) <= MAX_DIFF_LOQ_MULTIPLIER * loq), F.lit(False)
    )


def first_criterion(rules: ScreeningRules = DEFAULT_SCREENING_RULES) -> Column:
    """Fail blanks at or above their LOQ, and replicates and redox readings above the RPD limit.

    A blank with no LOQ can't be evaluated and gets null. All other rows pass unless they are
    known to fail.
    """
    is_contaminated = is_blank() & (F.col("qc_value") >= _quantitation_limit(rules))
    needs_rpd_check = is_replicate() | (F.col("parameter") == codes.REDOX)
    exceeds_rpd_limit = needs_rpd_check & (F.col("rpd") > rules.rpd_limit)
    verdict = F.when(is_contaminated | exceeds_rpd_limit, FAIL).otherwise(PASS)
    return F.when(is_blank() & F.isnull("qc_loq"), None).otherwise(verdict)


def overall_verdict(
    first_verdict: Column, rules: ScreeningRules = DEFAULT_SCREENING_RULES
) -> Column:
    """Return 'Pass' for replicates within the low-level tolerance, otherwise `first_verdict`."""
    return F.when(
        is_replicate() & is_within_low_level_tolerance(rules), PASS
    ).otherwise(first_verdict)


def second_criterion(first_verdict: Column, overall: Column) -> Column:
    """Return the second criterion's verdict, or null if the first criterion already passed."""
    verdict = F.when(F.isnull("qc_loq"), codes.MISSING_LOQ).otherwise(overall)
    return F.when(~first_verdict.eqNullSafe(PASS), verdict)
