"""Generate the plain-text notes included with every report."""

from __future__ import annotations

from limnoqc import codes
from limnoqc.functions.criteria import (
    MAX_DIFF_LOQ_MULTIPLIER,
    LOW_LEVEL_LOQ_MULTIPLIER,
    ScreeningRules,
)
from limnoqc.instruments import INSTRUMENTS
from limnoqc.period import Period


def format_criteria_notes(period: Period, rules: ScreeningRules) -> str:
    """Format the screening criteria and limits applied in a report as plain text."""
    low_level_clause = (
        "either result"
        if rules.either_low
        else "the field result, but not the QC result,"
    )
    unit_clause = (
        "is converted with the value"
        if rules.convert_limit
        else "stays in the lab's unit"
    )
    lines = [
        f"Quality control of samples dated {period.start} to {period.end}",
        "",
        "Chemistry",
        f"  A non-detect counts as half its quantitation limit (LOQ). The LOQ {unit_clause}.",
        f"  First criterion: {' and '.join(codes.BLANK_TYPES)} blanks fail from the LOQ up.",
        f"    {', '.join(codes.REPLICATE_TYPES)} replicates and {codes.REDOX} readings fail above"
        f" a relative percent difference of {rules.rpd_limit:g}.",
        f"  Second criterion: a failed replicate passes after all if {low_level_clause} is below",
        f"    {LOW_LEVEL_LOQ_MULTIPLIER} LOQ and the two are at most {MAX_DIFF_LOQ_MULTIPLIER} LOQ apart.",
        f"  '{codes.TOTAL_NITROGEN}' passes only if '{codes.KJELDAHL}' and '{codes.NITRATE}'"
        " passed in the same QC sample.",
        "",
        "Biology",
        f"  A plankton replicate passes up to a Bray-Curtis index of {codes.BRAY_CURTIS_LIMIT},",
        "  calculated from the densities of the taxa found in the QC sample.",
        "",
        "Calibration",
        "  A date is shown only for a calibration that was valid on the sampling day.",
        "  Days that a calibration holds after its own:",
        *(
            f"    {instrument.name}: {instrument.valid_days}"
            for instrument in INSTRUMENTS
        ),
    ]
    return "\n".join(lines) + "\n"
