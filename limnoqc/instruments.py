"""Field instrument definitions: analytes, calibration validity periods and log layouts."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Instrument:
    """A probe type and the layout of its sheet in a calibration workbook.

    Attributes:
        name: The name of its log sheet.
        codes: The analyte codes it measures.
        valid_days: The number of days a calibration remains valid after the calibration date.
        date_column: Its column in the calibration tracking sheet.
        has_due_date: Whether a log row has the next due date before the readings.
        readings: The numeric cells of a log row, from left to right.
        drift_readings: The pre- and post-adjustment readings whose difference is the drift.
    """

    name: str
    codes: tuple[str, ...]
    valid_days: int
    date_column: str
    has_due_date: bool
    readings: tuple[str, ...]
    drift_readings: tuple[str, str]


OXYGEN_PROBE = "DO"
TURBIDITY_PROBE = "Turbidity"

# The programme's calibration procedure and workbook layout, in the tracking sheet's order.
INSTRUMENTS = (
    Instrument(
        name="Specific Conductance",
        codes=("00094",),
        valid_days=7,
        date_column="spec_cond_cal_date",
        has_due_date=False,
        readings=("sc_temp", "initial_sc", "standard_sc", "calibrated_sc"),
        drift_readings=("initial_sc", "calibrated_sc"),
    ),
    Instrument(
        name="pH",
        codes=("00400",),
        valid_days=7,
        date_column="ph_cal_date",
        has_due_date=False,
        readings=(
            "ph_temp",
            "ph7_initial",
            "ph7_standard",
            "ph7_calibrated",
            "ph4_initial",
            "ph4_standard",
            "ph4_calibrated",
            "ph10_initial",
            "ph10_standard",
            "ph10_calibrated",
        ),
        drift_readings=("ph7_initial", "ph7_calibrated"),
    ),
    Instrument(
        name=OXYGEN_PROBE,
        codes=("00299", "00301"),
        valid_days=0,
        date_column="do_cal_date",
        has_due_date=False,
        readings=(
            "barom_pressure_mmhg",
            "temp",
            "initial_do_mgl",
            "initial_do_pct",
            "calibrated_do_mgl",
            "calibrated_do_pct",
        ),
        drift_readings=("initial_do_pct", "calibrated_do_pct"),
    ),
    Instrument(
        name="ORP",
        codes=("00090",),
        valid_days=60,
        date_column="orp_cal_date",
        has_due_date=True,
        readings=("orp_temp", "orp_initial", "orp_standard", "orp_calibrated"),
        drift_readings=("orp_initial", "orp_calibrated"),
    ),
    Instrument(
        name="Chlorophyll",
        codes=("32241", "32244"),
        valid_days=60,
        date_column="chl_cal_date",
        has_due_date=True,
        readings=(
            "chl_temp",
            "chl_rfu_0_init",
            "chl_rfu_0_post",
            "chl_rfu_initial",
            "chl_rfu_standard",
            "chl_rfu_calibrated",
            "chl_ugl_0_init",
            "chl_ugl_0_post",
            "chl_ugl_initial",
            "chl_ugl_standard",
            "chl_ugl_calibrated",
        ),
        drift_readings=("chl_rfu_initial", "chl_rfu_calibrated"),
    ),
    Instrument(
        name="Phycocyanin",
        codes=("32242",),
        valid_days=60,
        date_column="phyco_cal_date",
        has_due_date=True,
        readings=(
            "pc_rfu_temp",
            "pc_rfu_0_init",
            "pc_rfu_0_post",
            "pc_rfu_initial",
            "pc_rfu_standard",
            "pc_rfu_calibrated",
        ),
        drift_readings=("pc_rfu_initial", "pc_rfu_calibrated"),
    ),
    Instrument(
        name=TURBIDITY_PROBE,
        codes=("00076",),
        valid_days=60,
        date_column="turb_cal_date",
        has_due_date=True,
        readings=(
            "turb_temp",
            "turb_0_initial",
            "turb_0_calibrated",
            "turb_124_initial",
            "turb_124_calibrated",
        ),
        drift_readings=("turb_124_initial", "turb_124_calibrated"),
    ),
)

INSTRUMENT_NAMES = tuple(instrument.name for instrument in INSTRUMENTS)
INSTRUMENT_BY_CODE = {code: inst.name for inst in INSTRUMENTS for code in inst.codes}
CALIBRATION_VALID_DAYS = {
    instrument.name: instrument.valid_days for instrument in INSTRUMENTS
}

# Number of header rows in each instrument sheet; the standards sheets have one.
HEADER_ROWS = 5
PIGMENT_STANDARDS_SHEET = "Chlorophyll Standards Table"
LOTS_SHEET = "Standards"
STANDARDS_SHEETS = (LOTS_SHEET, PIGMENT_STANDARDS_SHEET)

# Maps each post-calibration reading to the cell in the same log row that holds its standard.
LOGGED_STANDARDS = {
    "calibrated_sc": "standard_sc",
    "ph4_calibrated": "ph4_standard",
    "ph7_calibrated": "ph7_standard",
    "ph10_calibrated": "ph10_standard",
    "orp_calibrated": "orp_standard",
}
# Turbidity uses a single fixed standard, which is not recorded in its log.
TURBIDITY_STANDARD = 124.0
