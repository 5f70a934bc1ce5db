"""Codes and labels exactly as they appear in the monitoring programme's tables and reports."""

# Verdicts. Summaries use Unknown for rows without a verdict, and Absent where there are no rows.
PASS = "Pass"
FAIL = "Fail"
UNKNOWN = "Unknown"
ABSENT = "Absent"

# Verdict used when there is nothing to compare against.
UNCHECKED = "Unchecked"

# Result of the second criterion when the quantitation limit is missing.
MISSING_LOQ = "Can Not Be Calculated due to NA LOQ"

# QC types. Trip blanks are reported, but not checked against the quantitation limit.
LAB_DUPLICATE = "DDL"
FIELD_DUPLICATE = "DUP"
SPLIT = "SPL"
REPLICATE_TYPES = (LAB_DUPLICATE, FIELD_DUPLICATE, SPLIT)
BLANK_TYPES = ("FBLK", "RNS")
TRIP_BLANK = "TBLK"

# Sample types: sediment, then phyto- and zooplankton, counted (QN) or presence only (QL).
SEDIMENT = "S"
PLANKTON_TYPES = ("PQN", "PQL", "ZQL", "ZQN")
COUNTED_PLANKTON_TYPES = ("PQN", "ZQN")
PRESENCE_TYPES = ("PQL", "ZQL")
COUNTED_PHYTOPLANKTON = "PQN"

# The lab id of readings taken with a probe on site.
PROBE_LAB = "FIELD"

# The only two units that screening converts between.
MG_PER_L = "mg/L"
UG_PER_L = "ug/L"
MICROGRAMS_PER_MILLIGRAM = 1000

# Parameters with their own screening rules.
REDOX = "ORP"
KJELDAHL = "Kjeldahl, Tot"
NITRATE = "NO2+NO3, Tot"
TOTAL_NITROGEN = "Nitrogen, Tot"

# Maximum Bray-Curtis dissimilarity for a plankton replicate to pass.
BRAY_CURTIS_LIMIT = 0.25
