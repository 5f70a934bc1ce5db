"""Parse the crews' calibration logs and check that each probe reading has a valid calibration."""
