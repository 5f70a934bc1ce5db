"""Models fitted to the QC archive: precision, bias, detection, communities and probe faults."""
