"""Chemistry pipeline: pair field and QC results, screen the pairs and build the report sheets."""
