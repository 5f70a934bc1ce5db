"""Biology plans that compare plankton QC samples with their originals by taxon."""
