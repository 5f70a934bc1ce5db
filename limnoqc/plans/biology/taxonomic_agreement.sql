-- Agreement of the taxon lists and counts of each QC sample and its original.
-- uses: bio_qc_samples
WITH originals AS (
    SELECT loc_id, sample_num AS assoc_samp, sample_type, taxacode, sum(greatest(count, 0)) AS n
    FROM bioresults WHERE taxacode IS NOT NULL GROUP BY ALL
), replicates AS (
    SELECT loc_id, qc_sample, qc_type, sample_type, taxacode, sum(greatest(count, 0)) AS n
    FROM qc_bioresults WHERE taxacode IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT loc_id, assoc_samp AS og_sample, qc_sample, qc_type, sample_type,
           count(DISTINCT o.taxacode) AS og_taxa, count(DISTINCT q.taxacode) AS qc_taxa,
           count(*) FILTER (o.taxacode = q.taxacode) AS shared_taxa,
           sum(o.n) / qc_taxa AS og_count, sum(q.n) / og_taxa AS qc_count,
           sum(if(o.taxacode = q.taxacode, least(o.n, q.n), 0)) AS matched
    FROM (SELECT DISTINCT * FROM bio_qc_samples)
    JOIN originals o USING (loc_id, assoc_samp, sample_type)
    JOIN replicates q USING (loc_id, qc_sample, qc_type, sample_type)
    GROUP BY loc_id, assoc_samp, qc_sample, qc_type, sample_type
)
SELECT * EXCLUDE (og_count, qc_count, matched),
       2 * shared_taxa / (og_taxa + qc_taxa) AS sorensen_index,
       100 * abs(og_count - qc_count) / nullif(og_count + qc_count, 0) AS count_difference,
       100 * (1 - matched / nullif(greatest(og_count, qc_count), 0)) AS taxonomic_disagreement
FROM compared
