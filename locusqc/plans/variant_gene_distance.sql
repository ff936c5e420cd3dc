SELECT GRCh38_chrom, GRCh38_gene_chrom, GRCh38_pos, GRCh38_gene_pos,
       CASE WHEN GRCh38_chrom = GRCh38_gene_chrom AND GRCh38_pos IS NOT NULL AND GRCh38_gene_pos IS NOT NULL
            THEN CAST(least(abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)), 2147483647) AS INTEGER)
            ELSE 2147483647 END AS snp_gene_dist,
       count(*) AS n_rows
FROM associations
GROUP BY GRCh38_chrom, GRCh38_gene_chrom, GRCh38_pos, GRCh38_gene_pos
