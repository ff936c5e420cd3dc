SELECT * FROM associations
WHERE GRCh38_chrom = GRCh38_gene_chrom
  AND abs(CAST(GRCh38_pos AS BIGINT) - CAST(GRCh38_gene_pos AS BIGINT)) <= 1000000
