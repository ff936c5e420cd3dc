SELECT GRCh38_chrom, count(*) AS GRCh38_chrom_count
FROM associations
GROUP BY GRCh38_chrom
ORDER BY GRCh38_chrom_count DESC
