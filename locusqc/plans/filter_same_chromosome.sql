SELECT * FROM associations WHERE GRCh38_chrom = GRCh38_gene_chrom
