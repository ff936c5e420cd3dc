"""DataFrame-to-DataFrame steps of the QC job and its reports."""
