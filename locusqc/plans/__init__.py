"""Named jobs over a folder of tables.

Each public function here takes a ``SparkSession`` and the folder holding the
``associations``, ``association_lines`` and ``term_scores`` Parquet tables, and
returns a lazy DataFrame (or, for jobs that write, the summary of what they wrote).
"""
