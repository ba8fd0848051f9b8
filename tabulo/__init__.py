"""tabulo: questionnaire analytics on Spark.

Loads survey responses (wide per-cohort tables, an answer event feed and raw
CSV exports), cleans and encodes answers against a codebook, and produces
frequency tables, two-way tables, cohort comparisons and whole-survey reports
as DataFrame plans that Spark partitions, shuffles and optimises.
"""

__version__ = "0.1.0"
