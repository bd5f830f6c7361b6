"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries run the operators and jobs with standard settings. Job output goes to a scratch folder under
`spark.checkpoint.dir`; call the job in `mainstay.plans` directly to persist its output to a path of your choice.
"""
