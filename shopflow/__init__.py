"""shopflow: commerce analytics and change-data jobs on Spark.

Subpackages:
    sources    readers for the snapshot tables and the change landing zone
    functions  column expressions shared by the jobs (decoding, money, text)
    operators  reusable DataFrame transforms (squash, as-of, gaps, rewrites)
    plans      the jobs themselves: marts, benchmark questions, quality checks,
               serving queries, verification, scoring
    streaming  incremental and continuous loaders of the landing zone
"""

__all__ = ["session"]
