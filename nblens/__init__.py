"""nblens: notebook-corpus analytics on Spark.

Reads notebook files, repository indexes and repository metadata, extracts the
libraries each notebook imports, counts library use by month, scores notebooks
for modularity and ranks owners per library.  Everything is expressed as
DataFrame operations so that Catalyst plans it and the work is spread over the
cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
