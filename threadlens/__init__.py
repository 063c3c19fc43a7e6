"""threadlens: comment-stream analytics on Spark.

Joins each forum comment to its parent and post, lands wire messages as typed
event-time records, counts user, community and URL references over sliding
windows, and ranks the most distinctive words of each time window by TF-IDF.
Every operator is a DataFrame transformation built from Spark's own functions,
shared by batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
