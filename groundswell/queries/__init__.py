"""Ready-made queries, each a function of a session and the location of the tables.

The location is a warehouse or a plain folder of Parquet tables, and is never changed. Queries that
stand for a writing job run the real job on a throwaway warehouse that starts from those tables,
and return what the job did.
"""

QUERY_MODULES = (
    "ingestion",
    "upkeep",
    "models",
    "stages",
    "analyses",
    "reports",
    "requests",
    "streams",
    "graph",
    "learning",
)
