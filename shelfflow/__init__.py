"""shelfflow: snapshot change capture and origin-destination reporting on Spark.

Polls of an operational hold table are landed as files; the capture job folds
them into an append-only history of fingerprinted hold versions, and the
reports resolve the latest version of each hold and count how items flow from
check-in locations to pickup shelves.
"""

__version__ = "0.1.0"
