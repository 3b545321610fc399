"""Runnable jobs: each takes a Spark session and the folder of source exports and returns a
DataFrame. They run the warehouse loads against a fresh warehouse below the session's
shared checkpoint folder and return the table the job is about."""
