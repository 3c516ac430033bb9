"""gridledger: energy-market settlement and forward-curve jobs on Spark.

The package turns plant settlement workbooks, hourly price API responses and
cleared futures settlement reports into daily plant settlements, forward-curve
histories and the expiry-adjusted curves a financial model reads. Every job is
a DataFrame plan; histories are kept current through keyed upserts and
file-stream ingestion.
"""

__version__ = "0.1.0"
