"""ledgerline: a Spark-native daily batch warehouse for a wholesale sales business.

The library extracts changed rows from operational change records, lands and
stages them as typed data, upserts dimensions and facts with stable surrogate
keys, keeps dated history of credit limits and list prices, and derives daily
and monthly customer and product summaries.  Every step is a DataFrame
transformation planned by Catalyst; no table passes whole through the Spark driver.
"""

__version__ = "0.1.0"
