"""Volume-tiered parcel billing on Spark.

A month of parcel lines is counted per destination region, each region is
placed in a price tier by its volume thresholds, and every line is priced at
its origin-destination lane's rate for that tier with a rounded billable
weight and a surcharge on qualifying returns.  The results are written as a
tier report and as size-capped CSV files per export bucket.

Everything is expressed with DataFrame operations so that Catalyst can push
filters and projections into the scans and the lookups join by broadcast.
"""

from tierfare.config import BillingTerms, DEFAULT_TERMS

__all__ = ["BillingTerms", "DEFAULT_TERMS"]
