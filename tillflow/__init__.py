"""tillflow: point-of-sale cash-flow analytics as Spark DataFrame jobs.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation keyed by
``merchant_id``, so one job answers the same questions for any number of
merchants.  See the README for the list of jobs and how to run them.
"""

__version__ = "0.1.0"

MERCHANT = "merchant_id"
