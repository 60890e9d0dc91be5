"""buyagain: customer repurchase analytics on Spark.

From an order-line log of any size the library deduplicates and fills records,
derives each customer's purchase sequence and cadence, builds features and labels
as of a cutoff date, trains and evaluates classifiers with Spark MLlib and gives
every customer a probability of buying again within a chosen horizon.

Every step is a lazy DataFrame function; nothing but fitted vocabularies, metric
curves and models ever reaches the Spark driver.
"""

__version__ = "0.1.0"
