"""fuelbeam: fuel-price and filling-station analytics on Apache Spark.

Every public function is a lazy DataFrame transformation or a job built from
them. Table data stays on the executors; only small value lists, file lists
and load statuses ever reach the Spark driver.
"""

__version__ = "0.1.0"
