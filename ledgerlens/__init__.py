"""ledgerlens: Spark-native analytics over public-blockchain ledger dumps.

The package turns raw Ethereum transaction, block, contract and scam-registry
dumps into typed DataFrames and answers the usual questions asked of them:
monthly activity, the contracts and miners that dominate, scam revenue,
wash-trading screens, the effect of a fork, gas trends and contract clustering.

Layout:

* ``ledgerlens.tables``     - declared schemas and loaders for the typed tables
* ``ledgerlens.functions``  - reusable column expressions (time buckets, strict parsing)
* ``ledgerlens.operators``  - DataFrame -> DataFrame building blocks
* ``ledgerlens.sources``    - readers for raw dumps and writers for text reports
* ``ledgerlens.plans``      - ready-made queries over a folder of tables
* ``ledgerlens.streaming``  - incremental versions of the main jobs
"""

__version__ = "0.1.0"
