"""chainscope: Spark analytics over ledger exports (transactions, blocks, contracts, scam listings).

Every analysis is a function from typed DataFrames to a DataFrame. Nothing in the analysis
layer creates a session, collects rows or calls Python per row; Catalyst plans it and the
caller decides when to act. `chainscope.jobs` wires each analysis to the Parquet tables of a
folder, and `chainscope.plans.reports` runs the whole report jobs that write result folders.
"""

__version__ = "0.1.0"
