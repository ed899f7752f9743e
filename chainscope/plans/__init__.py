"""The analyses: functions from typed ledger DataFrames to result DataFrames, one module per theme."""
