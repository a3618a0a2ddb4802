"""pettyledger: petty-cash ledger analytics and purchase-invoice reconciliation on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``functions``  column expressions (text cleaning, date and amount parsing, money formatting,
  header naming) that stay inside Spark's code generation;
* ``sources``    table and workbook readers and the writers that store results;
* ``operators``  the ledger, import, edit, invoice, reconciliation and sheet-layout operators;
* ``plans``      whole jobs that read stored tables, run the operators and write their results;
* ``streaming``  Structured Streaming jobs that keep balances, imports and reconciliation current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
