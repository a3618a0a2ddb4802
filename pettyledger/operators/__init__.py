"""DataFrame-to-DataFrame operators: scope filters, balances, summaries, ranking, masters,
imports, review sessions, invoice lines, reconciliation and spreadsheet layouts."""
