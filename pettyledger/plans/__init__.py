"""Whole jobs over a folder of stored tables.

* ``ledger``          load, store and snapshot the cash book; scoped and whole-ledger reports
* ``masters``         register, rename and purge master entries, storing the result
* ``imports``         validate, normalise and upsert bulk uploads; append; import summaries
* ``edits``           review-session deletions, change summaries and replay
* ``reconciliation``  invoice normalisation, consolidation, reconciliation and its views
* ``workbooks``       spreadsheet layouts, roles, lines and reconciliation from workbooks

Functions take ``(spark, base_dir, ...)``; jobs that store results also take an output folder.
"""
