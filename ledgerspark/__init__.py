"""Payment-ledger analytics on Spark.

The package turns bank and payment-gateway statements into one ledger of incoming
payments and answers revenue, customer, billing, forecasting and anomaly questions
over it. Every job is a plain DataFrame function, so Catalyst plans it and the
cluster runs it; the modules are grouped as:

* ``sources``   - reading tables and raw statement rows, header and layout detection
* ``functions`` - column expressions: amounts, dates, names, narration rules
* ``operators`` - DataFrame-to-DataFrame jobs: reports, customers, trends, billing,
  forecasts, anomalies, statement normalisers and ledger storage
* ``plans``     - named jobs over a folder of tables, each ``(spark, tables_dir)``
* ``streaming`` - incremental loading of arriving statement files
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
