"""DataFrame-to-DataFrame jobs over the ledger, statements and billing workbooks."""
