"""DataFrame-to-DataFrame operators of the audit, load, ledger and scoring work."""
