"""Structured Streaming jobs: ingesting landing files as they arrive and keeping audit
reports current while the ledger, the listing or bronze grow."""
