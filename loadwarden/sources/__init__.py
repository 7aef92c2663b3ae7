"""Sources: the audited tables, landing folder listings, numbered text lines, CSV and JSON documents."""
