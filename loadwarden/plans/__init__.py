"""Jobs: each reads the audited tables from a folder and runs one report or maintenance step."""
