"""Sources: named tables, landing-zone file rules, CSV folders and messages."""
