"""Jobs: each reads the tables from a folder and composes operators into one report or table."""
