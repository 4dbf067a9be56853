"""Jobs: each reads the raw tables of a data folder and composes operators into one result."""
