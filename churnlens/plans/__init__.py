"""Jobs: each reads the delivered tables from a folder and runs one operator chain."""
