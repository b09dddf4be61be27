"""Jobs: operators wired to the tables of a folder, and warehouse write jobs."""
