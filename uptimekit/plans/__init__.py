"""Named queries over a folder of fleet tables, and the batch jobs."""
