"""Reading raw tables and writing, exporting and replicating results."""
