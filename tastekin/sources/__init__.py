"""Reading and writing: input tables, raw rating files, intermediates and stored results."""
