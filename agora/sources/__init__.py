"""Reading and writing the forum dataset and its load batches."""
