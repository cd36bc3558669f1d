"""DataFrame-to-DataFrame operators over batches, questions and scores."""
