"""Jobs that read a data folder, run operators and write their results."""
